"""Bronze view queries: the latest row per key plus all null-key rows, uncleaned and with a load timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayers.plans import source_tables
from lakelayers.queries import inputs
from lakelayers.sources.landing import Landing


def bronze_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view of postal addresses."""
    return inputs.bronze_view(Landing(spark, data_dir), source_tables.ADDRESS)


def bronze_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view of customers, excluding password columns."""
    return inputs.bronze_view(Landing(spark, data_dir), source_tables.CUSTOMER)


def bronze_customeraddress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view of the customer-address bridge table."""
    return inputs.bronze_view(Landing(spark, data_dir), source_tables.CUSTOMER_ADDRESS)


def bronze_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view of products, including photos."""
    return inputs.bronze_view(Landing(spark, data_dir), source_tables.PRODUCT)


def bronze_productmodel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view of product models."""
    return inputs.bronze_view(Landing(spark, data_dir), source_tables.PRODUCT_MODEL)


def bronze_salesorderdetail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view of order lines."""
    return inputs.bronze_view(Landing(spark, data_dir), source_tables.ORDER_LINE)


def bronze_salesorderheader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze view of order headers."""
    return inputs.bronze_view(Landing(spark, data_dir), source_tables.ORDER_HEADER)
