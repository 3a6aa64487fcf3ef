"""Silver tables, their backfills and the layer's column-level transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayers.functions import money
from lakelayers.functions.keys import composite_key, surrogate_key
from lakelayers.jobs.build import write_backfill
from lakelayers.operators import ranking
from lakelayers.operators.cleaning import newest_first
from lakelayers.plans import silver
from lakelayers.plans.source_tables import (
    CUSTOMER,
    CUSTOMER_ADDRESS,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    RECENCY_COLUMNS,
)
from lakelayers.queries import inputs
from lakelayers.queries.timeline import BACKFILL_AT
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import SILVER, Warehouse


def silver_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per customer, including the full name."""
    return Warehouse.scratch(spark).store(
        SILVER, "silver_customer", inputs.customers(Landing(spark, data_dir))
    )


def silver_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one cleaned row per product, excluding products without a name."""
    return Warehouse.scratch(spark).store(
        SILVER, "silver_product", inputs.products(Landing(spark, data_dir))
    )


def silver_salesorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each order line joined to its latest order header."""
    return Warehouse.scratch(spark).store(
        SILVER, "silver_salesorder", inputs.sales(Landing(spark, data_dir))
    )


def backfill_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``silver.customer``, which has fewer columns than the full model."""
    df = silver.backfill_customers(
        CUSTOMER.landed(Landing(spark, data_dir)), BACKFILL_AT
    )
    return write_backfill(Warehouse.scratch(spark, in_catalog=True), "customer", df)


def backfill_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``silver.product``, which keeps products without a name."""
    df = silver.backfill_products(PRODUCT.landed(Landing(spark, data_dir)), BACKFILL_AT)
    return write_backfill(Warehouse.scratch(spark, in_catalog=True), "product", df)


def backfill_salesorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``silver.salesorder``, which has fewer columns and keeps orders without a customer."""
    landing = Landing(spark, data_dir)
    df = silver.backfill_sales_lines(
        ORDER_HEADER.landed(landing), ORDER_LINE.landed(landing), BACKFILL_AT
    )
    return write_backfill(Warehouse.scratch(spark, in_catalog=True), "salesorder", df)


def number_within_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each order's raw headers, latest first. Deduplication keeps only the first row."""
    output_columns = [*RECENCY_COLUMNS, "order_status", "total_due"]
    headers = ORDER_HEADER.landed(Landing(spark, data_dir)).select(
        "sales_order_id", *output_columns
    )
    ranked = ranking.add_row_number_per_key(
        headers, ORDER_HEADER.keys, newest_first(RECENCY_COLUMNS)
    )
    return ranked.select("sales_order_id", "row_num", "key_rows", *output_columns)


def cents_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each account credit in the customer batch from cents to exact and whole dollars."""
    batch = Landing(spark, data_dir).read(
        "customer_batch", "customer_id bigint, credit_cents bigint"
    )
    return batch.select(
        "*",
        money.cents_to_dollars("credit_cents").alias("credit_dollars"),
        money.cents_to_dollars("credit_cents", scale=0).alias("whole_dollars"),
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate composite and hashed surrogate keys for each distinct (customer, address, address type) in landing."""
    combinations = (
        CUSTOMER_ADDRESS.landed(Landing(spark, data_dir))
        .select(*CUSTOMER_ADDRESS.columns)
        .distinct()
    )
    return combinations.select(
        "*",
        composite_key(*CUSTOMER_ADDRESS.keys).alias("composite_key"),
        surrogate_key(*CUSTOMER_ADDRESS.columns).alias("surrogate_key"),
    )
