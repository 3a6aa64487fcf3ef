"""Queries that build the gold KPI tables and the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakelayers.concurrency import parallel_map, run_concurrently
from lakelayers.jobs.snapshots import update_snapshots
from lakelayers.plans import gold, marts
from lakelayers.plans.source_tables import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESS,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    PRODUCT_MODEL,
)
from lakelayers.queries import inputs
from lakelayers.queries.timeline import TODAY
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import GOLD, Warehouse


def gold_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly sales KPIs and return them sorted by month."""
    summary = gold.sales_summary(inputs.sales(Landing(spark, data_dir)))
    return (
        Warehouse.scratch(spark)
        .store(GOLD, "gold_sales_summary", summary)
        .orderBy("order_month")
    )


def gold_customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's lifetime value, RFM scores and segment."""
    landing = Landing(spark, data_dir)
    lifetime_values = gold.customer_lifetime_value(
        inputs.sales(landing), inputs.customers(landing), TODAY
    )
    return Warehouse.scratch(spark).store(
        GOLD, "gold_customer_lifetime_value", lifetime_values
    )


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write volume, price, discount and margin metrics for every product, including those with no sales."""
    landing = Landing(spark, data_dir)
    performance = gold.product_performance(
        inputs.sales(landing), inputs.products(landing)
    )
    return Warehouse.scratch(spark).store(GOLD, "gold_product_performance", performance)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension, built from the customer, address and customer-address history tables."""
    warehouse = Warehouse.scratch(spark)
    histories = update_snapshots(
        Landing(spark, data_dir), warehouse, [CUSTOMER, CUSTOMER_ADDRESS, ADDRESS]
    )
    return warehouse.store(GOLD, "dim_customer", marts.dim_customer(*histories))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension, built from the product and product model history tables."""
    warehouse = Warehouse.scratch(spark)
    histories = update_snapshots(
        Landing(spark, data_dir), warehouse, [PRODUCT, PRODUCT_MODEL]
    )
    return warehouse.store(GOLD, "dim_product", marts.dim_product(*histories))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide fact table: every order line version joined to its product and order header."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    (line_history,) = update_snapshots(landing, warehouse, [ORDER_LINE])
    fact = marts.fact_sales(
        line_history,
        inputs.newest(landing, PRODUCT),
        inputs.newest(landing, ORDER_HEADER),
    )
    return warehouse.store(GOLD, "fact_sales", fact)


def fact_sales_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the narrow fact table: current order lines with customer and product surrogate keys."""
    landing = Landing(spark, data_dir)
    read_current = partial(inputs.current, landing)
    dimensions = run_concurrently(
        spark,
        lambda: marts.dim_customer(
            *parallel_map(spark, read_current, [CUSTOMER, CUSTOMER_ADDRESS, ADDRESS])
        ),
        lambda: marts.products_with_surrogate_key(read_current(PRODUCT)),
    )
    fact = marts.fact_sales_current(
        ORDER_HEADER.landed(landing), ORDER_LINE.landed(landing), *dimensions
    )
    return Warehouse.scratch(spark).store(GOLD, "fact_sales_current", fact)
