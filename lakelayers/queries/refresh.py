"""End-to-end runs of the daily job and refreshes of individual layers."""

from __future__ import annotations

import dataclasses
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lakelayers.jobs.build import build_models
from lakelayers.jobs.checks import RESULTS_TABLE
from lakelayers.jobs.feeds import CHANGE_DATE
from lakelayers.jobs.ingest import ingest_tables
from lakelayers.jobs.models import BACKFILL_MODELS, SILVER_MODELS, Model
from lakelayers.jobs.project import DEFAULT_PROJECT, Project
from lakelayers.jobs.refresh import refresh
from lakelayers.operators.frames import combine_columns_by_key, union_labelled
from lakelayers.operators.quality import ACCEPTED_VALUES, NOT_NULL, QualityRules
from lakelayers.plans.sales_reports import shipping_summary
from lakelayers.plans.source_tables import CUSTOMER, ORDER_HEADER, ORDER_LINE, PRODUCT
from lakelayers.queries.timeline import (
    BACKFILL_AT,
    DECEMBER_START,
    EARLIER_RUN_AT,
    RUN_AT,
    TODAY,
)
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import FEEDS, GOLD, OPERATIONS, SILVER, Warehouse

ORDER_TABLES = (
    "salesorderheader",
    "salesorderdetail",
    "salesorderheader_snapshot",
    "salesorderdetail_snapshot",
    "silver_salesorder",
    "gold_sales_summary",
)

# A custom model and its quality rules. Pass it to the CLI with --project lakelayers.queries.refresh:SHIPPING_PROJECT.
SHIPPING = Model(
    "gold_shipping",
    GOLD,
    ["silver_salesorder"],
    lambda deps: shipping_summary(deps.silver("salesorder")),
)
SHIPPING_RULES = QualityRules(
    not_null=["order_month"],
    accepted_values={"ship_method": ["Road", "Parcel", "Air", "Pickup"]},
)
SHIPPING_PROJECT = Project([SHIPPING], {SHIPPING.name: SHIPPING_RULES})


class RunInterrupted(Exception):
    """Raised between two stages of a run to simulate a cluster failure."""


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on an empty warehouse and return a report on its 25 tables."""
    return refresh(
        Landing(spark, data_dir), Warehouse.scratch(spark, in_catalog=True), RUN_AT
    )


def refresh_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the order tables in a run that is interrupted before silver and then restarted."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def interrupt_before_silver(stage: str) -> None:
        if stage == SILVER:
            raise RunInterrupted

    before = refresh(
        landing.before(DECEMBER_START), warehouse, EARLIER_RUN_AT, ORDER_TABLES
    )
    with suppress(RunInterrupted):
        refresh(
            landing, warehouse, RUN_AT, ORDER_TABLES, on_stage=interrupt_before_silver
        )
    after = refresh(landing, warehouse, RUN_AT, ORDER_TABLES)
    return combine_columns_by_key(
        ["table_name"],
        before.select("table_name", col("row_count").alias("rows_before")),
        after.select("table_name", col("row_count").alias("rows_after")),
    )


def refresh_custom_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate a custom model in the daily job, and return it with its stored check results."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    tables = SHIPPING_PROJECT.with_upstream([SHIPPING.name])
    refresh(
        Landing(spark, data_dir), warehouse, RUN_AT, tables, project=SHIPPING_PROJECT
    )
    results = (
        warehouse.table(OPERATIONS, RESULTS_TABLE)
        .read()
        .filter(col("table_name") == SHIPPING.name)
    )
    failures = {
        row.rule_name: lit(row.failures).cast("bigint") for row in results.collect()
    }
    return spark.table(warehouse.qualified_name(GOLD, SHIPPING.name)).withColumns(
        {
            "null_month_failures": failures[NOT_NULL],
            "ship_method_failures": failures[ACCEPTED_VALUES],
        }
    )


def silver_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver customer change feed published when the daily job ingests the loads from December onward."""
    return _feed_of_second_run(Landing(spark, data_dir), "silver_customer")


def silver_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver product change feed published when the daily job ingests the loads from December onward."""
    return _feed_of_second_run(Landing(spark, data_dir), "silver_product")


def full_refresh_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite three backfilled silver catalog tables with the full models and compare row and column counts."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    ingest_tables(
        Landing(spark, data_dir),
        warehouse,
        [ORDER_LINE, ORDER_HEADER, CUSTOMER, PRODUCT],
        RUN_AT,
    )
    build_models(warehouse, BACKFILL_MODELS, BACKFILL_AT)
    before = _count_rows_and_columns(warehouse, "before")
    full_models = [
        dataclasses.replace(model, name=model.name.removeprefix("silver_"))
        for model in SILVER_MODELS
    ]
    build_models(warehouse, full_models, RUN_AT)
    return combine_columns_by_key(
        ["table_name"], before, _count_rows_and_columns(warehouse, "after")
    )


def _feed_of_second_run(landing: Landing, name: str) -> DataFrame:
    warehouse = Warehouse.scratch(landing.spark)
    tables = DEFAULT_PROJECT.with_upstream([name])
    refresh(landing.before(DECEMBER_START), warehouse, EARLIER_RUN_AT, tables)
    refresh(landing, warehouse, RUN_AT, tables)
    return warehouse.table(FEEDS, name).read([TODAY]).drop(CHANGE_DATE)


def _count_rows_and_columns(warehouse: Warehouse, suffix: str) -> DataFrame:
    tables = {
        m.name: warehouse.spark.table(warehouse.qualified_name(SILVER, m.name))
        for m in BACKFILL_MODELS
    }
    return union_labelled(
        {
            name: df.agg(
                count("*").alias(f"rows_{suffix}"),
                lit(len(df.columns)).alias(f"columns_{suffix}"),
            )
            for name, df in tables.items()
        }
    )
