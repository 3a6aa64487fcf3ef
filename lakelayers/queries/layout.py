"""File layout and table maintenance queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from lakelayers.jobs import layout, maintenance
from lakelayers.jobs.build import build_models
from lakelayers.jobs.ingest import ingest_tables
from lakelayers.jobs.models import BACKFILL_MODELS
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.frames import combine_columns_by_key, union_labelled
from lakelayers.plans.audits import line_control_totals
from lakelayers.plans.gold import sales_summary
from lakelayers.plans.source_tables import MODIFIED_DATE, ORDER_LINE
from lakelayers.queries import inputs
from lakelayers.queries.timeline import BACKFILL_AT, RUN_AT
from lakelayers.sources.landing import INGEST_DATE, Landing
from lakelayers.sources.tables import StoredTable
from lakelayers.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

SALES_CLUSTER_COLUMNS = ("customer_id", "order_date", "product_id")


def cluster_by_zorder(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SALES_CLUSTER_COLUMNS,
    files: int = 64,
) -> DataFrame:
    """Z-order the line-level sales table and return the data file name for each line."""
    table = (
        Warehouse.scratch(spark)
        .table(SILVER, "silver_salesorder")
        .replace(inputs.sales(Landing(spark, data_dir)))
    )
    clustered = layout.cluster_table(table, columns, files).read()
    return clustered.select(
        "sales_order_detail_id", *columns, col("_metadata.file_name")
    )


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from daily order line loads and return table statistics before and after."""
    table = Warehouse.scratch(spark).table(BRONZE, ORDER_LINE.name)
    table.replace(
        ORDER_LINE.landed(Landing(spark, data_dir)).hint("rebalance", INGEST_DATE),
        INGEST_DATE,
    )
    stats_before = _collect_table_stats(table)
    return union_labelled(
        {
            "before": stats_before,
            "after": _collect_table_stats(layout.compact_table(table, flatten=True)),
        },
        "stage",
    )


def write_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write line-level sales partitioned by modification month, and read back totals per partition."""
    table = Warehouse.scratch(spark).table(SILVER, "silver_salesorder")
    layout.write_by_month(
        table, inputs.sales(Landing(spark, data_dir)), MODIFIED_DATE, "modified_month"
    )
    return (
        table.read()
        .groupBy("modified_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sales_order_id").alias("total_orders"),
            F.sum("line_total").alias("total_amount"),
        )
    )


def maintain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run nightly maintenance on a warehouse of bronze tables, backfilled silver tables and the monthly summary."""
    warehouse = Warehouse.scratch(spark)
    ingest_tables(Landing(spark, data_dir), warehouse, at=RUN_AT)
    backfilled = build_models(warehouse, BACKFILL_MODELS, BACKFILL_AT)
    sales = drop_null_rows(backfilled["salesorder"], ["customer_id"])
    warehouse.store(GOLD, "gold_sales_summary", sales_summary(sales))
    return maintenance.maintain_tables(warehouse)


def _collect_table_stats(table: StoredTable) -> DataFrame:
    return combine_columns_by_key(
        [], table.read().agg(*line_control_totals()), layout.file_totals(table)
    )
