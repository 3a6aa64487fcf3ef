"""Queries that ingest data from the source system into the bronze layer."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lakelayers.functions.columns import all_not_null
from lakelayers.functions.dates import load_timestamp
from lakelayers.jobs import ingest, intake
from lakelayers.jobs.extract import extract_changes
from lakelayers.operators.frames import combine_columns_by_key, union_labelled
from lakelayers.operators.merge import upsert
from lakelayers.operators.quality import row_counts
from lakelayers.plans.audits import line_control_totals
from lakelayers.plans.source_tables import (
    CUSTOMER,
    CUSTOMER_ADDRESS,
    LINE_CSV_SCHEMA,
    LOADED_AT,
    MODELLED_SOURCES,
    MODIFIED_DATE,
    ORDER_EXPORT_SCHEMA,
    ORDER_HEADER,
    ORDER_LINE,
    RECENCY_COLUMNS,
    SOURCES,
)
from lakelayers.queries import inputs
from lakelayers.queries.timeline import DECEMBER_START, EARLIER_RUN_AT, RUN_AT, TODAY
from lakelayers.scratch import scratch_path
from lakelayers.sources.landing import (
    INGEST_DATE,
    Landing,
    land,
    load_dates,
    read_landing,
)
from lakelayers.sources.warehouse import BRONZE, Warehouse


def extract_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and land order headers changed since the start of December, and return them with the next watermark."""
    headers = ORDER_HEADER.landed(Landing(spark, data_dir)).drop(INGEST_DATE)
    initial_watermark = datetime.combine(DECEMBER_START, time())
    batch, next_watermark = extract_changes(
        headers, scratch_path(spark, "landing"), TODAY, initial_watermark
    )
    return batch.drop(INGEST_DATE).withColumn(
        "next_watermark", load_timestamp(next_watermark)
    )


def write_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land order lines by ingest date, rewrite the latest partition, and read back control totals per partition."""
    lines = ORDER_LINE.landed(Landing(spark, data_dir))
    path = scratch_path(spark, "landing")
    land(lines, path)
    for latest_date in load_dates(lines)[-1:]:
        land(lines.filter(col(INGEST_DATE) == latest_date), path, latest_date)
    by_ingest_date = read_landing(spark, path, ORDER_LINE.landed_schema).groupBy(
        INGEST_DATE
    )
    return by_ingest_date.agg(
        *line_control_totals(), F.max(MODIFIED_DATE).alias("newest_modified")
    )


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the nine bronze tables from pre-December loads, merge in all loads, and return row counts for each step."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    first_run_counts = ingest.ingest_tables(
        landing.before(DECEMBER_START), warehouse, at=EARLIER_RUN_AT
    )
    second_run_counts = ingest.ingest_tables(landing, warehouse, at=RUN_AT)
    null_key_rows = {
        s.name: ingest.bronze_table(warehouse, s).read().filter(~all_not_null(s.keys))
        for s in SOURCES
    }
    return combine_columns_by_key(
        ["table_name"],
        row_counts(
            {source.name: source.landed(landing) for source in SOURCES}, "landed_rows"
        ),
        first_run_counts.withColumnRenamed("row_count", "rows_after_first"),
        second_run_counts.withColumnRenamed("row_count", "rows_after_second"),
        row_counts(null_key_rows, "null_key_rows"),
    )


def ingest_customer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer-address bridge into bronze on its composite key in two runs; return it with audit columns."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_table(
        landing.before(DECEMBER_START), warehouse, CUSTOMER_ADDRESS, EARLIER_RUN_AT
    )
    return ingest.ingest_table(landing, warehouse, CUSTOMER_ADDRESS, RUN_AT)


def merge_order_line_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze order line table from pre-December loads, then merge in only the later loads."""
    lines = ORDER_LINE.landed(Landing(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    is_prior_load = col(INGEST_DATE) < DECEMBER_START
    for batch, loaded_at in (
        (lines.filter(is_prior_load), EARLIER_RUN_AT),
        (lines.filter(~is_prior_load), RUN_AT),
    ):
        merged = ingest.merge_loads(
            warehouse,
            ORDER_LINE,
            batch.withColumn(LOADED_AT, load_timestamp(loaded_at)),
        )
    return merged


def publish_bronze_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven bronze views, then query each by name and summarize it."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_tables(Landing(spark, data_dir), warehouse, MODELLED_SOURCES, RUN_AT)
    summaries = {
        name: view.agg(
            lit(",".join(view.columns)).alias("column_names"),
            count("*").alias("row_count"),
            F.max(MODIFIED_DATE).alias("newest_modified"),
        )
        for name, view in ingest.publish_views(warehouse, at=RUN_AT).items()
    }
    return union_labelled(summaries, "view_name")


def upsert_customer_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch into the customer table and return all rows, each marked as kept, updated or inserted."""
    landing = Landing(spark, data_dir)
    table = (
        Warehouse.scratch(spark)
        .table(BRONZE, CUSTOMER.name)
        .replace(inputs.newest(landing, CUSTOMER))
    )
    batch = landing.read("customer_batch", CUSTOMER.landed_schema)
    return table.replace(
        upsert(
            table.read(), batch, CUSTOMER.keys, RECENCY_COLUMNS, action="merge_action"
        )
    ).read()


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with new columns to the customer table without rewriting existing files, and return all rows."""
    landing = Landing(spark, data_dir)
    table = (
        Warehouse.scratch(spark)
        .table(BRONZE, CUSTOMER.name)
        .replace(CUSTOMER.landed(landing))
    )
    return table.append(landing.read("customer_batch"), batch="customer_batch").read()


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the untyped order export, quarantine invalid records, and return each record's validation result."""
    export = Landing(spark, data_dir).read("order_text")
    return intake.ingest_untyped(
        Warehouse.scratch(spark),
        "order_export",
        export,
        ORDER_EXPORT_SCHEMA,
        ["record_id"],
    )


def ingest_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV files landed as raw text lines, quarantine malformed lines, and return each line's parse result."""
    lines = Landing(spark, data_dir).read(
        "line_csv", "file_name string, line_no bigint, line_text string"
    )
    records = lines.filter(col("line_no") != 1)
    return intake.ingest_csv_lines(
        Warehouse.scratch(spark), "line_csv", records, LINE_CSV_SCHEMA
    )
