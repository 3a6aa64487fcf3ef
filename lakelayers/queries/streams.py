"""Queries that replay all loads through a streaming job in several batches, restarting the job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayers.plans.source_tables import ORDER_HEADER, ORDER_LINE
from lakelayers.queries.history import VERSION_METADATA_COLUMNS
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import Warehouse
from lakelayers.streaming.lines import (
    LineDeduplicationJob,
    LineHistoryJob,
    LoadQualityJob,
)
from lakelayers.streaming.orders import HeaderIngestJob, MonthlyOrdersJob
from lakelayers.streaming.replay import replay_loads
from lakelayers.streaming.sales import SilverSalesJob


def stream_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order headers from new landing files into bronze, one micro-batch at a time."""
    job = HeaderIngestJob(Warehouse.scratch(spark))
    replay_loads(Landing(spark, data_dir), [ORDER_HEADER], job.start)
    return job.read()


def stream_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order totals by month and status, retracting an order's previous values when it is updated."""
    job = MonthlyOrdersJob(Warehouse.scratch(spark))
    replay_loads(Landing(spark, data_dir), [ORDER_HEADER], job.start)
    return job.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order line stream, emitting each version of a line exactly once."""
    landing = Landing(spark, data_dir)
    job = LineDeduplicationJob(
        Warehouse.scratch(spark), expected_rows=ORDER_LINE.landed(landing).count()
    )
    replay_loads(landing, [ORDER_LINE], job.start)
    return job.read()


def stream_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SCD Type 2 history of order lines as loads arrive."""
    job = LineHistoryJob(Warehouse.scratch(spark))
    replay_loads(Landing(spark, data_dir), [ORDER_LINE], job.start)
    return job.read().drop(*VERSION_METADATA_COLUMNS)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track row counts, null counts and freshness for each load in the order line stream."""
    job = LoadQualityJob(Warehouse.scratch(spark))
    replay_loads(Landing(spark, data_dir), [ORDER_LINE], job.start)
    return job.read()


def stream_silver_salesorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update line-level sales from separate order header and order line streams."""
    job = SilverSalesJob(Warehouse.scratch(spark))
    replay_loads(Landing(spark, data_dir), [ORDER_HEADER, ORDER_LINE], job.start)
    return job.read()
