"""SCD Type 2 histories, and the change feeds and point-in-time views derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelayers.jobs.feeds import (
    CHANGE_DATE,
    follow_feed,
    publish_history_feed,
    publish_sales_changes,
)
from lakelayers.jobs.maintenance import RETENTION_HOURS
from lakelayers.jobs.product_totals import ProductTotals
from lakelayers.jobs.snapshots import Snapshot, update_snapshots
from lakelayers.operators import history
from lakelayers.operators.changes import CHANGE_TYPE
from lakelayers.plans import product_totals
from lakelayers.plans.histories import build_history
from lakelayers.plans.sales_reports import daily_status_totals, status_durations
from lakelayers.plans.source_tables import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESS,
    METADATA_COLUMNS,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    PRODUCT_MODEL,
    Source,
)
from lakelayers.queries import inputs
from lakelayers.queries.timeline import (
    BACKFILL_AT,
    DECEMBER_START,
    HISTORY_AS_OF,
    RUN_AT,
    TODAY,
)
from lakelayers.scratch import materialize
from lakelayers.sources.landing import INGEST_DATE, Landing, load_dates
from lakelayers.sources.tables import StoredTable
from lakelayers.sources.warehouse import FEEDS, SILVER, SNAPSHOTS, Warehouse

CONTACT_COLUMNS = ("company_name", "sales_person", "email_address", "phone")
VERSION_METADATA_COLUMNS = ("scd_id", "updated_at")


def address_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of addresses, closing deleted keys."""
    return _snapshot_in_two_runs(Landing(spark, data_dir), ADDRESS)


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of customers (including password columns), closing deleted keys."""
    return _snapshot_in_two_runs(Landing(spark, data_dir), CUSTOMER)


def customeraddress_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of customer-address links and their address types."""
    return _snapshot_in_two_runs(Landing(spark, data_dir), CUSTOMER_ADDRESS)


def product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of products (including prices and photos), closing deleted keys."""
    return _snapshot_in_two_runs(Landing(spark, data_dir), PRODUCT)


def productmodel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of product models and their descriptions, closing deleted keys."""
    return _snapshot_in_two_runs(Landing(spark, data_dir), PRODUCT_MODEL)


def salesorderheader_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of order headers at daily granularity."""
    return _snapshot_in_two_runs(Landing(spark, data_dir), ORDER_HEADER)


def salesorderdetail_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of order lines at daily granularity."""
    return _snapshot_in_two_runs(Landing(spark, data_dir), ORDER_LINE)


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer history that tracks only contact columns, so it never stores passwords."""
    snapshot = Snapshot(
        Warehouse.scratch(spark), CUSTOMER, CONTACT_COLUMNS, "customer_contact_history"
    )
    return (
        snapshot.update(CUSTOMER.landed(Landing(spark, data_dir)))
        .read()
        .drop(*VERSION_METADATA_COLUMNS)
    )


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each product with its valid-from timestamp."""
    versions = build_history(PRODUCT.landed(Landing(spark, data_dir)), PRODUCT)
    return history.current_versions(versions).drop(
        *VERSION_METADATA_COLUMNS, history.VALID_TO
    )


def scd2_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close keys missing from the latest full snapshot in the pre-December address history, with no other changes."""
    landing = Landing(spark, data_dir)
    (versions,) = update_snapshots(
        landing.before(DECEMBER_START), Warehouse.scratch(spark), [ADDRESS]
    )
    return history.close_deleted_keys(
        versions, inputs.current(landing, ADDRESS), ADDRESS.keys, RUN_AT
    )


def scd2_apply_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a partial batch to the customer history, adding its new columns. Customers not in the batch stay open."""
    landing = Landing(spark, data_dir)
    (versions,) = update_snapshots(
        landing.through(TODAY), Warehouse.scratch(spark), [CUSTOMER]
    )
    batch = CUSTOMER.newest(landing.read("customer_batch")).drop(*METADATA_COLUMNS)
    return history.apply_snapshot(
        versions, batch, CUSTOMER.keys, BACKFILL_AT, close_deleted=False
    )


def scd2_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed customer versions, classified by whether an update or a delete closed them."""
    return history.classify_closed_versions(
        build_history(CUSTOMER.landed(Landing(spark, data_dir)), CUSTOMER),
        CUSTOMER.keys,
    )


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers as recorded in the warehouse as of mid-November."""
    versions = build_history(
        ORDER_HEADER.landed(Landing(spark, data_dir)), ORDER_HEADER
    )
    return history.state_as_of(versions, HISTORY_AS_OF).drop(
        *VERSION_METADATA_COLUMNS, history.SOURCE_TIMESTAMP
    )


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order header history table after purging versions closed more than 30 days ago."""
    snapshot = Snapshot(Warehouse.scratch(spark), ORDER_HEADER).update(
        ORDER_HEADER.landed(Landing(spark, data_dir))
    )
    return (
        snapshot.expire(RETENTION_HOURS[SNAPSHOTS], RUN_AT)
        .read()
        .drop(*VERSION_METADATA_COLUMNS)
    )


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each order stayed in each status."""
    headers = ORDER_HEADER.landed(Landing(spark, data_dir))
    return status_durations(
        build_history(headers, ORDER_HEADER, tracked=["order_status"]), TODAY
    )


def daily_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and total value of orders in each status on each day."""
    headers = ORDER_HEADER.landed(Landing(spark, data_dir))
    return daily_status_totals(
        build_history(headers, ORDER_HEADER, tracked=["order_status", "total_due"]),
        TODAY,
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the inserts, updates and deletes between consecutive full snapshots of the product table."""
    feed = _publish_product_feed(Landing(spark, data_dir), Warehouse.scratch(spark))
    return feed.read().select(*PRODUCT.columns, CHANGE_DATE, CHANGE_TYPE)


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a downstream replica of the product table in two runs, using only the change feed."""
    warehouse = Warehouse.scratch(spark)
    feed = _publish_product_feed(Landing(spark, data_dir), warehouse)
    replica = follow_feed(
        feed,
        warehouse.keyed_table(SILVER, "product_copy", PRODUCT.keys),
        before=DECEMBER_START,
    )
    return follow_feed(feed, replica).read()


def silver_salesorder_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the line-level sales changes from loads since the start of December."""
    return publish_sales_changes(
        Landing(spark, data_dir), Warehouse.scratch(spark), DECEMBER_START, TODAY
    )


def incremental_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-product sales totals from pre-December loads, then update them incrementally from the change feed."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    prior_sales = materialize(
        inputs.sales(landing.before(DECEMBER_START)).select(
            *product_totals.SALES_COLUMNS
        )
    )
    totals = ProductTotals(warehouse).rebuild(prior_sales)
    return totals.apply(
        publish_sales_changes(landing, warehouse, DECEMBER_START, TODAY),
        prior_sales,
        TODAY,
    ).read()


def _snapshot_in_two_runs(landing: Landing, source: Source) -> DataFrame:
    """Backfill the history from all but the latest load, then apply that load incrementally as a daily run would."""
    landed = source.landed(landing)
    snapshot = Snapshot(Warehouse.scratch(landing.spark), source)
    snapshot.update(landed.filter(~col(INGEST_DATE).isin(load_dates(landed)[-1:])))
    return snapshot.update(landed).read()


def _publish_product_feed(landing: Landing, warehouse: Warehouse) -> StoredTable:
    """Publish the change feed for pre-December loads, then update the history and append only the later changes."""
    snapshot = Snapshot(warehouse, PRODUCT)
    feed = warehouse.table(FEEDS, PRODUCT.name)
    publish_history_feed(
        feed,
        snapshot.update(PRODUCT.landed(landing.before(DECEMBER_START))).read(),
        PRODUCT.keys,
    )
    return publish_history_feed(
        feed,
        snapshot.update(PRODUCT.landed(landing)).read(),
        PRODUCT.keys,
        since=DECEMBER_START,
    )
