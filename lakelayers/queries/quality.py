"""Data quality checks, audits and column profiling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakelayers.concurrency import run_concurrently
from lakelayers.jobs.checks import check_tables
from lakelayers.jobs.intake import quarantine_incomplete
from lakelayers.jobs.snapshots import update_snapshots
from lakelayers.operators import quality
from lakelayers.operators.frames import union_labelled
from lakelayers.operators.profiling import approximate_column_stats, exact_column_stats
from lakelayers.plans import audits, gold, marts
from lakelayers.plans.bronze import view_name
from lakelayers.plans.histories import build_history
from lakelayers.plans.rules import (
    ACCEPTED_CODES,
    FOREIGN_KEYS,
    MANDATORY_HEADER_COLUMNS,
)
from lakelayers.plans.source_tables import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESS,
    METADATA_COLUMNS,
    MODELLED_SOURCES,
    MODIFIED_DATE,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    PRODUCT_MODEL,
    SOURCES,
)
from lakelayers.queries import inputs
from lakelayers.queries.timeline import RUN_AT, TODAY
from lakelayers.scratch import materialize
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import Warehouse


def run_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the nine landing tables."""
    return check_tables(inputs.landed_tables(Landing(spark, data_dir))).results


def run_bronze_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the seven bronze views."""
    landing = Landing(spark, data_dir)
    return check_tables(
        {
            view_name(source): inputs.bronze_view(landing, source)
            for source in MODELLED_SOURCES
        }
    ).results


def run_silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the three silver tables."""
    landing = Landing(spark, data_dir)
    tables = {
        "silver_customer": inputs.customers(landing),
        "silver_product": inputs.products(landing),
        "silver_salesorder": inputs.sales(landing),
    }
    return check_tables(tables).results


def run_gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the three gold KPI tables."""
    landing = Landing(spark, data_dir)
    sales = materialize(inputs.sales(landing).select(*gold.SALES_COLUMNS))
    tables = {
        "gold_sales_summary": gold.sales_summary(sales),
        "gold_customer_lifetime_value": gold.customer_lifetime_value(
            sales, inputs.customers(landing), TODAY
        ),
        "gold_product_performance": gold.product_performance(
            sales, inputs.products(landing)
        ),
    }
    return check_tables(tables).results


def run_mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the two dimension tables and the sales fact table."""
    landing = Landing(spark, data_dir)
    read_current = partial(inputs.current, landing)
    read_latest = partial(inputs.newest, landing)
    update_line_snapshot = partial(
        update_snapshots, landing, Warehouse.scratch(spark), [ORDER_LINE]
    )
    fact, customers, products = run_concurrently(
        spark,
        lambda: marts.fact_sales(
            *update_line_snapshot(), read_latest(PRODUCT), read_latest(ORDER_HEADER)
        ),
        lambda: marts.dim_customer(
            read_current(CUSTOMER),
            read_current(CUSTOMER_ADDRESS),
            read_current(ADDRESS),
        ),
        lambda: marts.dim_product(read_current(PRODUCT), read_current(PRODUCT_MODEL)),
    )
    return check_tables(
        {"dim_customer": customers, "dim_product": products, "fact_sales": fact}
    ).results


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of each source table based on its latest modification time."""
    return quality.check_freshness(
        inputs.landed_tables(Landing(spark, data_dir)), MODIFIED_DATE, RUN_AT
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order line IDs in the landing data and report how their rows differ."""
    return audits.find_duplicate_keys(
        ORDER_LINE.landed(Landing(spark, data_dir)), ORDER_LINE
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw order headers that are missing a required value."""
    headers = ORDER_HEADER.landed(Landing(spark, data_dir))
    quarantined = quarantine_incomplete(
        Warehouse.scratch(spark), ORDER_HEADER.name, headers, MANDATORY_HEADER_COLUMNS
    )
    return quarantined.select(
        *MANDATORY_HEADER_COLUMNS, *METADATA_COLUMNS, "missing_columns"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the landing data that are not among their column's accepted values."""
    tables = inputs.landed_tables(
        Landing(spark, data_dir),
        [s for s in SOURCES if s.landed_name in ACCEPTED_CODES],
    )
    return union_labelled(
        {
            name: quality.find_unexpected_values(tables[name], ACCEPTED_CODES[name])
            for name in tables
        }
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys in the landing data, which explain the rows dropped by joins."""
    landing = Landing(spark, data_dir)
    sources = {source.landed_name: source for source in SOURCES}
    child_tables = {
        name: inputs.newest(landing, sources[name])
        for name in {fk.table for fk in FOREIGN_KEYS}
    }
    parent_tables = {
        name: sources[name].landed(landing).select(*sources[name].keys)
        for name in {fk.parent for fk in FOREIGN_KEYS}
    }
    return quality.check_foreign_keys(child_tables, parent_tables, FOREIGN_KEYS)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landing and silver row counts, accounting for every dropped row."""
    landing = Landing(spark, data_dir)
    tables = {
        "silver_customer": (CUSTOMER, inputs.customers(landing)),
        "silver_product": (PRODUCT, inputs.products(landing)),
        "silver_salesorder": (ORDER_LINE, inputs.sales(landing)),
    }
    return union_labelled(
        {
            name: audits.build_row_reconciliation(src.landed(landing), src, df)
            for name, (src, df) in tables.items()
        }
    )


def deleted_keys_in_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and products that were deleted at the source but remain in silver, with their sales."""
    landing = Landing(spark, data_dir)
    sales = materialize(
        inputs.sales(landing).select("customer_id", "product_id", "line_total")
    )
    tables = {
        "silver_customer": (CUSTOMER, inputs.customers(landing)),
        "silver_product": (PRODUCT, inputs.products(landing)),
    }
    return union_labelled(
        {
            name: audits.find_deleted_keys(
                df, build_history(src.landed(landing), src, tracked=[]), src, sales
            )
            for name, (src, df) in tables.items()
        }
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header amounts or line totals do not reconcile."""
    return audits.find_unbalanced_orders(inputs.sales(Landing(spark, data_dir)))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each order line load for rows that a watermark would miss or that would overwrite newer data."""
    return audits.audit_late_arrivals(
        ORDER_LINE.landed(Landing(spark, data_dir)), ORDER_LINE
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for every column of the two order tables."""
    tables = inputs.landed_tables(Landing(spark, data_dir), [ORDER_HEADER, ORDER_LINE])
    return union_labelled({name: exact_column_stats(df) for name, df in tables.items()})


def approx_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost approximate statistics for every column of all nine source tables."""
    tables = inputs.landed_tables(Landing(spark, data_dir))
    return union_labelled(
        {name: approximate_column_stats(df) for name, df in tables.items()}
    )
