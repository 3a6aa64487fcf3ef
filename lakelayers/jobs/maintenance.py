"""Nightly table maintenance: retention settings, clustering and column statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from lakelayers.concurrency import DEFAULT_THREADS, parallel_map
from lakelayers.jobs.layout import cluster_table, file_totals
from lakelayers.jobs.project import Project
from lakelayers.operators.frames import (
    empty_frame,
    combine_columns_by_key,
    literal_frame,
    union_all,
)
from lakelayers.operators.profiling import approximate_column_stats
from lakelayers.sources.tables import StoredTable
from lakelayers.sources.warehouse import (
    BRONZE,
    GOLD,
    OPERATIONS,
    SILVER,
    SNAPSHOTS,
    Warehouse,
)

log = logging.getLogger(__name__)

# Retention period for superseded data: 30 days, or 90 days for gold.
RETENTION_HOURS = {BRONZE: 720, SNAPSHOTS: 720, SILVER: 720, GOLD: 2160}

STATISTICS_TABLE = "column_statistics"
REPORT_SCHEMA = (
    "layer string, table_name string, retention_hours int, cluster_columns string, "
    "row_count bigint, file_format string, file_count bigint, size_bytes bigint"
)

_TABLE_KEY_COLUMNS = ("layer", "table_name")
_RETENTION_PROPERTY = "retention_hours"
_SETTINGS_SCHEMA = "layer string, table_name string, retention_hours int, cluster_columns string, file_format string"


@dataclass(frozen=True)
class MaintenanceConfig:
    """A table to maintain, and the filter and join columns to cluster it by."""

    layer: str
    table: str
    cluster_by: tuple[str, ...] = ()


MAINTENANCE_CONFIGS = (
    MaintenanceConfig(BRONZE, "address"),
    MaintenanceConfig(BRONZE, "customer", ("customer_id",)),
    MaintenanceConfig(BRONZE, "customeraddress"),
    MaintenanceConfig(BRONZE, "product", ("product_id", "product_category_id")),
    MaintenanceConfig(BRONZE, "productcategory"),
    MaintenanceConfig(BRONZE, "productdescription"),
    MaintenanceConfig(BRONZE, "productmodel"),
    MaintenanceConfig(BRONZE, "salesorderdetail", ("sales_order_id", "product_id")),
    MaintenanceConfig(BRONZE, "salesorderheader", ("customer_id", "order_date")),
    MaintenanceConfig(SILVER, "customer", ("customer_id",)),
    MaintenanceConfig(SILVER, "product", ("product_id",)),
    MaintenanceConfig(
        SILVER, "salesorder", ("customer_id", "order_date", "product_id")
    ),
    MaintenanceConfig(SILVER, "silver_customer", ("customer_id",)),
    MaintenanceConfig(SILVER, "silver_product", ("product_id",)),
    MaintenanceConfig(
        SILVER, "silver_salesorder", ("customer_id", "order_date", "product_id")
    ),
    MaintenanceConfig(GOLD, "dim_customer"),
    MaintenanceConfig(GOLD, "dim_product"),
    MaintenanceConfig(GOLD, "fact_sales"),
    MaintenanceConfig(GOLD, "gold_sales_summary"),
    MaintenanceConfig(GOLD, "gold_customer_lifetime_value"),
    MaintenanceConfig(GOLD, "gold_product_performance"),
)


def get_maintenance_configs(project: Project) -> list[MaintenanceConfig]:
    """Return the default configs, plus retention and statistics configs for the project's additional models."""
    default_tables = {(config.layer, config.table) for config in MAINTENANCE_CONFIGS}
    return [
        *MAINTENANCE_CONFIGS,
        *(
            MaintenanceConfig(m.layer, m.name)
            for m in project.models.values()
            if (m.layer, m.name) not in default_tables
        ),
    ]


def maintain_tables(
    warehouse: Warehouse,
    configs: Sequence[MaintenanceConfig] = MAINTENANCE_CONFIGS,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Run maintenance on the configured tables that exist and report their row counts, file counts and sizes.

    The retention period is recorded as a table property. Statistics for all columns are written to the catalog and to
    ``operations.column_statistics``, preserving the statistics of other tables.
    """
    spark = warehouse.spark
    tables = _get_existing_tables(warehouse, configs)
    if not tables:
        return empty_frame(spark, REPORT_SCHEMA)
    parallel_map(
        spark, lambda config: _maintain_table(tables[config], config), tables, threads
    )

    def union_metrics(metric_fn: Callable[[StoredTable], DataFrame]) -> DataFrame:
        return union_all(
            _add_table_identifiers(metric_fn(table), config)
            for config, table in tables.items()
        )

    stats_df = union_metrics(lambda table: approximate_column_stats(table.read()))
    stats_table = warehouse.table(OPERATIONS, STATISTICS_TABLE)
    is_maintained = concat_ws(".", *_TABLE_KEY_COLUMNS).isin(
        [f"{config.layer}.{config.table}" for config in tables]
    )
    if stats_table.exists():
        stats_df = stats_df.unionByName(stats_table.read().filter(~is_maintained))
    counts_df = (
        stats_table.replace(stats_df)
        .read()
        .filter(is_maintained)
        .select(*_TABLE_KEY_COLUMNS, "row_count")
    )
    settings = [
        (
            c.layer,
            c.table,
            RETENTION_HOURS[c.layer],
            ",".join(c.cluster_by) or None,
            "parquet",
        )
        for c in tables
    ]
    report_df = combine_columns_by_key(
        _TABLE_KEY_COLUMNS,
        literal_frame(spark, settings, _SETTINGS_SCHEMA),
        counts_df,
        union_metrics(file_totals),
    )
    return report_df.select(*StructType.fromDDL(REPORT_SCHEMA).names)


def _get_existing_tables(
    warehouse: Warehouse, configs: Sequence[MaintenanceConfig]
) -> dict[MaintenanceConfig, StoredTable]:
    tables = {}
    for config in configs:
        table = warehouse.table(config.layer, config.table)
        if table.exists():
            tables[config] = table
        else:
            log.warning(
                "Skipping %s.%s, which has not been stored", config.layer, config.table
            )
    return tables


def _maintain_table(table: StoredTable, config: MaintenanceConfig) -> None:
    if table.properties().get(_RETENTION_PROPERTY) != RETENTION_HOURS[config.layer]:
        table.set_properties(**{_RETENTION_PROPERTY: RETENTION_HOURS[config.layer]})
    if config.cluster_by:
        cluster_table(table, config.cluster_by)
    table.analyze()


def _add_table_identifiers(df: DataFrame, config: MaintenanceConfig) -> DataFrame:
    return df.select(
        lit(config.layer).alias("layer"), lit(config.table).alias("table_name"), "*"
    )
