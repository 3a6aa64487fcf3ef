"""Daily refresh pipeline, from landed files to validated gold tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from lakelayers.concurrency import DEFAULT_THREADS, run_concurrently
from lakelayers.functions.dates import resolve_run_time
from lakelayers.jobs.build import build_layer
from lakelayers.jobs.checks import CheckReport, check_warehouse
from lakelayers.jobs.feeds import SILVER_FEEDS, publish_silver_feed
from lakelayers.jobs.ingest import ingest_tables, publish_views
from lakelayers.jobs.maintenance import maintain_tables, get_maintenance_configs
from lakelayers.jobs.project import DEFAULT_PROJECT, Project
from lakelayers.jobs.snapshots import update_snapshots
from lakelayers.operators.frames import union_all
from lakelayers.plans.histories import snapshot_name
from lakelayers.plans.source_tables import MODELLED_SOURCES, SOURCES
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import BRONZE, GOLD, SILVER, SNAPSHOTS, Warehouse

log = logging.getLogger(__name__)


def log_stage(stage: str) -> None:
    log.info("Starting stage %s", stage)


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    at: datetime | None = None,
    only: Collection[str] | None = None,
    on_stage: Callable[[str], None] = log_stage,
    threads: int = DEFAULT_THREADS,
    project: Project = DEFAULT_PROJECT,
) -> DataFrame:
    """Refresh the project's tables, or those listed in ``only``, as of ``at`` (default: the current UTC time).

    The result matches a full rebuild from all landed rows, even with late-arriving or redelivered loads. The stages
    are bronze, snapshots, silver, gold (alongside the silver change feeds), checks and, unless a failed rule blocks it,
    maintenance. ``on_stage`` is called before each stage. An error aborts the run but leaves every table readable.
    Stages exchange data only through storage, so rerun the job to recover.

    Returns each table's layer, stored row count and, for silver and gold, number of failed rules.
    """
    at, selected = resolve_run_time(at), project.select(only)
    sources = [source for source in SOURCES if source.name in selected]

    on_stage(BRONZE)
    if sources:
        ingest_tables(
            landing, warehouse, sources, at, new_loads_only=True, threads=threads
        )
        publish_views(
            warehouse, [source for source in sources if source in MODELLED_SOURCES], at
        )

    on_stage(SNAPSHOTS)
    snapshot_sources = [
        source for source in MODELLED_SOURCES if snapshot_name(source) in selected
    ]
    update_snapshots(landing, warehouse, snapshot_sources, threads)

    on_stage(SILVER)
    build_layer(warehouse, SILVER, at, selected, project, threads)

    on_stage(GOLD)
    feed_jobs = [
        partial(publish_silver_feed, warehouse, name, at.date())
        for name in SILVER_FEEDS
        if name in selected
    ]
    run_concurrently(
        warehouse.spark,
        partial(build_layer, warehouse, GOLD, at, selected, project, threads),
        *feed_jobs,
    )

    on_stage("checks")
    check_report = check_warehouse(landing, warehouse, at, selected, project)

    if not check_report.blocks_upkeep:
        on_stage("maintenance")
        table_ids = {(project.layers[name], name) for name in selected}
        maintain_tables(
            warehouse,
            [
                config
                for config in get_maintenance_configs(project)
                if (config.layer, config.table) in table_ids
            ],
            threads,
        )
    return union_all(
        _build_table_report(warehouse, project.layers[name], name, check_report)
        for name in selected
    )


def _build_table_report(
    warehouse: Warehouse, layer: str, name: str, check_report: CheckReport
) -> DataFrame:
    failed_count = (
        sum(table == name for table, _, _ in check_report.failed_rules)
        if layer in (SILVER, GOLD)
        else None
    )
    return (
        warehouse.table(layer, name)
        .read()
        .agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(failed_count).cast("int").alias("failed_rules"),
        )
    )
