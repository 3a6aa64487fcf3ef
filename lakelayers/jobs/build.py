"""Rebuild silver and gold tables from their stored upstream tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from lakelayers.concurrency import DEFAULT_THREADS, parallel_map
from lakelayers.functions.dates import resolve_run_time
from lakelayers.jobs.models import Model, Upstream
from lakelayers.jobs.project import DEFAULT_PROJECT, Project
from lakelayers.sources.warehouse import GOLD, SILVER, Warehouse

log = logging.getLogger(__name__)


def build_layer(
    warehouse: Warehouse,
    layer: str,
    at: datetime | None = None,
    only: Collection[str] | None = None,
    project: Project = DEFAULT_PROJECT,
    threads: int = DEFAULT_THREADS,
) -> dict[str, DataFrame]:
    """Run :func:`build_models` for one layer of the project, optionally limited to the tables in ``only``."""
    if layer not in (SILVER, GOLD):
        raise ValueError(
            f"Only {SILVER} and {GOLD} are built from models, not {layer}."
        )
    selected = project.select(only)
    models = [
        model
        for model in project.models.values()
        if model.layer == layer and model.name in selected
    ]
    return build_models(warehouse, models, at, threads)


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    at: datetime | None = None,
    threads: int = DEFAULT_THREADS,
) -> dict[str, DataFrame]:
    """Overwrite the data and schema of each model's table, and return the tables by name.

    Models run concurrently, but a model that depends on an earlier one waits for it to finish.
    """
    upstream = Upstream(warehouse, resolve_run_time(at))
    built_tables = {}

    def build_model(model: Model) -> tuple[str, DataFrame]:
        return model.name, warehouse.store(
            model.layer, model.name, model.definition(upstream)
        )

    while pending := [model for model in models if model.name not in built_tables]:
        pending_names = [model.name for model in pending]
        ready = [
            model
            for index, model in enumerate(pending)
            if not set(model.inputs) & set(pending_names[:index])
        ]
        built_tables.update(parallel_map(warehouse.spark, build_model, ready, threads))
    return built_tables


def write_backfill(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite a silver table outside the daily job, log its row count, and return it."""
    stored_df = warehouse.store(SILVER, table_name, df)
    log.info("Stored %d rows in %s.%s", stored_df.count(), SILVER, table_name)
    return stored_df
