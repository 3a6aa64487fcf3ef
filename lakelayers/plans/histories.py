"""SCD Type 2 histories of the source tables. Each load is treated as one run at 02:00 on its ``ingest_date``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lakelayers.functions.dates import at_time_of_day
from lakelayers.operators.history import (
    RUN_AT,
    VALID_TO,
    apply_full_snapshots,
    apply_incremental_loads,
)
from lakelayers.plans.source_tables import MODIFIED_DATE, TIMESTAMP, Source
from lakelayers.sources.landing import INGEST_DATE, load_dates

LOAD_TIME = time(2)


def snapshot_name(source: Source) -> str:
    return f"{source.name}_snapshot"


def run_of(day: date) -> datetime:
    return datetime.combine(day, LOAD_TIME)


def extend_history(
    history: DataFrame | None,
    raw_df: DataFrame,
    ingest_dates: Sequence[date],
    source: Source,
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Extend ``history`` with the rows ingested on ``ingest_dates``.

    Only the key and ``tracked`` columns are stored and compared. The default is all business columns, so a change to
    only the modification timestamp or row identifier does not create a new version.
    """
    columns = (
        list(source.columns)
        if tracked is None
        else list(dict.fromkeys([*source.keys, *tracked]))
    )
    run_times = list(map(run_of, ingest_dates))
    df = raw_df.withColumn(RUN_AT, at_time_of_day(INGEST_DATE, LOAD_TIME))
    if source.full_copies:
        return apply_full_snapshots(
            history, df, run_times, source.keys, columns, MODIFIED_DATE
        )
    return apply_incremental_loads(
        history,
        df,
        min(run_times, default=datetime.max),
        source.keys,
        columns,
        MODIFIED_DATE,
    )


def build_history(
    raw_df: DataFrame, source: Source, tracked: Sequence[str] | None = None
) -> DataFrame:
    """Build the history from all ingested rows in one pass."""
    return extend_history(
        None, raw_df, load_dates(raw_df) if source.full_copies else [], source, tracked
    )


def get_current_values(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return the values of each key's current version without building the history.

    For full-snapshot sources, only the latest snapshot is read.
    """
    if source.full_copies:
        raw_df = raw_df.filter(col(INGEST_DATE).isin(load_dates(raw_df)[-1:]))
    return source.newest(raw_df).select(
        *source.columns, lit(None).cast(TIMESTAMP).alias(VALID_TO)
    )
