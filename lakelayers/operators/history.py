"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

A version is open while ``valid_to`` is null. Values are compared with exact, null-safe equality.

Any number of runs is applied in one pass. The input is first deduplicated to one *observation* per key and run, so a
key's window never has more rows than there are runs. Open versions are included as each key's first observation.
Closed versions pass through without a shuffle, as do keys that occur only once in an initial load of large increments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from lakelayers.functions.columns import all_not_null, constant_array, names_where
from lakelayers.functions.dates import load_timestamp, resolve_run_time
from lakelayers.functions.keys import surrogate_key
from lakelayers.operators.cleaning import latest_per_key, latest_per_period
from lakelayers.operators.key_filter import split_duplicate_candidates
from lakelayers.operators.merge import distinct_keys
from lakelayers.operators.schemas import union_with_schema_evolution

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
SCD_COLUMNS = ("scd_id", "updated_at", VALID_FROM, VALID_TO)
RUN_AT = "_run_at"
# The latest source timestamp seen for a version. Later incremental loads need it to detect stale rows.
SOURCE_TIMESTAMP = "_source_stamp"

_NEXT_RUN_AT = "_until"


def apply_full_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    runs: Sequence[datetime],
    keys: Sequence[str],
    columns: Sequence[str],
    ts_col: str,
    check_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply full source snapshots to a history. A key missing from a snapshot counts as deleted and its version closes.

    ``snapshots`` has each row's run time in ``_run_at``. ``runs`` lists those times, including runs with an empty
    snapshot; the first may repeat the history's last run but not precede it. ``columns`` are stored, and a change in
    ``check_columns`` (by default all of them) creates a new version. Duplicate keys within a snapshot resolve to the
    row with the latest ``ts_col``.
    """
    if history is not None and not runs:
        return history
    iso_times = sorted(resolve_run_time(run).isoformat() for run in runs)
    run_times = constant_array(iso_times, "string").cast("array<timestamp_ntz>")
    observations = snapshots.select(
        *columns, RUN_AT, col(ts_col).alias(SOURCE_TIMESTAMP)
    )
    if history is not None:
        current = current_versions(history).filter(col(VALID_FROM) < run_times[0])
        observations = union_with_schema_evolution(
            _to_observations(current), observations
        )

    # An existing version's run is not in run_times. Its position is then 0, so it is valid until the first new run.
    next_run = get(run_times, array_position(run_times, col(RUN_AT)).cast("int"))
    deduped = latest_per_period(
        observations, keys, RUN_AT, [SOURCE_TIMESTAMP], census=snapshots
    ).drop(SOURCE_TIMESTAMP)
    versions = _collapse_to_versions(
        deduped.withColumn(_NEXT_RUN_AT, next_run), keys, check_columns
    )
    return (
        versions
        if history is None
        else union_with_schema_evolution(superseded_versions(history), versions)
    )


def apply_incremental_loads(
    history: DataFrame | None,
    increments: DataFrame,
    first_run: datetime,
    keys: Sequence[str],
    columns: Sequence[str],
    ts_col: str,
    check_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply incremental loads of new and changed rows to a history. Missing keys are not treated as deletes.

    A row whose ``ts_col`` is older than one already seen for its key is stale and ignored. ``first_run``, the earliest
    ``_run_at`` of the increments, may equal the history's last run, so a load can be replayed or applied in parts.
    """
    observations = increments.select(
        *columns,
        RUN_AT,
        col(ts_col).alias(SOURCE_TIMESTAMP),
        lit(True).alias("_arriving"),
    )
    may_change = col(VALID_TO).isNull() | (col(VALID_TO) >= load_timestamp(first_run))
    if history is None:
        observations, unique = split_duplicate_candidates(
            observations.filter(all_not_null([*keys, RUN_AT])), keys
        )
        null_ts = lit(None).cast(unique.schema[RUN_AT].dataType)
        passthrough = unique.select(
            *columns,
            *_new_version_columns(keys),
            null_ts.alias(VALID_TO),
            SOURCE_TIMESTAMP,
        )
    else:
        observations = union_with_schema_evolution(
            _to_observations(history.filter(may_change)), observations
        )
        passthrough = history.filter(~may_change)

    running_window = _run_order_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    non_stale = (
        latest_per_period(
            observations,
            keys,
            RUN_AT,
            [SOURCE_TIMESTAMP, "_arriving"],
            census=increments,
        )
        .withColumn("_newest", F.max(SOURCE_TIMESTAMP).over(running_window))
        .filter(col(SOURCE_TIMESTAMP).eqNullSafe(col("_newest")))
        .drop("_newest", "_arriving")
    )
    return union_with_schema_evolution(
        passthrough, _collapse_to_versions(non_stale, keys, check_columns)
    )


def apply_snapshot(
    history: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    at: datetime | None = None,
    check_columns: Sequence[str] | None = None,
    close_deleted: bool = True,
) -> DataFrame:
    """Apply a single snapshot taken at ``at`` to a history, storing all its columns.

    Raises ``ValueError`` if ``source`` has null or duplicate keys, or if the history has a later run.

    Pass ``close_deleted=False`` if ``source`` is a partial snapshot. A column added to the source is null in older
    versions, so its first value creates a new version.
    """
    at = resolve_run_time(at)
    _require_no_later_run(history, at)
    key_counts = source.groupBy(*keys).agg(count("*").alias("_rows"))
    if invalid := key_counts.filter(~all_not_null(keys) | (col("_rows") > 1)).first():
        raise ValueError(
            f"Keys must be unique and not null, but the source has {invalid[-1]} rows with {invalid[:-1]}."
        )
    snapshot = source.withColumn(RUN_AT, load_timestamp(at))
    if history is None or close_deleted:
        return apply_full_snapshots(
            history, snapshot, [at], keys, source.columns, RUN_AT, check_columns
        )
    present, absent = _split_current_by_presence(history, source, keys)
    updated = apply_full_snapshots(
        present, snapshot, [at], keys, source.columns, RUN_AT, check_columns
    )
    return union_with_schema_evolution(
        superseded_versions(history).unionByName(absent), updated
    )


def close_deleted_keys(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    at: datetime | None = None,
) -> DataFrame:
    """Close the open versions whose key is no longer in the full ``source``, leaving other rows unchanged.

    Raises ``ValueError`` if the history has a run after ``at``.
    """
    at = resolve_run_time(at)
    _require_no_later_run(history, at)
    present, absent = _split_current_by_presence(history, source, keys)
    closed = absent.withColumn(VALID_TO, load_timestamp(at))
    return superseded_versions(history).unionByName(present).unionByName(closed)


def sync_deleted_keys(
    history: DataFrame, deleted: DataFrame, keys: Sequence[str], at: datetime
) -> DataFrame:
    """Close the ``deleted`` keys at ``at``, and reopen any other closed key with its last values.

    A version that opened exactly at ``at`` stays open, since its row existed in the source at that time.
    """
    run_ts = load_timestamp(at)
    is_deleted = col("_absent").isNotNull()
    flagged = history.join(
        distinct_keys(deleted, keys).withColumn("_absent", lit(True)),
        list(keys),
        "left",
    )
    should_close = is_deleted & col(VALID_TO).isNull() & (col(VALID_FROM) < run_ts)
    updated = flagged.withColumn(
        VALID_TO, when(should_close, run_ts).otherwise(col(VALID_TO))
    )
    reopened = superseded_versions(
        latest_per_key(flagged.filter(~is_deleted), keys, [VALID_FROM])
    ).withColumns(
        {
            "scd_id": surrogate_key(*keys, run_ts),
            "updated_at": run_ts,
            VALID_FROM: run_ts,
            VALID_TO: lit(None),
        }
    )
    return updated.unionByName(reopened).select(*history.columns)


def roll_back_history(history: DataFrame, at: datetime) -> DataFrame:
    """Roll back a history built from full snapshots to just before the run at ``at``."""
    run_ts = load_timestamp(at)
    earlier = history.filter(col(VALID_FROM) < run_ts)
    return earlier.withColumn(VALID_TO, when(col(VALID_TO) < run_ts, col(VALID_TO)))


def current_versions(history: DataFrame) -> DataFrame:
    return history.filter(col(VALID_TO).isNull())


def superseded_versions(history: DataFrame) -> DataFrame:
    return history.filter(col(VALID_TO).isNotNull())


def state_as_of(history: DataFrame, at: datetime) -> DataFrame:
    """Return the versions valid at ``at``, with ``valid_from`` inclusive and ``valid_to`` exclusive."""
    as_of = load_timestamp(at)
    return history.filter(
        (col(VALID_FROM) <= as_of) & (col(VALID_TO).isNull() | (col(VALID_TO) > as_of))
    )


def expire_history(
    history: DataFrame, retention_hours: int, at: datetime | None = None
) -> DataFrame:
    """Drop versions closed more than ``retention_hours`` before ``at``. States since that cutoff are unaffected."""
    cutoff = load_timestamp(resolve_run_time(at) - timedelta(hours=retention_hours))
    return history.filter(col(VALID_TO).isNull() | (col(VALID_TO) >= cutoff))


def classify_closed_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify closed versions as ``changed``, with the changed columns, or ``deleted``, with any reinsertion time."""
    tracked_columns = [name for name in value_columns(history) if name not in keys]
    lead_expr = lead(struct(VALID_FROM, *tracked_columns)).over(
        Window.partitionBy(*keys).orderBy(VALID_FROM)
    )
    next_version = col("_following")
    is_update = next_version[VALID_FROM].eqNullSafe(col(VALID_TO))
    changed_columns = names_where(
        {name: ~next_version[name].eqNullSafe(col(name)) for name in tracked_columns}
    )
    return superseded_versions(history.withColumn("_following", lead_expr)).select(
        *keys,
        VALID_FROM,
        VALID_TO,
        when(is_update, "changed").otherwise("deleted").alias("closed_by"),
        when(is_update, changed_columns).alias("changed_columns"),
        when(~is_update, next_version[VALID_FROM]).alias("returned_at"),
    )


def collapse_value_intervals(
    history: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Collapse each key's consecutive versions with the same value of ``column`` into one interval.

    Each interval has ``entered_at``, plus the next interval's start and value as ``left_at`` and ``next_value``.
    """
    window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    value = struct(column)
    interval_starts = history.withColumn(
        "_enters", ~value.eqNullSafe(lag(value).over(window))
    ).filter("_enters")
    return interval_starts.select(
        *keys,
        col(VALID_FROM).alias("entered_at"),
        column,
        lead(VALID_FROM).over(window).alias("left_at"),
        lead(column).over(window).alias("next_value"),
    )


def value_columns(history: DataFrame) -> list[str]:
    """Return the source column names, including keys."""
    return [
        name for name in history.columns if name not in (*SCD_COLUMNS, SOURCE_TIMESTAMP)
    ]


def _require_no_later_run(history: DataFrame | None, at: datetime) -> None:
    last_run = (
        None
        if history is None
        else history.agg(F.max(greatest(VALID_FROM, VALID_TO))).first()[0]
    )
    if last_run and at < last_run:
        raise ValueError(f"A run at {at} cannot follow that of {last_run}.")


def _to_observations(versions: DataFrame) -> DataFrame:
    return versions.withColumn(RUN_AT, col(VALID_FROM)).drop(*SCD_COLUMNS)


def _split_current_by_presence(
    history: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    current = current_versions(history)
    source_keys = distinct_keys(source, keys)
    return current.join(source_keys, list(keys), "semi"), current.join(
        source_keys, list(keys), "anti"
    )


def _run_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(RUN_AT)


def _new_version_columns(keys: Sequence[str]) -> list[Column]:
    """Return the SCD metadata columns for the version that an observation opens."""
    run_ts = col(RUN_AT)
    return [
        surrogate_key(*keys, RUN_AT).alias("scd_id"),
        run_ts.alias("updated_at"),
        run_ts.alias(VALID_FROM),
    ]


def _collapse_to_versions(
    observations: DataFrame, keys: Sequence[str], check_columns: Sequence[str] | None
) -> DataFrame:
    """Collapse each contiguous sequence of unchanged observations into one version.

    Snapshot observations are valid only until the next run (``_until``); incremental ones until their key's next
    observation. A version takes its values from its first observation, and ``_until`` or the source timestamp from
    its last.
    """
    is_snapshot = _NEXT_RUN_AT in observations.columns
    trailing_col = _NEXT_RUN_AT if is_snapshot else SOURCE_TIMESTAMP
    columns = [
        name for name in observations.columns if name not in (RUN_AT, trailing_col)
    ]
    window = _run_order_window(keys)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    tracked_values = struct(*(check_columns or columns))
    flagged = observations.withColumns(
        {
            "_same": tracked_values.eqNullSafe(lag(tracked_values).over(window)),
            "_previous": lag(trailing_col).over(window),
            "_final": last(trailing_col).over(unbounded_window),
        }
    )
    is_continuation = (
        col("_same") & col("_previous").eqNullSafe(col(RUN_AT))
        if is_snapshot
        else col("_same")
    )

    next_start = lead(RUN_AT).over(window)
    last_value = when(next_start.isNull(), col("_final")).otherwise(
        lead("_previous").over(window)
    )
    end_columns: list[Column] = (
        [last_value.alias(VALID_TO)]
        if is_snapshot
        else [next_start.alias(VALID_TO), last_value.alias(SOURCE_TIMESTAMP)]
    )
    return flagged.filter(~is_continuation).select(
        *columns, *_new_version_columns(keys), *end_columns
    )
