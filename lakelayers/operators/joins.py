"""Skew-aware joins for data where a single key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    explode,
    first,
    isnotnull,
    last,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.skew import find_hot_keys, fits_broadcast
from lakelayers.scratch import materialize

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` must be inner, left, semi or anti.

    A lookup within the broadcast threshold is left to Spark's broadcast join. Otherwise hot keys are salted with a hash
    of ``spread_by``, and only their lookup rows are replicated. Adaptive query execution (AQE) alone is not enough: it
    cannot split a skewed join whose lookup side comes directly from a deduplication or aggregation.

    Hot keys are detected in ``census``: any DataFrame that is cheap to scan and has roughly the same keys as ``df``,
    such as its source table. If it is omitted, ``df`` is materialized first to avoid computing it twice.
    """
    keys = list(keys)
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    if census is None:
        df = census = materialize(df)
    hot_keys = find_hot_keys(census, keys)
    if hot_keys is None:
        return df.join(lookup_df, keys, how)

    salted_df = df.withColumn(
        _SALT, pmod(xxhash64(*spread_by), hot_keys.pieces).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), hot_keys.pieces - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each row to its key's latest version whose ``valid_from_col`` is at or before the start of ``date_col``.

    A row that predates all versions of its key gets the earliest one. Rows with a null date or no versions get nulls.

    To avoid a range join, each key's distinct dates are unioned with its versions, resolved with a window, and joined
    back with an equi-join. The number of dates is bounded by the calendar, however many rows the key has.
    """
    df = materialize(df)
    join_keys = [*keys, date_col]
    version = struct(*(name for name in versions_df.columns if name not in keys))
    version_starts_df = versions_df.select(
        *keys, col(valid_from_col).alias("_time"), version.alias("_version")
    )
    dates_df = drop_null_rows(df, join_keys).select(*join_keys).distinct()
    day_starts_df = dates_df.withColumn("_time", col(date_col).cast("timestamp_ntz"))
    timeline_df = version_starts_df.unionByName(day_starts_df, allowMissingColumns=True)

    window = Window.partitionBy(*keys).orderBy("_time", asc_nulls_first(date_col))
    latest = last("_version", True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earliest = first("_version", True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    resolved_df = timeline_df.select(
        *join_keys, coalesce(latest, earliest).alias("_version")
    ).filter(isnotnull(date_col))
    joined_df = lookup_join(df, resolved_df, join_keys, spread_by=spread_by, census=df)
    return joined_df.select(*df.columns, "_version.*")
