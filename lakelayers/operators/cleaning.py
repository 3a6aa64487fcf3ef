"""Deduplication and column-wise cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, trim

from lakelayers.functions.columns import all_not_null
from lakelayers.functions.money import round_decimal
from lakelayers.functions.text import blank_to_null
from lakelayers.operators.skew import find_hot_keys, fits_broadcast


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(columns))


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``.

    The filter must stay directly on the row number. Spark then keeps ``k`` rows per key in every map task before the
    shuffle, so a hot key does not send most of the table to one reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key, ordered by the ``recency`` columns with nulls treated as oldest.

    Tied rows should be exact duplicates. If they may differ, add tiebreakers to ``recency`` for a deterministic result.
    """
    return top_k_per_key(
        drop_null_rows(df, keys), keys, newest_first(recency), 1, "_rank"
    ).drop("_rank")


def latest_per_period(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    recency: Sequence[str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`latest_per_key` within each ``period``, in preparation for windows partitioned by key.

    Deduplicating before partitioning by key is safe under any skew, but takes two shuffles. For tables large enough for
    that to matter, only hot keys are deduplicated first, and all later steps reuse a single shuffle by key. Hot keys
    are detected in ``census``, the subset of ``df`` with unbounded rows per key, which should be cheap to scan.
    """
    grain = [*keys, period]
    if fits_broadcast(df):
        return latest_per_key(df, grain, recency)
    if hot_keys := find_hot_keys(df if census is None else census, keys):
        df = df.filter(~hot_keys.is_hot).unionByName(
            latest_per_key(df.filter(hot_keys.is_hot), grain, recency)
        )
    return latest_per_key(drop_null_rows(df, grain).repartition(*keys), grain, recency)


def newest_first(recency: Sequence[str]) -> list[Column]:
    return [desc_nulls_last(name) for name in recency]


def trim_columns(
    df: DataFrame, columns: Sequence[str], null_if_blank: Sequence[str] = ()
) -> DataFrame:
    """Trim both lists of columns, and convert blank values in the ``null_if_blank`` columns to null."""
    return df.withColumns(
        {
            **{name: trim(name) for name in columns},
            **{name: blank_to_null(name) for name in null_if_blank},
        }
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns to the given types. Unless ``strict``, invalid values become null instead of failing the job."""
    return df.withColumns(
        {
            name: col(name).cast(dtype) if strict else col(name).try_cast(dtype)
            for name, dtype in types.items()
        }
    )


def round_measures(df: DataFrame, columns: Sequence[str], scale: int = 2) -> DataFrame:
    return df.withColumns({name: round_decimal(name, scale) for name in columns})
