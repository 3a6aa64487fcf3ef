"""Exact row numbers, quantile scores and running totals without a single-partition window.

Each operator range-partitions the data, processes the partitions in parallel, and adds offsets from the preceding
partitions. Spark resamples range boundaries on every evaluation, so the partitioned data is materialized before reuse.
Sort orders must be total: end them with a unique key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from lakelayers.functions.columns import (
    all_of,
    constant_array,
    is_orderable,
    to_orderable,
)
from lakelayers.operators.skew import find_hot_keys, shuffle_partitions
from lakelayers.scratch import materialize

DUPLICATES_PER_CHUNK = 20_000
SKETCH_ACCURACY = 1_000

_RANGE = "_range"
_INDEX = "_index"
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = 2**33 - 1


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[Column | str], key_col: str
) -> DataFrame:
    """Prepend a surrogate key column that numbers all rows from 1, without gaps."""
    numbered_df, _ = _add_global_row_number(df, order_by, key_col)
    return numbered_df


def add_quantile_scores(
    df: DataFrame,
    key: str,
    measures: Mapping[str, str],
    num_tiles: int = 5,
    descending: bool = False,
) -> DataFrame:
    """Add one score per ``{score name: measure}``, equal to ``ntile(num_tiles)`` ordered by the measure and ``key``.

    Null measures rank as the smallest value. The measures are unpivoted so that one sort of the measures alone finds
    the last row of every tile. Scores are then computed against those few boundaries. ``df`` is scanned several times.
    """
    exploded = posexplode(
        array(
            *(
                _single_measure_struct(name, measures.values())
                for name in measures.values()
            )
        )
    )
    stacked_df = df.select(key, exploded.alias("_ranking", "_measures")).select(
        key, "_ranking", "_measures.*"
    )
    direction = desc_nulls_last if descending else asc_nulls_first
    numbered_df, total = _add_global_row_number(
        stacked_df, ["_ranking", *map(direction, measures.values()), key], "_position"
    )

    row_count = total // len(measures)
    tile_size, remainder = divmod(row_count, num_tiles)
    rank = col("_position") - col("_ranking").cast("bigint") * row_count
    boundaries_df = numbered_df.filter(
        rank.isin([tile_size * i + min(i, remainder) for i in range(1, num_tiles)])
    )
    # Cast to string so that dates and decimals round-trip through Python unchanged.
    boundaries = boundaries_df.select(
        "_ranking", *(col(name).cast("string") for name in [key, *measures.values()])
    ).collect()
    types = dict(stacked_df.dtypes)

    def is_after_boundary(boundary: Row, measure: str) -> Column:
        # Inside a struct, null compares as the smallest value.
        value = struct(measure)
        bound = struct(lit(boundary[measure]).cast(types[measure]).alias(measure))
        has_greater_key = col(key) > lit(boundary[key]).cast(types[key])
        return (value < bound if descending else value > bound) | (
            (value == bound) & has_greater_key
        )

    return df.withColumns(
        {
            score: _one_plus_count(
                is_after_boundary(row, measure)
                for row in boundaries
                if row["_ranking"] == index
            )
            for index, (score, measure) in enumerate(measures.items())
        }
    )


def add_approximate_quantile_scores(
    df: DataFrame, measures: Mapping[str, str], num_tiles: int = 5
) -> DataFrame:
    """Add one score per ``{score name: numeric measure}``, from 1 (highest values) to ``num_tiles`` (lowest).

    The boundaries come from one pass of quantile sketches and have a rank error of at most 0.1%. No sort is needed,
    and equal values get equal scores. ``df`` is scanned twice.
    """
    # Negate the values so they ascend from best to worst; each boundary is the last value with the better score.
    negated = {
        score: -col(measure).cast("double") for score, measure in measures.items()
    }
    quantiles = [i / num_tiles for i in range(1, num_tiles)]
    sketches = [
        percentile_approx(value, quantiles, SKETCH_ACCURACY).alias(score)
        for score, value in negated.items()
    ]
    bounds = df.agg(*sketches).first()
    return df.withColumns(
        {
            score: _one_plus_count(value > bound for bound in bounds[score] or [])
            for score, value in negated.items()
        }
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount_col: str,
    running_col: str,
    total_col: str,
) -> DataFrame:
    """Add each key's inclusive running total of ``amount_col`` as ``running_col``, and its total as ``total_col``.

    Null is treated as a regular key, and empty ``keys`` gives a single group. Large groups are spread across as many
    range partitions as needed. ``amount_col`` must not contain nulls.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(_RANGE, spark_partition_id())
    )

    # Only groups that cross a partition boundary need an offset, so there are at most two such rows per partition.
    group_window = (
        Window.partitionBy(*keys) if keys else Window.partitionBy(col(_RANGE).isNull())
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, _RANGE)
        .agg(F.sum(amount_col).alias("_own"))
        .select(
            struct(*keys, _RANGE).alias("_piece"),
            (F.sum("_own").over(group_window.orderBy(_RANGE)) - col("_own")).alias(
                "_before"
            ),
            F.sum("_own").over(group_window).alias("_whole"),
            count("*").over(group_window).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )

    local_window = Window.partitionBy(*keys, _RANGE)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums_df = partitioned_df.withColumns(
        {
            running_col: F.sum(amount_col).over(running_window),
            total_col: F.sum(amount_col).over(local_window),
        }
    )
    join_condition = all_of(
        col(name).eqNullSafe(col("_piece")[name]) for name in [*keys, _RANGE]
    )
    return local_sums_df.join(broadcast(offsets_df), join_condition, "left").select(
        *df.columns,
        (col(running_col) + coalesce("_before", lit(0))).alias(running_col),
        coalesce("_whole", total_col).alias(total_col),
    )


def add_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    row_num_col: str = "row_num",
    size: str = "key_rows",
) -> DataFrame:
    """Add a 1-based row number and a row count per key. Other columns break ties; null is treated as a regular key.

    Hot keys are spread across many tasks, and the rest use a plain window. ``df`` should be cheap to scan. Maps and
    variants, at any nesting depth, break ties by their content.
    """
    hot_keys = find_hot_keys(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by, *_tie_breakers(df))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        row_num_col: row_number().over(window).cast("bigint"),
        size: count("*").over(full_window),
    }
    if hot_keys is None:
        return df.withColumns(window_exprs)
    hot_df = _add_row_number_for_hot_keys(
        df.filter(hot_keys.is_hot), keys, order_by, row_num_col, size
    )
    return df.filter(~hot_keys.is_hot).withColumns(window_exprs).unionByName(hot_df)


def _add_row_number_for_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    row_num_col: str,
    size: str,
) -> DataFrame:
    """Number the rows of hot keys across multiple partitions.

    No sort order distinguishes exact duplicates, so they are collapsed into one row with a count and then exploded in
    bounded chunks.
    """
    unorderable_aggs = [
        any_value(field.name).alias(field.name)
        for field in df.schema
        if not is_orderable(field.dataType)
    ]
    grouped_df = df.groupBy(*_tie_breakers(df)).agg(
        count("*").alias("_copies"), *unorderable_aggs
    )
    counts_df = grouped_df.select(*df.columns, "_copies")
    ranked_df = add_running_total(
        counts_df, keys, [*order_by, *_tie_breakers(df)], "_copies", "_last", size
    )
    start = col("_last") - col("_copies") + 1
    chunks_df = ranked_df.withColumn(
        "_first", explode(sequence(start, "_last", lit(DUPLICATES_PER_CHUNK)))
    )
    row_numbers = sequence(
        "_first", least("_last", col("_first") + (DUPLICATES_PER_CHUNK - 1))
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(df.sparkSession), *keys, "_first"
    )
    return repartitioned_df.select(
        *df.columns, explode(row_numbers).alias(row_num_col), size
    )


def _tie_breakers(df: DataFrame) -> list[Column]:
    return [to_orderable(col(field.name), field.dataType) for field in df.schema]


def _add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], row_num_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based global row number, and the total row count. Collects one count per partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    partitioned_df = materialize(
        sorted_df.withColumns({_RANGE: spark_partition_id(), _INDEX: local_index})
    )

    sizes = dict(partitioned_df.groupBy(_RANGE).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1)
    )
    offset = constant_array(offsets, "bigint")[col(_RANGE)]
    return partitioned_df.select(
        (offset + col(_INDEX)).alias(row_num_col), *df.columns
    ), sum(sizes.values())


def _single_measure_struct(selected_measure: str, measures: Iterable[str]) -> Column:
    """Build a struct of all measures in which every field except ``selected_measure`` is null."""
    return struct(
        *(
            when(lit(name == selected_measure), col(name)).alias(name)
            for name in measures
        )
    )


def _one_plus_count(conditions: Iterable[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(1))
