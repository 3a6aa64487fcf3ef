"""Column profiling: statistics for every column of a table, one row per column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    length,
    lit,
    spark_partition_id,
    stack,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakelayers.functions.columns import all_of, quote_name, quote_sql_string
from lakelayers.functions.money import sum_or_zero
from lakelayers.operators.frames import literal_frame, union_allow_missing

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13

_MERGE_TASKS = 256
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def exact_column_stats(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts, numeric and temporal min/max, and maximum string length per column.

    One ``count_distinct`` per column would shuffle a full-width row for every cell. Instead, the table is unpivoted to
    narrow rows with one value column per data type. These are counted by value before the shuffle, and all statistics
    are derived from those counts.
    """
    value_cols = {
        dtype: f"_slot{i}"
        for i, dtype in enumerate(dict.fromkeys(f.dataType for f in df.schema))
    }
    nulls = {dtype: lit(None).cast(dtype) for dtype in value_cols}
    stack_args = []
    for position, field in enumerate(df.schema):
        stack_args.append(lit(position))
        stack_args.extend(
            col(field.name) if field.dataType == dtype else nulls[dtype]
            for dtype in value_cols
        )
    stacked_df = df.select(
        stack(lit(len(df.columns)), *stack_args).alias(
            "_position", *value_cols.values()
        )
    )
    value_counts_df = stacked_df.groupBy(*stacked_df.columns).count()

    def cast_value(from_types: type | tuple[type, ...], to_type: str) -> Column:
        values = [
            col(name).try_cast(to_type)
            for dtype, name in value_cols.items()
            if isinstance(dtype, from_types)
        ]
        return coalesce(*values, lit(None).cast(to_type))

    is_null = all_of(isnull(name) for name in value_cols.values())
    number = cast_value(NumericType, "decimal(38,6)")
    timestamp = cast_value(_TIME_TYPES, "timestamp_ntz")
    stats_df = value_counts_df.groupBy("_position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
        F.max(length(cast_value(StringType, "string"))).alias("max_length"),
    )
    names_df = literal_frame(
        df.sparkSession,
        list(enumerate(df.columns)),
        "_position int, column_name string",
    )
    # At most one row per column is broadcast.
    profile_df = names_df.join(broadcast(stats_df), "_position", "left").drop(
        "_position"
    )
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def approximate_column_stats(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts in one scan, shuffling only HLL sketches.

    Sketches are merged in two stages, since a million scan tasks would otherwise send gigabytes to a single task.
    """
    summaries = [
        expr(
            f"named_struct('column_name', {quote_sql_string(name)}, 'filled', count({column}), "
            f"'sketch', hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS}))"
        )
        for name, column in zip(df.columns, map(quote_name, df.columns))
    ]
    partial_stats_df = (
        df.withColumn("_part", spark_partition_id() % _MERGE_TASKS)
        .groupBy("_part")
        .agg(count("*").alias("rows"), array(*summaries).alias("summaries"))
        .select("rows", inline("summaries"))
    )
    names_df = literal_frame(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    row_count = sum_or_zero("rows")
    non_null_count = sum_or_zero("filled")
    return (
        union_allow_missing([partial_stats_df, names_df])
        .groupBy("column_name")
        .agg(
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            least(
                hll_sketch_estimate(hll_union_agg("sketch", True)), non_null_count
            ).alias("approx_distinct"),
        )
    )
