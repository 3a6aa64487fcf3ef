"""Z-order clustering, so that Parquet min/max statistics enable data skipping on any of the clustering columns."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, percentile_approx, unix_date
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakelayers.functions.columns import constant_array

MAX_COLUMNS = 3
# Extra bits of grid resolution per column beyond file granularity, so row groups within a file are also ordered.
_EXTRA_BITS = 4
_MAX_BITS = 12
_SAMPLES_PER_CELL = 500


def cluster_by_zorder(
    df: DataFrame, columns: Sequence[str], num_files: int, within: str | None = None
) -> DataFrame:
    """Cluster into at most ``num_files`` sorted partitions of similar size. Write the result without another shuffle.

    A single column may have any sortable type; two or three must be numbers, dates or timestamps. ``within`` is the
    target table's partition column, if it has one. ``df`` is scanned up to three times, twice for statistics, so pass
    a materialized table.
    """
    if not 1 <= len(columns) <= MAX_COLUMNS:
        raise ValueError(f"Cluster by 1 to {MAX_COLUMNS} columns, not {len(columns)}.")
    if len(columns) == 1:
        keyed = df.withColumn("_curve", col(columns[0]))
    else:
        bits = min(
            math.ceil(math.log2(num_files) / len(columns)) + _EXTRA_BITS, _MAX_BITS
        )
        keyed = _with_zorder_value(df, columns, bits)

    # Salt with a hash so range boundaries can split rows with the same Z-value and a frequent value can span files.
    fixed_width = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, (StringType, BinaryType))
    ]
    order = [*([within] if within else []), "_curve", "_spread"]
    salted = keyed.withColumn("_spread", F.hash(*(fixed_width or df.columns)))
    return (
        salted.repartitionByRange(num_files, *order)
        .sortWithinPartitions(*order[:-1], *columns)
        .select(*df.columns)
    )


def _with_zorder_value(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Interleave the bits of each value's quantile. Unlike raw values, quantiles fill the grid regardless of skew."""
    axes = [f"_axis{index}" for index in range(len(columns))]
    with_axes = df.withColumns(
        {axis: _to_numeric(df, column) for axis, column in zip(axes, columns)}
    )
    num_cells = 2**bits
    probabilities = constant_array(
        [cell / num_cells for cell in range(1, num_cells)], "double"
    )
    # A single task merges all the quantile sketches. Sampling keeps them small regardless of the task count.
    sample = with_axes.select(*axes).sample(
        min(1.0, _SAMPLES_PER_CELL * num_cells / max(df.count(), 1)), seed=0
    )
    quantiles = sample.agg(
        *(percentile_approx(axis, probabilities, 8 * num_cells) for axis in axes)
    ).first()

    z_value = lit(0)
    for index, (axis, bounds) in enumerate(zip(axes, quantiles)):
        splits = sorted({bound for bound in bounds or [] if math.isfinite(bound)})
        if not splits:
            continue
        bucket_col = f"_bucket{index}"
        bucketizer = Bucketizer(
            splits=[-math.inf, *splits, math.inf], inputCol=axis, outputCol=bucket_col
        )
        with_axes = bucketizer.setHandleInvalid("keep").transform(with_axes)
        # A frequent value spans several quantiles, so use the middle one.
        coordinates = [
            0,
            *(
                (bisect_left(bounds, split) + bisect_right(bounds, split) + 1) // 2
                for split in splits
            ),
        ]
        codes = constant_array(
            [_spread_bits(value, len(axes)) << index for value in coordinates], "bigint"
        )
        z_value += coalesce(get(codes, col(bucket_col).cast("int")), lit(0))
    return with_axes.select(*df.columns, z_value.alias("_curve"))


def _spread_bits(value: int, stride: int) -> int:
    """Move bit ``n`` to bit ``n * stride``."""
    return sum(
        (value >> bit & 1) << (bit * stride) for bit in range(value.bit_length())
    )


def _to_numeric(df: DataFrame, column: str) -> Column:
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, NumericType):
        return col(column).cast("double")
    if isinstance(data_type, DateType):
        return unix_date(column).cast("double")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return col(column).cast("timestamp").cast("double")
    raise TypeError(
        f"{column} is {data_type.simpleString()} and can only be a cluster column on its own."
    )
