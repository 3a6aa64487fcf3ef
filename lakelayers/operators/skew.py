"""Broadcast size checks and hot key detection, used to choose an execution plan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_from_arrays, when, xxhash64

from lakelayers.functions.columns import constant_array

# Keys with fewer rows than this are not worth splitting, regardless of table size.
MIN_HOT_ROWS = 10_000

# Expected sample count and number of splits for a key exactly at the hot key threshold.
_SAMPLES_AT_THRESHOLD = 100
_SPLITS_AT_THRESHOLD = 8


@dataclass(frozen=True, eq=False)
class HotKeys:
    """Column expressions for whether a row's key is hot and its number of splits (1 if it is not hot).

    They can be applied to any DataFrame that has the key columns.
    """

    is_hot: Column
    pieces: Column


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Find keys, including null, with more rows than half an average shuffle partition; return ``None`` if none exist.

    Detection samples the key columns, which affects only the plan and never the results. The threshold is a fraction
    of the row count, so the sample and the list of hot keys scale with the number of partitions, not with data volume.
    """
    row_count = df.count()
    if row_count < MIN_HOT_ROWS:
        return None
    threshold = max(MIN_HOT_ROWS, row_count / (2 * shuffle_partitions(df.sparkSession)))
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in df.select(*keys).schema)
    )
    sample_df = df.select(key_hash.alias("fingerprint")).sample(
        _SAMPLES_AT_THRESHOLD / threshold, seed=0
    )
    counts = dict(
        sample_df.groupBy("fingerprint")
        .count()
        .filter(col("count") >= _SAMPLES_AT_THRESHOLD)
        .collect()
    )
    if not counts:
        return None

    # Spark map lookups are linear scans, so put the most frequent keys first.
    hot_hashes = sorted(counts, key=counts.get, reverse=True)
    splits = [
        math.ceil(counts[key] * _SPLITS_AT_THRESHOLD / _SAMPLES_AT_THRESHOLD)
        for key in hot_hashes
    ]
    splits_by_hash = map_from_arrays(
        constant_array(hot_hashes, "bigint"), constant_array(splits, "int")
    )
    is_hot = key_hash.isin(hot_hashes)
    return HotKeys(is_hot, when(is_hot, splits_by_hash[key_hash]).otherwise(1))


def fits_broadcast(df: DataFrame, measured_bytes: int | None = None) -> bool:
    """Whether ``measured_bytes``, or else Spark's estimate, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if measured_bytes is not None:
        return measured_bytes <= threshold
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
