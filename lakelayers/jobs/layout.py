"""Compact, cluster and partition tables for faster reads. Rows are unchanged, and old files remain until commit."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, xxhash64

from lakelayers.functions.dates import month_start
from lakelayers.functions.money import sum_or_zero
from lakelayers.operators.clustering import cluster_by_zorder
from lakelayers.sources.tables import CLUSTERED_BY, StoredTable

TARGET_FILE_BYTES = 128 * 2**20
# Data skipping needs multiple files, so clustering splits a small table into this many unless they would be too small.
MIN_FILES_FOR_DATA_SKIPPING = 16
MIN_FILE_BYTES = 2 * 2**20


def file_totals(
    table: StoredTable, partitions: Iterable[object] | None = None
) -> DataFrame:
    """Return a single row with the count and total size in bytes of the table's current data files."""
    return table.files(partitions).agg(
        count("*").alias("file_count"), sum_or_zero("length").alias("size_bytes")
    )


def compact_table(
    table: StoredTable, target_bytes: int = TARGET_FILE_BYTES, flatten: bool = False
) -> StoredTable:
    """Compact a table into files of about ``target_bytes``. Set ``flatten`` to also remove its partitioning.

    Small files are a poor predictor of compacted size. If the first pass is far from the target, a second pass runs
    using the measured size.
    """
    partition_column = None if flatten else table.partition_column()
    size = _size(table)
    for _ in range(2):
        df = table.read()
        num_files = _file_count(size, target_bytes)
        if partition_column:
            table.replace(
                df.repartitionByRange(
                    num_files, partition_column, xxhash64(*df.columns)
                ),
                partition_column,
            )
        else:
            table.replace(df.repartition(num_files))
        size = _size(table)
        if (num_files - 1) * target_bytes / 2 <= size <= num_files * target_bytes * 1.5:
            break
    return table


def cluster_table(
    table: StoredTable,
    columns: Sequence[str],
    files: int | None = None,
    partitions: Sequence[object] | None = None,
) -> StoredTable:
    """Z-order a table, or only the given ``partitions``, by one to three ``columns``.

    Unless ``files`` is given, the file count is derived from the data size, and the table is skipped if it has not
    changed since it was last clustered by these columns.
    """
    partition_column = table.partition_column()
    cluster_properties = {CLUSTERED_BY: ",".join(columns)}
    if files is None and cluster_properties.items() <= table.properties().items():
        return table
    files = files or _clustered_file_count(_size(table, partitions))
    clustered_df = cluster_by_zorder(
        table.read(partitions), columns, files, within=partition_column
    )
    if partitions is None:
        return table.replace(clustered_df, partition_column, cluster_properties)
    return table.replace_partitions(clustered_df, partition_column)


def write_by_month(
    table: StoredTable, df: DataFrame, date_column: str, month_column: str
) -> StoredTable:
    """Write rows partitioned by the calendar month of ``date_column``, with a separate partition for nulls.

    The rebalance hint coalesces a small month into one file and splits a skewed month across multiple tasks.
    """
    rebalanced_df = df.withColumn(month_column, month_start(date_column)).hint(
        "rebalance", month_column
    )
    return table.replace(rebalanced_df, month_column)


def _size(table: StoredTable, partitions: Iterable[object] | None = None) -> int:
    return file_totals(table, partitions).first().size_bytes


def _clustered_file_count(size: int) -> int:
    return max(
        _file_count(size, TARGET_FILE_BYTES),
        min(_file_count(size, MIN_FILE_BYTES), MIN_FILES_FOR_DATA_SKIPPING),
    )


def _file_count(size: int, target_bytes: int) -> int:
    return max(1, math.ceil(size / target_bytes))
