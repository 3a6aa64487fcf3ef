"""Overwrite individual partitions of a plain Parquet dataset, such as one ingest date of a landing table.

To a Parquet reader, the result is the same as Spark's dynamic partition overwrite. However, replaced partitions are
archived under ``_replaced``, which readers ignore, so a load that was overwritten by mistake can be recovered.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from lakelayers.functions.dates import resolve_run_time
from lakelayers.sources.folders import Folder
from lakelayers.sources.parquet import write_parquet


def replace_partitions(df: DataFrame, folder: Folder, partition_column: str) -> None:
    """Overwrite the ``<partition_column>=<value>`` partitions for the values present in ``df``."""
    with _staging_folder(folder) as staging:
        write_parquet(df, staging.path, partition_column)


def overwrite_partition(df: DataFrame, folder: Folder, partition_name: str) -> None:
    """Overwrite a single partition directory with ``df``, which may be empty."""
    with _staging_folder(folder) as staging:
        write_parquet(df, staging.subfolder(partition_name).path)


@contextmanager
def _staging_folder(folder: Folder) -> Iterator[Folder]:
    """Yield a hidden staging directory. On success, move its partitions into ``folder``, archiving any they replace."""
    write_id = f"{resolve_run_time():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    staging = folder.subfolder(f"_incoming-{write_id}")
    yield staging
    for name in staging.names("[!_.]*"):
        if folder.exists(name):
            folder.subfolder(name).move_to(
                folder.subfolder(f"_replaced/{write_id}/{name}")
            )
        staging.subfolder(name).move_to(folder.subfolder(name))
    folder.file_system.delete(staging.hadoop_path(), True)
