"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakelayers.sources.folders import Folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_get_checkpoint_root(spark)}/lakelayers/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating the lineage.

    The result survives executor loss. Unlike ``checkpoint()``, Parquet supports column pruning and gives the
    optimizer accurate size statistics, whose estimates would otherwise grow without bound in iterative joins.
    The files are deleted when the application exits.
    """
    return RollingCheckpoint().store(rows)


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit. Intended for long-running applications."""
    folder, materialized = _write_to_new_folder(rows)
    try:
        yield materialized
    finally:
        folder.file_system.delete(folder.hadoop_path(), True)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the named aggregates over ``rows`` in the same pass."""
    return RollingCheckpoint().store_observing(rows, **aggregates)


class RollingCheckpoint:
    """A variant of :func:`materialize` for iterative jobs in which each step reads only the previous result.

    Storing a result deletes the previous one, which can no longer be read. At most two results occupy storage at a
    time, regardless of the number of steps.
    """

    def __init__(self):
        self._folder: Folder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        folder, materialized = _write_to_new_folder(rows)
        folder.file_system.deleteOnExit(folder.hadoop_path())
        previous, self._folder = self._folder, folder
        if previous:
            previous.file_system.delete(previous.hadoop_path(), True)
        return materialized

    def store_observing(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        observation = Observation()
        materialized = self.store(
            rows.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        return materialized, observation.get


def _write_to_new_folder(rows: DataFrame) -> tuple[Folder, DataFrame]:
    spark = rows.sparkSession
    folder = Folder(spark, scratch_path(spark, "rows"))
    rows.write.mode("errorifexists").parquet(folder.path)
    return folder, spark.read.schema(rows.schema).parquet(folder.path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakelayers-"))
    return sc.getCheckpointDir()
