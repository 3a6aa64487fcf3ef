"""Landing zone for raw source data, organized by table and ingest date."""

from __future__ import annotations

import dataclasses
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakelayers.sources.folders import Folder
from lakelayers.sources.partitions import replace_partitions, overwrite_partition

INGEST_DATE = "ingest_date"


def read_landing(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the plain Parquet data at ``path``, whether written by :func:`land` or by another tool.

    If no ``schema`` is given, the schemas of all files are merged.
    """
    reader = (
        spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(path)


def land(df: DataFrame, path: str, ingest_date: date | None = None) -> None:
    """Land rows in the folders ``ingest_date=<day>``, or all under ``day``. Days landed before are replaced, no others.

    The rebalance gives a small day one file and splits a large one, such as the first load, over many tasks.
    """
    folder = Folder(df.sparkSession, path)
    if folder.file_system.isFile(folder.hadoop_path()) or folder.names("*.parquet"):
        raise ValueError(
            f"{path} holds files that are not in a folder per day, so no day can be replaced there."
        )
    if ingest_date is None:
        replace_partitions(df.hint("rebalance", INGEST_DATE), folder, INGEST_DATE)
    else:
        overwrite_partition(
            df.drop(INGEST_DATE), folder, f"{INGEST_DATE}={ingest_date}"
        )


def load_dates(df: DataFrame) -> list[date]:
    """Return the sorted, distinct ingest dates. Collects one row per date, regardless of table size."""
    return sorted(row[0] for row in df.select(INGEST_DATE).distinct().collect())


@dataclasses.dataclass(frozen=True)
class Landing:
    """A landing zone with one Parquet file or directory per table, named by the ``layout`` template."""

    spark: SparkSession
    root: str
    layout: str = "raw_{table}.parquet"
    cutoff: date | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.layout.format(table=table)}"

    def before(self, ingest_date: date) -> Landing:
        """Return a view of the landing zone limited to loads before ``ingest_date``."""
        return dataclasses.replace(self, cutoff=ingest_date)

    def through(self, ingest_date: date) -> Landing:
        """Return a view of the landing zone limited to loads on or before ``ingest_date``."""
        return self.before(ingest_date + timedelta(days=1))

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        df = read_landing(self.spark, self.path(table), schema)
        return df if self.cutoff is None else df.filter(col(INGEST_DATE) < self.cutoff)
