"""Parquet writer shared by stored tables and the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Row hashes and version IDs are hex strings. Snappy does not compress them, while Zstandard halves their size.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new directory, using Zstandard compression unless the session configures a codec."""
    options = {} if df.sparkSession.conf.get(CODEC_SETTING, None) else _COMPRESSION
    df.write.options(**options).parquet(path, partitionBy=partition_by)
