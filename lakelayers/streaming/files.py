"""Read landing files as a stream and start streaming queries checkpointed in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakelayers.plans.source_tables import METADATA_COLUMNS, Source
from lakelayers.sources.warehouse import Warehouse

BATCH_ID = "batch_id"
# By default, Spark ignores files over a week older than the latest one. Lifting the limit makes it track all file names.
_UNLIMITED_FILE_AGE = "1000000d"


def read_landing_stream(
    spark: SparkSession, path: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first, using the source's schema.

    There is no file age limit. A redelivered load is picked up as new files, and the files it replaced are skipped if
    they have not been read yet.
    """
    reader = spark.readStream.schema(source.landed_schema).options(
        maxFileAge=_UNLIMITED_FILE_AGE, ignoreMissingFiles=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*source.columns, *METADATA_COLUMNS)


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint.

    With a trigger ``interval`` such as ``5 minutes``, it runs until stopped. Otherwise it processes the available data
    and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )
