"""Streaming jobs for order lines."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, regexp_replace
from pyspark.sql.streaming import StreamingQuery

from lakelayers.functions.dates import at_time_of_day, hours_between
from lakelayers.jobs.snapshots import Snapshot
from lakelayers.operators.quality import freshness_status
from lakelayers.operators.skew import shuffle_partitions
from lakelayers.plans.histories import LOAD_TIME
from lakelayers.plans.source_tables import MODIFIED_DATE, ORDER_LINE
from lakelayers.session import temporary_settings
from lakelayers.sources.landing import INGEST_DATE, Landing
from lakelayers.sources.warehouse import BRONZE, OPERATIONS, STREAM_STATE, Warehouse
from lakelayers.streaming.files import BATCH_ID, start

# Keep state on local disk instead of the JVM heap. Checkpoint only each batch's changelog, and disable row count
# metrics to avoid extra lookups.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
ROWS_PER_STATE_STORE = 1_000_000

NULL_COUNT_COLUMNS = {
    "null_line_ids": "sales_order_detail_id",
    "null_order_ids": "sales_order_id",
    "null_product_ids": "product_id",
    "null_quantities": "order_qty",
}


class LineDeduplicationJob:
    """Deduplicates order lines across all loads and appends each distinct version to a Parquet sink exactly once.

    This requires unbounded state, so the state store is disk-backed. Spark shuffles every input row to its state
    partition, so duplicates are first dropped within each Arrow batch to keep heavily repeated rows from causing skew.

    Each state store adds overhead to every micro-batch, and their number is fixed on the first run. There is one per
    shuffle partition, or fewer if ``expected_rows`` is too small to justify that many.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "salesorderdetail_states",
        expected_rows: int | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.stores = shuffle_partitions(warehouse.spark)
        if expected_rows is not None:
            cores = warehouse.spark.sparkContext.defaultParallelism
            self.stores = min(
                self.stores, max(cores, expected_rows // ROWS_PER_STATE_STORE)
            )
        self.path = warehouse.table(BRONZE, name).path

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        def deduplicate_arrow_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                ).aggregate([]).to_batches()

        versions_df = lines_df.drop(INGEST_DATE)
        deduplicated_df = versions_df.mapInArrow(
            deduplicate_arrow_batches, versions_df.schema
        ).dropDuplicates()
        writer = deduplicated_df.writeStream.format("parquet").option("path", self.path)
        settings = {
            **ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(self.stores),
        }
        with temporary_settings(lines_df.sparkSession, settings):
            return start(writer, self.warehouse, self.name, interval)

    def read(self) -> DataFrame:
        return (
            self.warehouse.spark.read.schema(ORDER_LINE.landed_schema)
            .parquet(self.path)
            .drop(INGEST_DATE)
        )


class LineHistoryJob:
    """Applies each micro-batch to the SCD Type 2 history of order lines.

    A batch may contain several loads or a partial load. A late or redelivered load for an earlier date triggers a
    replay of the history from ``landing``, the stream's landing zone. Without ``landing``, such a load fails the stream.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "salesorderdetail_live",
        landing: Landing | None = None,
    ):
        self.warehouse = warehouse
        self.name = name
        self.landing = landing
        self.snapshot = Snapshot(warehouse, ORDER_LINE, name=name)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start(
            lines_df.writeStream.foreachBatch(self.process),
            self.warehouse,
            self.name,
            interval,
        )

    def read(self) -> DataFrame:
        return self.snapshot.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.snapshot.table.properties().get(BATCH_ID, -1) < batch_id:
            self.snapshot.apply(batch, {BATCH_ID: batch_id}, self.landing)


class LoadQualityJob:
    """Maintains row counts, null counts and freshness per load.

    Metrics are stored per file and aggregated over the files still in the landing zone. Replaying a batch is therefore
    idempotent, and the metrics of a redelivered load are recomputed.
    """

    def __init__(self, warehouse: Warehouse, name: str = "load_quality"):
        self.warehouse = warehouse
        self.name = name
        self.table = warehouse.table(OPERATIONS, name)
        self.files = warehouse.table(STREAM_STATE, f"{name}_files")

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        monitored_df = lines_df.select(
            INGEST_DATE,
            MODIFIED_DATE,
            *NULL_COUNT_COLUMNS.values(),
            "_metadata.file_path",
        )
        return start(
            monitored_df.writeStream.foreachBatch(self.process),
            self.warehouse,
            self.name,
            interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def process(self, batch: DataFrame, _batch_id: int) -> None:
        metrics_df = batch.groupBy(INGEST_DATE, "file_path").agg(
            count("*").alias("row_count"),
            *(
                count_if(isnull(column)).alias(name)
                for name, column in NULL_COUNT_COLUMNS.items()
            ),
            F.max(MODIFIED_DATE).alias("newest_modified"),
        )
        if self.files.exists():
            metrics_df = metrics_df.unionByName(
                self._still_landed(self.files.read())
            ).distinct()
        file_metrics_df = self.files.replace(metrics_df).read()
        load_metrics_df = file_metrics_df.groupBy(INGEST_DATE).agg(
            *(F.sum(name).alias(name) for name in ("row_count", *NULL_COUNT_COLUMNS)),
            F.max("newest_modified").alias("newest_modified"),
        )
        age_hours = hours_between(
            "newest_modified", at_time_of_day(INGEST_DATE, LOAD_TIME)
        )
        self.table.replace(
            load_metrics_df.withColumn("freshness", freshness_status(age_hours))
        )

    def _still_landed(self, file_metrics_df: DataFrame) -> DataFrame:
        table_folder = regexp_replace(
            "file_path", f"(/{INGEST_DATE}=[^/]*)?/[^/]*$", ""
        )
        folders = [
            unquote(folder)
            for (folder,) in file_metrics_df.select(table_folder).distinct().collect()
        ]
        if not folders:
            return file_metrics_df
        existing_files_df = self.warehouse.spark.read.load(
            folders, "binaryFile", recursiveFileLookup=True
        )
        return file_metrics_df.join(
            existing_files_df.select("_metadata.file_path"), "file_path", "semi"
        )
