"""Table-backed streaming state that tracks the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakelayers.operators.cleaning import latest_per_key
from lakelayers.operators.merge import KeySet
from lakelayers.plans.source_tables import RECENCY_COLUMNS, Source
from lakelayers.sources.tables import StoredTable
from lakelayers.streaming.files import BATCH_ID

MAX_FOLDERS = 100


class LatestRowStore:
    """Stores each micro-batch's latest row per key, partitioned by batch ID.

    Adding a batch writes only its partition, and replaying it overwrites that partition. Once there are ``max_folders``
    earlier partitions, they are compacted into one, which also bounds the number of rows per key. Files are sorted by
    key to enable data skipping on lookups.

    A redelivered load may have different values for the same timestamp and ingest date. Ties go to the higher batch ID.
    """

    def __init__(
        self, table: StoredTable, source: Source, max_folders: int = MAX_FOLDERS
    ):
        self.table = table
        self.source = source
        self.max_folders = max_folders

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's latest row per key and read the result back."""
        prior_batch_ids = self._batches_before(batch_id) if self.table.exists() else []
        if len(prior_batch_ids) >= self.max_folders:
            compacted_df = self._sorted(
                self._newest_stored(self.table.read(prior_batch_ids))
            )
            self.table.replace(
                compacted_df.withColumn(
                    BATCH_ID, lit(max(prior_batch_ids)).cast("bigint")
                ),
                BATCH_ID,
            )
        self.table.replace_partition(
            self._sorted(self.source.newest(batch)), BATCH_ID, batch_id
        )
        return self.table.read([batch_id]).drop(BATCH_ID)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all stored rows, or only those with a batch ID below ``before``. A key may have multiple rows."""
        return self._stored(before).drop(BATCH_ID)

    def newest_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, which should be cheap to scan."""
        return self._newest_stored(
            KeySet(keys_df, self.source.keys).within(self._stored(before))
        )

    def _stored(self, before: int | None) -> DataFrame:
        return self.table.read(None if before is None else self._batches_before(before))

    def _batches_before(self, batch_id: int) -> list[int]:
        return [
            stored_id
            for stored_id in map(int, self.table.partitions())
            if stored_id < batch_id
        ]

    def _newest_stored(self, stored_df: DataFrame) -> DataFrame:
        return latest_per_key(
            stored_df, self.source.keys, [*RECENCY_COLUMNS, BATCH_ID]
        ).drop(BATCH_ID)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.source.keys)
