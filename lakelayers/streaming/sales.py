"""Incrementally maintain line-level sales from separate order header and order line streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from lakelayers.concurrency import parallel_map
from lakelayers.operators.merge import KeySet
from lakelayers.plans import silver
from lakelayers.plans.source_tables import LOADED_AT, ORDER_HEADER, ORDER_LINE
from lakelayers.scratch import temporarily_stored
from lakelayers.sources.warehouse import SILVER, STREAM_STATE, Warehouse
from lakelayers.streaming.files import start
from lakelayers.streaming.memory import LatestRowStore

_ORDER_KEYS = list(ORDER_HEADER.keys)
_LINE_KEYS = list(ORDER_LINE.keys)


class SilverSalesJob:
    """Maintains the silver sales table, without the load timestamp column.

    A stream-stream join cannot wait months for a match or retract rows. Instead, all headers and lines are kept in
    state tables, and each batch recomputes its own lines and those belonging to its headers. The result depends only
    on the accumulated state, so replaying a batch is idempotent.
    """

    def __init__(self, warehouse: Warehouse, name: str = "salesorder_live"):
        self.warehouse = warehouse
        self.name = name
        self.table = warehouse.keyed_table(SILVER, name, _LINE_KEYS)
        self.headers = LatestRowStore(
            warehouse.table(STREAM_STATE, f"{name}_headers"), ORDER_HEADER
        )
        self.lines = LatestRowStore(
            warehouse.table(STREAM_STATE, f"{name}_lines"), ORDER_LINE
        )

    def start(
        self, headers_df: DataFrame, lines_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Union both streams into one query, so they share a checkpoint and never write concurrently."""
        combined_df = headers_df.select(struct("*").alias("header")).unionByName(
            lines_df.select(struct("*").alias("line")), allowMissingColumns=True
        )
        return start(
            combined_df.writeStream.foreachBatch(self.process),
            self.warehouse,
            self.name,
            interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        stores = {"header": self.headers, "line": self.lines}

        def update_state(record_type: str) -> DataFrame:
            return stores[record_type].add(
                batch.filter(isnotnull(record_type)).select(f"{record_type}.*"),
                batch_id,
            )

        new_headers_df, new_lines_df = parallel_map(
            self.warehouse.spark, update_state, stores
        )
        if batch_id == 0:
            self._rebuild(new_headers_df, new_lines_df)
            return

        matched_lines_df = KeySet(new_headers_df, _ORDER_KEYS).within(
            self.lines.read(before=batch_id)
        )
        with (
            temporarily_stored(
                matched_lines_df.select(*_LINE_KEYS).union(
                    new_lines_df.select(*_LINE_KEYS)
                )
            ) as affected_keys_df,
            temporarily_stored(self.lines.newest_of(affected_keys_df)) as lines_df,
        ):
            self._rebuild(self.headers.newest_of(lines_df), lines_df)

    def _rebuild(self, headers_df: DataFrame, lines_df: DataFrame) -> None:
        """Upsert the sales rows for ``lines_df``, deleting those whose header is missing or has no customer."""
        sales_df = silver.sales_lines(headers_df, lines_df, deduplicate=False).drop(
            LOADED_AT
        )
        self.table.merge(lines_df, lambda _: sales_df, may_remove=True)
