"""Streaming jobs for order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lakelayers.functions.columns import all_not_null
from lakelayers.functions.dates import month_label
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.frames import union_all
from lakelayers.operators.merge import upsert_latest
from lakelayers.plans.source_tables import MODIFIED_DATE, ORDER_HEADER, RECENCY_COLUMNS
from lakelayers.scratch import temporarily_stored
from lakelayers.sources.landing import INGEST_DATE
from lakelayers.sources.warehouse import (
    BRONZE,
    GOLD,
    QUARANTINE,
    STREAM_STATE,
    Warehouse,
)
from lakelayers.streaming.files import BATCH_ID, start
from lakelayers.streaming.memory import LatestRowStore

_ORDER_KEYS = list(ORDER_HEADER.keys)


class HeaderIngestJob:
    """Upserts order headers into a bronze table. The latest load takes precedence, even with an older modified date.

    Rows with a null order ID are quarantined, partitioned by batch ID so that a replayed batch overwrites its own rows.
    """

    def __init__(self, warehouse: Warehouse, name: str = "salesorderheader_live"):
        self.warehouse = warehouse
        self.name = name
        self.table = warehouse.keyed_table(BRONZE, name, _ORDER_KEYS)
        self.quarantine = warehouse.table(QUARANTINE, name)

    def start(
        self, headers_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            headers_df.writeStream.foreachBatch(self.process),
            self.warehouse,
            self.name,
            interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.replace_partition(
            batch.filter(~all_not_null(_ORDER_KEYS)), BATCH_ID, batch_id
        )
        self.table.merge(
            batch,
            lambda target_df: upsert_latest(
                target_df, batch, _ORDER_KEYS, [INGEST_DATE, MODIFIED_DATE]
            ),
        )


class MonthlyOrdersJob:
    """Maintains order totals by month and status, using the latest version of each order that has a customer.

    Totals are updated incrementally: each batch retracts the previous versions of its orders and adds the latest ones.
    """

    _STATE = (
        *_ORDER_KEYS,
        "customer_id",
        "order_date",
        "order_status",
        "online_order_flag",
        "total_due",
        *RECENCY_COLUMNS,
    )

    def __init__(self, warehouse: Warehouse, name: str = "monthly_orders_live"):
        self.warehouse = warehouse
        self.name = name
        self.totals = warehouse.table(GOLD, name)
        self.orders = LatestRowStore(
            warehouse.table(STREAM_STATE, f"{name}_orders"), ORDER_HEADER
        )

    def start(
        self, headers_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        writer = headers_df.select(*self._STATE).writeStream.foreachBatch(self.process)
        return start(writer, self.warehouse, self.name, interval)

    def read(self) -> DataFrame:
        return self.totals.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch to the totals. Deltas are not idempotent, so totals are committed last, with the batch ID."""
        if self.totals.properties().get(BATCH_ID, -1) >= batch_id:
            return
        updates_df = self.orders.add(batch, batch_id)
        with temporarily_stored(
            self.orders.newest_of(updates_df, before=batch_id)
        ) as previous_df:
            metric_dfs = [
                _signed_order_metrics(previous_df, -1),
                _signed_order_metrics(
                    upsert_latest(
                        previous_df, updates_df, _ORDER_KEYS, RECENCY_COLUMNS
                    ),
                    1,
                ),
            ]
            if self.totals.exists():
                metric_dfs.append(self.totals.read())
            measures = [
                F.sum(name).alias(name)
                for name in ("total_orders", "online_orders", "total_due")
            ]
            totals_df = (
                union_all(metric_dfs)
                .groupBy("order_month", "order_status")
                .agg(*measures)
            )
            self.totals.replace(
                totals_df.filter(col("total_orders") > 0),
                properties={BATCH_ID: batch_id},
            )


def _signed_order_metrics(orders_df: DataFrame, sign: int) -> DataFrame:
    return drop_null_rows(orders_df, ["customer_id"]).select(
        month_label("order_date").alias("order_month"),
        "order_status",
        lit(sign).alias("total_orders"),
        when(col("online_order_flag"), sign).otherwise(0).alias("online_orders"),
        (coalesce("total_due", lit(0)) * sign).cast("decimal(38,4)").alias("total_due"),
    )
