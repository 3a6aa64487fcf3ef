"""Streaming jobs match the batch results regardless of arrival order and when a micro-batch is replayed."""

import os
import random
import time
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakelayers.plans.source_tables import ORDER_HEADER, ORDER_LINE
from lakelayers.queries import load_expected_sql
from lakelayers.sources.landing import Landing, land
from lakelayers.sources.tables import StoredTable
from lakelayers.streaming.files import read_landing_stream
from lakelayers.streaming.lines import (
    LineDeduplicationJob,
    LineHistoryJob,
    LoadQualityJob,
)
from lakelayers.streaming.memory import LatestRowStore
from lakelayers.streaming.orders import HeaderIngestJob, MonthlyOrdersJob
from lakelayers.streaming.sales import SilverSalesJob
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_landing_df,
    count_rows_on_disk,
)


class FileStreamHarness:
    """Feeds rows from the edge-case landing area into stream input directories, one file at a time."""

    def __init__(self, spark, landing, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        self.tables = {
            s: pq.read_table(f"{landing}/{s.landed_name}.parquet")
            for s in (ORDER_HEADER, ORDER_LINE)
        }
        for source in self.tables:
            (folder / source.name).mkdir()

    def halves(self, source):
        """Shuffle the source's rows and split them into two halves that each span all loads."""
        rows = self.tables[source].to_pylist()
        random.Random(11).shuffle(rows)
        return rows[::2], rows[1::2]

    def drop(self, source, rows):
        self.files += 1
        table = pa.Table.from_pylist(rows, self.tables[source].schema)
        pq.write_table(table, self.folder / source.name / f"{self.files}.parquet")

    def run(self, job, *sources):
        job.start(
            *(
                read_landing_stream(self.spark, str(self.folder / s.name), s)
                for s in sources
            )
        ).awaitTermination()


@pytest.fixture
def inbox(spark, odd_landing, tmp_path):
    return FileStreamHarness(spark, odd_landing, tmp_path)


@pytest.fixture
def crash(monkeypatch):
    """Run a stream and inject a failure right after it writes the given table, before Spark commits the batch."""

    def run_with_failure(table_name, run_stream):
        original_register = StoredTable.register

        def register_then_fail(self):
            original_register(self)
            if self.path.endswith(f"/{table_name}"):
                raise RuntimeError("made to fail")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made to fail"
        ):
            patch.setattr(StoredTable, "register", register_then_fail)
            run_stream()

    return run_with_failure


@pytest.mark.parametrize(
    ("job", "last_written", "sql"),
    [
        (HeaderIngestJob, "bronze/live", "stream_ingest_orders"),
        (MonthlyOrdersJob, "gold/live", "stream_monthly_orders"),
        (MonthlyOrdersJob, "stream_state/live_orders", "stream_monthly_orders"),
    ],
)
def test_header_jobs_handle_unordered_rows_and_failures(
    inbox, crash, warehouse, odd_landing, job, last_written, sql
):
    for half in inbox.halves(ORDER_HEADER):
        inbox.drop(ORDER_HEADER, half)
        crash(last_written, lambda: inbox.run(job(warehouse, "live"), ORDER_HEADER))
        inbox.run(job(warehouse, "live"), ORDER_HEADER)
    assert_matches_sql(
        job(warehouse, "live").read().toArrow(), load_expected_sql(sql), odd_landing
    )


def test_null_key_headers_are_quarantined_exactly_once(
    inbox, crash, warehouse, odd_landing
):
    job = HeaderIngestJob(warehouse)
    inbox.drop(ORDER_HEADER, sum(inbox.halves(ORDER_HEADER), []))
    crash(f"quarantine/{job.name}", lambda: inbox.run(job, ORDER_HEADER))
    inbox.run(job, ORDER_HEADER)
    quarantined = job.quarantine.read().drop("batch_id").toArrow()
    assert quarantined.num_rows > 0
    assert_matches_sql(
        quarantined,
        "FROM raw_salesorderheader WHERE sales_order_id IS NULL",
        odd_landing,
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (LineDeduplicationJob, "stream_drop_redeliveries"),
        (LoadQualityJob, "stream_load_quality"),
    ],
)
def test_stateful_line_jobs_handle_unordered_rows_and_restart(
    inbox, warehouse, odd_landing, job, sql
):
    for half in inbox.halves(ORDER_LINE):
        inbox.drop(ORDER_LINE, half)
        inbox.run(job(warehouse), ORDER_LINE)
    assert_matches_sql(
        job(warehouse).read().toArrow(), load_expected_sql(sql), odd_landing
    )


def test_line_history_is_idempotent_for_multi_load_batches(
    inbox, crash, warehouse, odd_landing
):
    job = LineHistoryJob(warehouse)
    sorted_rows = inbox.tables[ORDER_LINE].sort_by("ingest_date").to_pylist()
    for _, batch_rows in groupby(
        sorted_rows, lambda row: row["ingest_date"].month in (10, 11)
    ):
        inbox.drop(ORDER_LINE, list(batch_rows))
        crash(job.name, lambda: inbox.run(job, ORDER_LINE))
        inbox.run(job, ORDER_LINE)
    versions = job.read().drop("scd_id", "updated_at").toArrow()
    assert_matches_sql(versions, load_expected_sql("stream_order_history"), odd_landing)


def test_late_load_rebuilds_line_history_only_if_earliest_loads_are_available(
    spark, warehouse, tmp_path
):
    full_landing, recent_landing = (
        Landing(spark, f"{tmp_path}/{name}") for name in ("whole", "recent")
    )

    def land_days(landing, *days):
        rows = [
            {
                "sales_order_detail_id": 1,
                "order_qty": day,
                "ingest_date": date(2024, 1, day),
            }
            for day in days
        ]
        land(make_landing_df(spark, ORDER_LINE, rows), landing.path(ORDER_LINE.name))

    def run_job(landing):
        job = LineHistoryJob(warehouse, landing=landing)
        job.start(
            read_landing_stream(spark, full_landing.path(ORDER_LINE.name), ORDER_LINE)
        ).awaitTermination()
        return job.read()

    land_days(full_landing, 1, 3)
    run_job(None)
    land_days(full_landing, 2)
    land_days(recent_landing, 2, 3)
    for landing, expected_error in [
        (None, "cannot follow"),
        (recent_landing, "no longer landed"),
    ]:
        with pytest.raises(StreamingQueryException, match=expected_error):
            run_job(landing)
    first_ts, second_ts, third_ts = (datetime(2024, 1, day, 2) for day in (1, 2, 3))
    expected = Counter(
        [(1, first_ts, second_ts), (2, second_ts, third_ts), (3, third_ts, None)]
    )
    assert (
        to_multiset(run_job(full_landing), "order_qty", "valid_from", "valid_to")
        == expected
    )


def test_lines_join_late_arriving_headers_and_reflect_header_updates(
    inbox, crash, warehouse, odd_landing
):
    job = SilverSalesJob(warehouse)
    sources = (ORDER_HEADER, ORDER_LINE)
    headers = inbox.halves(ORDER_HEADER)
    lines = inbox.halves(ORDER_LINE)
    inbox.drop(ORDER_LINE, lines[0])
    inbox.run(job, *sources)
    assert job.read().isEmpty()

    inbox.drop(ORDER_HEADER, headers[0])
    inbox.drop(ORDER_LINE, lines[1])
    inbox.run(job, *sources)
    inbox.drop(ORDER_HEADER, headers[1])
    crash(f"{job.name}_headers", lambda: inbox.run(job, *sources))
    inbox.run(job, *sources)
    assert_matches_sql(
        job.read().toArrow(), load_expected_sql("stream_silver_salesorder"), odd_landing
    )


def test_compaction_preserves_latest_rows_and_pre_batch_state(spark, warehouse):
    store = LatestRowStore(
        warehouse.table("stream_state", "seen"), ORDER_HEADER, max_folders=2
    )
    for batch_id, (order_id, day) in enumerate([(1, 3), (2, 1), (1, 2), (2, 4)]):
        row = {
            "sales_order_id": order_id,
            "modified_date": datetime(2024, 1, day),
            "revision_number": day,
        }
        store.add(make_landing_df(spark, ORDER_HEADER, [row]), batch_id)

    keys_df = spark.range(5).toDF("sales_order_id")
    columns = ("sales_order_id", "revision_number")
    assert store.table.partitions() == ["2", "3"]
    assert to_multiset(store.newest_of(keys_df), *columns) == Counter([(1, 3), (2, 4)])
    assert to_multiset(store.newest_of(keys_df, before=3), *columns) == Counter(
        [(1, 3), (2, 1)]
    )


def test_stream_reads_partitioned_landing_output(
    spark, warehouse, odd_landing, tmp_path
):
    path = str(tmp_path / "landed")
    job = LoadQualityJob(warehouse)
    land(ORDER_LINE.landed(Landing(spark, odd_landing)), path)
    query = job.start(read_landing_stream(spark, path, ORDER_LINE, files_per_batch=3))
    query.awaitTermination()
    assert len(query.recentProgress) > 1
    assert_matches_sql(
        job.read().toArrow(), load_expected_sql("stream_load_quality"), odd_landing
    )


def test_stream_reads_file_ten_days_older_than_latest(inbox, warehouse, odd_landing):
    job = LoadQualityJob(warehouse)
    ten_days_ago = time.time() - 10 * 86_400
    first_half, second_half = inbox.halves(ORDER_LINE)
    inbox.drop(ORDER_LINE, first_half)
    inbox.run(job, ORDER_LINE)
    inbox.drop(ORDER_LINE, second_half)
    os.utime(inbox.folder / ORDER_LINE.name / "2.parquet", (ten_days_ago, ten_days_ago))
    inbox.run(job, ORDER_LINE)
    assert_matches_sql(
        job.read().toArrow(), load_expected_sql("stream_load_quality"), odd_landing
    )


def test_overwriting_landing_partition_recomputes_row_count(spark, warehouse, tmp_path):
    path = str(tmp_path / "landed lines")
    job = LoadQualityJob(warehouse)
    for day, row_count, expected in [
        (1, 6, [6]),
        (2, 3, [6, 3]),
        (1, 5, [5, 3]),
        (2, 0, [5]),
    ]:
        land(
            make_landing_df(spark, ORDER_LINE, [{}] * row_count).coalesce(1),
            path,
            date(2024, 1, day),
        )
        job.start(read_landing_stream(spark, path, ORDER_LINE)).awaitTermination()
        assert [row.row_count for row in sorted(job.read().collect())] == expected


@pytest.mark.parametrize(
    ("job", "sources", "amount"),
    [
        (HeaderIngestJob, [ORDER_HEADER], "total_due"),
        (MonthlyOrdersJob, [ORDER_HEADER], "total_due"),
        (LineHistoryJob, [ORDER_LINE], "line_total"),
        (SilverSalesJob, [ORDER_HEADER, ORDER_LINE], "line_total"),
    ],
)
def test_reloaded_values_with_unchanged_timestamp_are_applied(
    spark, warehouse, tmp_path, job, sources, amount
):
    order = {"sales_order_id": 1, "sales_order_detail_id": 1, "customer_id": 1}
    for day, value in [(1, 100), (1, 20), (2, 3)]:
        row = {**order, amount: Decimal(value), "modified_date": datetime(2024, 1, day)}
        for source in sources:
            land(
                make_landing_df(spark, source, [row]).coalesce(1),
                f"{tmp_path}/{source.name}",
                date(2024, 1, day),
            )
        job(warehouse).start(
            *(read_landing_stream(spark, f"{tmp_path}/{s.name}", s) for s in sources)
        ).awaitTermination()
        current_rows = [
            row
            for row in job(warehouse).read().collect()
            if not row.asDict().get("valid_to")
        ]
        assert [row[amount] for row in current_rows] == [value]


def test_compaction_breaks_ties_by_latest_batch(spark, warehouse):
    store = LatestRowStore(
        warehouse.table("stream_state", "seen"), ORDER_HEADER, max_folders=3
    )
    keys_df = spark.range(1, 2).toDF("sales_order_id")
    for batch_id, (order_id, expected) in enumerate([(1, 0), (1, 1), (1, 2), (2, 2)]):
        store.add(
            make_landing_df(
                spark,
                ORDER_HEADER,
                [{"sales_order_id": order_id, "revision_number": batch_id}],
            ),
            batch_id,
        )
        assert to_multiset(store.newest_of(keys_df), "revision_number") == {
            (expected,): 1
        }


@pytest.mark.parametrize(
    ("job", "sources", "layer", "written"),
    [
        (HeaderIngestJob, [ORDER_HEADER], "bronze", 10),
        (LineHistoryJob, [ORDER_LINE], "snapshots", 20),
        (SilverSalesJob, [ORDER_HEADER, ORDER_LINE], "silver", 10),
    ],
)
def test_sparse_updates_write_rows_proportional_to_batch_size(
    inbox, warehouse, job, sources, layer, written
):
    for day, ids in [(1, range(5_000)), (2, range(0, 5_000, 500))]:
        values = {
            "customer_id": day,
            "order_qty": day,
            "ingest_date": date(2024, 1, day),
        }
        for source in sources:
            inbox.drop(
                source,
                [
                    {"sales_order_id": key, "sales_order_detail_id": key, **values}
                    for key in ids
                ],
            )
        inbox.run(job(warehouse), *sources)
    assert count_rows_on_disk(f"{warehouse.root}/{layer}") == 5_000 + written
