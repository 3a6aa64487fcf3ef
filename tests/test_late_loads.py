"""Test late-arriving, corrected and retracted loads, and keys deleted from an incremental source."""

import shutil
from collections import Counter
from datetime import date, datetime

import pytest

from lakelayers.jobs.ingest import ingest_table
from lakelayers.jobs.snapshots import Snapshot
from lakelayers.plans.histories import build_history
from lakelayers.plans.source_tables import Source
from lakelayers.sources.landing import Landing, land
from tests.support import to_multiset, make_landing_df, count_rows_on_disk

COLUMNS = {"id": "bigint", "label": "string"}
FULL_LOAD_SOURCE = Source("copies", ("id",), COLUMNS)
INCREMENTAL_SOURCE = Source("increments", ("id",), COLUMNS, full_copies=False)
VERSION_COLUMNS = ("id", "label", "valid_from", "valid_to")


def at(day, hour=2):
    return datetime(2024, 12, day, hour)


class SourceHarness:
    """Test harness for a single source's landing directory, bronze table and history."""

    def __init__(self, warehouse, folder, source):
        self.warehouse, self.source = warehouse, source
        self.landing = Landing(warehouse.spark, str(folder / "landing"))
        self.snapshot = Snapshot(warehouse, source)

    def land(self, day, rows):
        records = [
            {"id": key, "label": label, "modified_date": at(day, 0)}
            for key, label in rows
        ]
        path = self.landing.path(self.source.name)
        land(
            make_landing_df(self.landing.spark, self.source, records).coalesce(1),
            path,
            date(2024, 12, day),
        )

    def run(self):
        self.snapshot.update(self.source.landed(self.landing))
        return to_multiset(
            ingest_table(
                self.landing, self.warehouse, self.source, new_loads_only=True
            ),
            "id",
            "label",
        )

    def versions(self):
        return to_multiset(self.snapshot.read(), *VERSION_COLUMNS)

    def fresh_versions(self):
        return to_multiset(
            build_history(self.source.landed(self.landing), self.source),
            *VERSION_COLUMNS,
        )


@pytest.mark.parametrize(
    "source", [FULL_LOAD_SOURCE, INCREMENTAL_SOURCE], ids=lambda source: source.name
)
def test_late_and_corrected_loads_match_full_rebuild(warehouse, tmp_path, source):
    harness = SourceHarness(warehouse, tmp_path, source)
    harness.land(1, [(1, "a"), (2, "a")])
    harness.land(3, [(1, "wrong"), (2, "a"), (9, "wrong"), (None, "wrong")])
    harness.run()

    harness.land(2, [(2, "late"), (3, "late"), (None, "late")])
    harness.land(4, [(4, "d")])
    new_rows = [(3, "late"), (None, "late"), (4, "d")]
    assert harness.run() == Counter(
        [(1, "wrong"), (2, "a"), (9, "wrong"), (None, "wrong"), *new_rows]
    )
    assert (
        harness.versions() == harness.fresh_versions()
        and (2, "late", at(2), at(3)) in harness.versions()
    )

    harness.land(3, [(5, "fixed")])
    assert harness.run() == Counter([(1, "a"), (2, "late"), (5, "fixed"), *new_rows])
    assert harness.versions() == harness.fresh_versions()

    harness.land(4, [])
    assert (
        4,
        "d",
    ) not in harness.run() and harness.versions() == harness.fresh_versions()
    rows_written = count_rows_on_disk(warehouse.root)
    harness.run()
    assert count_rows_on_disk(warehouse.root) == rows_written


def test_expired_loads_keep_their_rows_but_prevent_replay(warehouse, tmp_path):
    harness = SourceHarness(warehouse, tmp_path, INCREMENTAL_SOURCE)
    harness.land(1, [(1, "a")])
    harness.land(3, [(3, "c")])
    harness.run()
    shutil.copytree(
        harness.landing.root,
        tmp_path / "recent",
        ignore=shutil.ignore_patterns("*=2024-12-01"),
    )
    harness.landing = Landing(warehouse.spark, str(tmp_path / "recent"))
    harness.land(4, [(4, "d")])
    assert len(harness.run()) == len(harness.versions()) == 3
    harness.land(3, [(3, "fixed")])
    with pytest.raises(ValueError, match="no longer landed"):
        harness.run()


@pytest.mark.parametrize(
    "source", [FULL_LOAD_SOURCE, INCREMENTAL_SOURCE], ids=lambda source: source.name
)
def test_empty_overwrite_of_oldest_load_is_retraction_not_expiry(
    warehouse, tmp_path, source
):
    harness = SourceHarness(warehouse, tmp_path, source)
    harness.land(1, [(1, "wrong")])
    harness.run()
    harness.land(1, [])
    assert not harness.run() and not harness.versions()


def test_sparse_updates_write_rows_proportional_to_load_size(warehouse, tmp_path):
    harness = SourceHarness(warehouse, tmp_path, INCREMENTAL_SOURCE)
    harness.land(1, [(key, f"old {key}") for key in range(10_000)])
    harness.run()
    harness.land(2, [(key, "new") for key in range(0, 10_000, 500)])
    assert sum(label == "new" for _, label in harness.run()) == 20
    assert count_rows_on_disk(f"{warehouse.root}/bronze") == 10_000 + 20
    assert count_rows_on_disk(f"{warehouse.root}/snapshots") == 10_000 + 2 * 20


def test_reconciliation_closes_and_reopens_keys_and_survives_replay(
    spark, warehouse, tmp_path
):
    harness = SourceHarness(warehouse, tmp_path, INCREMENTAL_SOURCE)
    harness.land(1, [(0, "a"), (1, "a"), (2, "a"), (3, "a")])
    harness.run()
    harness.snapshot.reconcile(spark.range(1), at(3, 12))
    harness.land(4, [(1, "again")])
    harness.run()
    harness.snapshot.reconcile(spark.range(3), at(5, 12))
    expected = Counter(
        [(0, "a", at(1), None), (1, "again", at(4), None), (2, "a", at(5, 12), None)]
        + [(key, "a", at(1), at(3, 12)) for key in (1, 2, 3)]
    )
    assert harness.versions() == expected

    with pytest.raises(ValueError, match="cannot follow"):
        harness.snapshot.reconcile(spark.range(3), at(5, 11))
    harness.land(2, [(0, "late")])
    harness.run()
    del expected[0, "a", at(1), None]
    assert harness.versions() == expected + Counter(
        [(0, "a", at(1), at(2)), (0, "late", at(2), None)]
    )
