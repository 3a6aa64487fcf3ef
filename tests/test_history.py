import random
from collections import Counter
from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col

from lakelayers.jobs.snapshots import Snapshot
from lakelayers.operators import history
from lakelayers.operators.frames import literal_frame
from lakelayers.plans.histories import build_history, get_current_values
from lakelayers.plans.source_tables import Source
from lakelayers.scratch import materialize
from lakelayers.session import temporary_settings
from tests.odd_landing import generate_edge_case_loads
from tests.support import to_multiset, make_landing_df, nulls_first

COLUMNS = {"id": "bigint", "flag": "boolean"}
FULL_LOAD_SOURCE = Source("copies", ("id",), COLUMNS)
INCREMENTAL_SOURCE = Source("increments", ("id",), COLUMNS, full_copies=False)
LOAD_DATES = [date(2024, 1, day) for day in range(1, 7)]
T1, T2, T3 = (datetime(2024, month, 1) for month in (1, 2, 3))
VERSION_COLUMNS = ("id", "flag", "valid_from", "valid_to")

parametrize_load_types = pytest.mark.parametrize(
    "source", [FULL_LOAD_SOURCE, INCREMENTAL_SOURCE], ids=lambda source: source.name
)


def build_expected_history(records, full_copies):
    """Build the expected SCD Type 2 history by replaying each load in plain Python."""
    closed_versions, open_versions = [], {}
    for load_date in sorted({record["ingest_date"] for record in records}):
        visible_records = [
            r
            for r in records
            if (
                r["ingest_date"] == load_date
                if full_copies
                else r["ingest_date"] <= load_date
            )
        ]
        visible_records.sort(
            key=lambda r: (nulls_first(r["modified_date"]), r["ingest_date"])
        )
        state = {r["id"]: r["flag"] for r in visible_records if r["id"] is not None}
        run_time = datetime.combine(load_date, time(2))
        for key in list(open_versions):
            if key not in state or state[key] != open_versions[key][0]:
                closed_versions.append((key, *open_versions.pop(key), run_time))
        for key, flag in state.items():
            open_versions.setdefault(key, (flag, run_time))
    return Counter(
        closed_versions
        + [(key, *version, None) for key, version in open_versions.items()]
    )


@pytest.fixture(scope="module")
def records():
    return generate_edge_case_loads(random.Random(3), COLUMNS, ("id",), LOAD_DATES)


@pytest.fixture(scope="module")
def three_runs(spark):
    snapshots = {
        T1: [(1, "a"), (2, "b")],
        T2: [(1, None), (3, "c")],
        T3: [(1, None), (2, "b"), (3, "c")],
    }
    history_df = None
    for run_time, rows in snapshots.items():
        history_df = materialize(
            history.apply_snapshot(
                history_df, make_letters_df(spark, rows), ["id"], run_time
            )
        )
    return history_df


def make_letters_df(spark, rows):
    return literal_frame(spark, rows, "id int, letter string")


def spans(history_df):
    return to_multiset(history_df, "id", "letter", "valid_from", "valid_to")


@parametrize_load_types
def test_single_pass_history_matches_sequential_replay(spark, records, source):
    landing_df = make_landing_df(spark, source, records)
    expected = build_expected_history(records, source.full_copies)
    assert to_multiset(build_history(landing_df, source), *VERSION_COLUMNS) == expected
    assert to_multiset(get_current_values(landing_df, source), "id", "flag") == Counter(
        v[:2] for v in expected if v[3] is None
    )


@parametrize_load_types
def test_incremental_updates_match_full_history_and_are_idempotent(
    spark, warehouse, records, source
):
    landing_df = make_landing_df(spark, source, records)
    snapshot = Snapshot(warehouse, source)
    for load_date in (LOAD_DATES[0], LOAD_DATES[3], LOAD_DATES[5]):
        snapshot.update(landing_df.filter(col("ingest_date") <= load_date))
    rows_before_rerun = to_multiset(snapshot.read())
    assert to_multiset(snapshot.read(), *VERSION_COLUMNS) == build_expected_history(
        records, source.full_copies
    )
    assert max(to_multiset(snapshot.read(), "scd_id").values()) == 1
    assert to_multiset(snapshot.update(landing_df).read()) == rows_before_rerun


@pytest.mark.parametrize("broadcast_limit", ["-1", "2000"])
def test_history_with_uncompacted_rows_matches_full_history(
    spark, warehouse, broadcast_limit
):
    def make_load(load_date, ids, flag):
        modified_at = datetime.combine(load_date, time())
        return [
            {
                "id": key,
                "flag": flag,
                "modified_date": modified_at,
                "ingest_date": load_date,
            }
            for key in ids
        ]

    loads = [
        make_load(LOAD_DATES[0], range(1000), True),
        make_load(LOAD_DATES[1], [998, 1000], False),
        make_load(LOAD_DATES[2], [5, 998, None], None),
    ]
    snapshot = Snapshot(warehouse, INCREMENTAL_SOURCE)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        for rows in loads:
            snapshot.apply(make_landing_df(spark, INCREMENTAL_SOURCE, rows))
    assert to_multiset(snapshot.read(), *VERSION_COLUMNS) == build_expected_history(
        sum(loads, []), full_copies=False
    )
    assert snapshot.expire(0, datetime(2024, 2, 1)).read().count() == 1001


def test_incremental_load_can_be_applied_in_multiple_batches(spark, warehouse, records):
    snapshot = Snapshot(warehouse, INCREMENTAL_SOURCE)
    latest_records = [
        record for record in records if record["ingest_date"] == LOAD_DATES[-1]
    ]
    earlier_records = [
        record for record in records if record["ingest_date"] < LOAD_DATES[-1]
    ]
    for batch in (earlier_records + latest_records[::2], latest_records[1::2]):
        snapshot.apply(make_landing_df(spark, INCREMENTAL_SOURCE, batch))
    assert to_multiset(snapshot.read(), *VERSION_COLUMNS) == build_expected_history(
        records, full_copies=False
    )

    with pytest.raises(ValueError, match="cannot follow"):
        snapshot.apply(make_landing_df(spark, INCREMENTAL_SOURCE, earlier_records))


@parametrize_load_types
def test_history_supports_empty_initial_load(spark, warehouse, records, source):
    snapshot = Snapshot(warehouse, source).update(make_landing_df(spark, source, []))
    assert snapshot.read().isEmpty() and snapshot.last_load() is None
    snapshot.update(make_landing_df(spark, source, records))
    assert to_multiset(snapshot.read(), *VERSION_COLUMNS) == build_expected_history(
        records, source.full_copies
    )


def test_history_tracks_null_updates_deletes_and_reinserts(three_runs):
    assert spans(three_runs) == Counter(
        [
            (1, "a", T1, T2),
            (1, None, T2, None),
            (2, "b", T1, T2),
            (2, "b", T3, None),
            (3, "c", T2, None),
        ]
    )


def test_apply_snapshot_is_idempotent(spark, three_runs):
    reapplied_df = history.apply_snapshot(
        three_runs, make_letters_df(spark, [(1, None), (2, "b"), (3, "c")]), ["id"], T3
    )
    assert to_multiset(reapplied_df) == to_multiset(three_runs)


@pytest.mark.parametrize(
    "operator", [history.apply_snapshot, history.close_deleted_keys]
)
def test_rejects_backdated_run(spark, three_runs, operator):
    with pytest.raises(ValueError, match="cannot follow"):
        operator(three_runs, make_letters_df(spark, [(1, "a")]), ["id"], T2)


@pytest.mark.parametrize(
    "rows", [[(1, "a"), (1, "b")], [(None, "x")]], ids=["repeated", "null"]
)
def test_rejects_duplicate_or_null_keys(spark, three_runs, rows):
    with pytest.raises(ValueError, match="unique and not null"):
        history.apply_snapshot(three_runs, make_letters_df(spark, rows), ["id"], T3)


def test_missing_keys_are_closed_by_full_but_not_partial_snapshots(spark, three_runs):
    run_time = datetime(2024, 4, 1)
    assert history.current_versions(
        history.apply_snapshot(three_runs, make_letters_df(spark, []), ["id"], run_time)
    ).isEmpty()
    history_df = history.apply_snapshot(
        three_runs,
        make_letters_df(spark, [(3, "d")]),
        ["id"],
        run_time,
        close_deleted=False,
    )
    assert to_multiset(history.current_versions(history_df), "id", "letter") == Counter(
        [(1, None), (2, "b"), (3, "d")]
    )


def test_only_check_column_changes_create_versions(spark):
    schema = "id int, letter string, note string"
    initial_history_df = history.apply_snapshot(
        None, literal_frame(spark, [(1, "a", "x"), (2, "a", "x")], schema), ["id"], T1
    )
    snapshot_df = literal_frame(spark, [(1, "a", "y"), (2, "b", "y")], schema)
    history_df = history.apply_snapshot(
        materialize(initial_history_df),
        snapshot_df,
        ["id"],
        T2,
        check_columns=["letter"],
    )
    assert to_multiset(history_df, "id", "note", "valid_to") == Counter(
        [(1, "x", None), (2, "x", T2), (2, "y", None)]
    )


def test_state_as_of_includes_valid_from_and_excludes_valid_to(three_runs):
    assert to_multiset(history.state_as_of(three_runs, T2), "id", "letter") == Counter(
        [(1, None), (3, "c")]
    )


def test_expiry_keeps_versions_closed_exactly_at_retention_cutoff(three_runs):
    assert history.expire_history(three_runs, 24, datetime(2024, 2, 2)).count() == 5
    assert (
        history.expire_history(three_runs, 24, datetime(2024, 2, 2, 0, 0, 1)).count()
        == 3
    )


def test_classifies_closed_versions_as_changed_or_deleted(three_runs):
    assert to_multiset(history.classify_closed_versions(three_runs, ["id"])) == Counter(
        [(1, T1, T2, "changed", "letter", None), (2, T1, T2, "deleted", None, T3)]
    )
