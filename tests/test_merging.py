from collections import Counter

import pytest

from lakelayers.operators.cleaning import cast_columns, latest_per_key
from lakelayers.operators.frames import literal_frame
from lakelayers.operators.merge import upsert_latest, upsert
from lakelayers.operators.schemas import (
    SchemaMismatchError,
    union_with_schema_evolution,
)
from tests.support import to_multiset

SCHEMA = "id int, value string, stamp int"


def test_latest_per_key_orders_null_timestamps_last(spark):
    rows = [
        (1, "old", 1),
        (1, "new", 2),
        (1, "new", 2),
        (1, "undated", None),
        (2, "undated", None),
        (None, "x", 9),
    ]
    latest_df = latest_per_key(literal_frame(spark, rows, SCHEMA), ["id"], ["stamp"])
    assert to_multiset(latest_df) == Counter([(1, "new", 2), (2, "undated", None)])


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark):
    target_df = literal_frame(spark, [(1, "a", 5), (2, "b", 5), (None, "n", 5)], SCHEMA)
    batch_df = literal_frame(
        spark,
        [(2, None, 1), (3, "c", 1), (3, "d", 2), (None, "n", 5), (None, "n", 5)],
        SCHEMA,
    )
    assert to_multiset(
        upsert(target_df, batch_df, ["id"], ["stamp"], action="action")
    ) == Counter(
        [
            (1, "a", 5, "kept"),
            (None, "n", 5, "kept"),
            (2, None, 1, "updated"),
            (3, "d", 2, "inserted"),
            (None, "n", 5, "inserted"),
            (None, "n", 5, "inserted"),
        ]
    )


def test_upsert_latest_is_order_independent_and_idempotent(spark):
    first_df = literal_frame(spark, [(1, "a", 5), (2, "b", 1)], SCHEMA)
    second_df = literal_frame(spark, [(1, "stale", 4), (2, "c", 2)], SCHEMA)
    for batches in ([first_df, second_df], [second_df, first_df, second_df]):
        target_df = None
        for batch_df in batches:
            target_df = upsert_latest(target_df, batch_df, ["id"], ["stamp"])
        assert to_multiset(target_df) == Counter([(1, "a", 5), (2, "c", 2)])


def test_schema_evolution_matches_names_case_insensitively_and_appends_new_columns(
    spark,
):
    target_df = literal_frame(spark, [(1, "a", 5)], SCHEMA)
    union_df = union_with_schema_evolution(
        target_df,
        literal_frame(spark, [(True, "b", 2)], "vip boolean, VALUE string, Id int"),
    )
    assert union_df.columns == ["id", "value", "stamp", "vip"]
    assert to_multiset(union_df) == Counter([(1, "a", 5, None), (2, "b", None, True)])


def test_schema_evolution_rejects_type_changes(spark):
    with pytest.raises(SchemaMismatchError, match="id is int in the table but string"):
        union_with_schema_evolution(
            literal_frame(spark, [], SCHEMA), literal_frame(spark, [], "id string")
        )


def test_invalid_cast_returns_null_when_lenient_and_raises_when_strict(spark):
    df = literal_frame(spark, [("7",), ("seven",)], "n string")
    assert to_multiset(cast_columns(df, {"n": "int"}, strict=False)) == Counter(
        [(7,), (None,)]
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        cast_columns(df, {"n": "int"}).collect()
