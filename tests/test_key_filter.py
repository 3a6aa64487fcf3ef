"""Test that rows unaffected by a large table's deduplication, history build or merge bypass the shuffle."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullif

from lakelayers.operators import key_filter
from lakelayers.operators.key_filter import KeyBloomFilter, split_duplicate_candidates
from lakelayers.plans.histories import build_history
from lakelayers.plans.source_tables import ORDER_HEADER, ORDER_LINE
from lakelayers.queries import load_expected_sql
from lakelayers.sources.landing import Landing, land
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_order_lines_df,
    count_shuffled_rows,
)

pytestmark = pytest.mark.usefixtures("filtered_plans")


@pytest.mark.parametrize("words", [1, 2**17], ids=["full", "roomy"])
@pytest.mark.parametrize(
    ("ours", "theirs"), [("int", "bigint"), ("string", "string"), ("double", "bigint")]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, ours, theirs
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", words)
    df = spark.range(-500, 500).select(
        "id", nullif("id", lit(1)).cast(ours).alias("key")
    )
    candidates_df, unmatched_df = KeyBloomFilter(
        spark.range(-500, 500, 10).select(col("id").cast(theirs).alias("key"))
    ).split(df)
    assert to_multiset(candidates_df) + to_multiset(unmatched_df) == to_multiset(df)
    assert all(row_id % 10 for (row_id,) in to_multiset(unmatched_df, "id"))


def test_only_unique_keys_are_excluded_from_duplicate_candidates(spark):
    df = spark.range(1_100).select(
        (col("id") % 1_000).alias("key"), lit(None).cast("string").alias("part")
    )
    candidates_df, unique_df = split_duplicate_candidates(df, ["key", "part"])
    assert to_multiset(candidates_df) + to_multiset(unique_df) == to_multiset(df)
    assert len(to_multiset(unique_df)) > 850 and min(to_multiset(unique_df, "key")) >= (
        100,
    )


@pytest.mark.parametrize(
    "source", [ORDER_HEADER, ORDER_LINE], ids=lambda source: source.name
)
def test_bloom_filtered_history_matches_expected_sql(spark, odd_landing, source):
    history_df = build_history(source.landed(Landing(spark, odd_landing)), source).drop(
        "_source_stamp"
    )
    assert_matches_sql(
        history_df.toArrow(), load_expected_sql(f"{source.name}_snapshot"), odd_landing
    )


def test_history_shuffles_values_only_for_duplicate_candidates(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    for day, line_count in ((1, 2_000), (2, 50)):
        land(
            make_order_lines_df(spark, line_count, quantity=day),
            landing.path(ORDER_LINE.name),
            date(2024, 1, day),
        )
    history_df = build_history(ORDER_LINE.landed(landing), ORDER_LINE)
    assert 100 <= count_shuffled_rows(history_df, carrying="order_qty") < 200
    assert history_df.count() == 2_050
