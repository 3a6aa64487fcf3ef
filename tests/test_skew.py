"""Verify that results stay correct and partitions stay balanced when half of all rows share one key."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, desc, expr, lit, when

from lakelayers.operators.cleaning import latest_per_period
from lakelayers.operators.frames import literal_frame
from lakelayers.operators.joins import as_of_join, lookup_join
from lakelayers.operators.ranking import add_row_number_per_key
from lakelayers.operators.skew import find_hot_keys
from tests.support import to_multiset, largest_partition_fraction, get_query_plan

ROW_COUNT = 100_000


def make_skewed_df(spark, hot_key, row_count=ROW_COUNT):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    return spark.range(row_count).withColumn("key", key)


def test_find_hot_keys_flags_only_skewed_keys(spark):
    df = make_skewed_df(spark, 0)
    hot_keys = find_hot_keys(df, ["key"])
    assert to_multiset(
        df.where(hot_keys.is_hot | (hot_keys.pieces > 1)).select("key").distinct()
    ) == Counter([(0,)])
    assert find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", 0), ("semi", 0), ("left", None), ("anti", -1)]
)
def test_lookup_join_salts_hot_key_and_matches_plain_join(
    spark, large_table_plans, how, hot_key
):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(500).select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("double")
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, spread_by=["id"], census=df)
    assert (
        joined_df.toArrow()
        .sort_by("id")
        .equals(df.join(lookup_df, "key", how).toArrow().sort_by("id"))
    )
    assert largest_partition_fraction(joined_df) < 0.25


def test_lookup_join_broadcasts_small_table(spark):
    joined_df = lookup_join(
        make_skewed_df(spark, 0), spark.range(5).toDF("key"), ["key"], spread_by=["id"]
    )
    assert "BroadcastHashJoin" in get_query_plan(
        joined_df
    ) and "_salt" not in get_query_plan(joined_df)


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


@pytest.mark.parametrize("stamp", ["id", "7"], ids=["different rows", "copies"])
def test_row_numbering_distributes_hot_key_across_partitions(
    spark, large_table_plans, stamp
):
    df = make_skewed_df(spark, None, 8 * ROW_COUNT).select(
        "key", expr(stamp).alias("stamp")
    )
    numbered_df = add_row_number_per_key(df, ["key"], [desc("stamp")])
    assert largest_partition_fraction(numbered_df) < 0.3

    result = (
        numbered_df.toArrow().to_pandas().fillna(-1).sort_values(["key", "row_num"])
    )
    by_key = result.groupby("key")
    assert len(result) == 8 * ROW_COUNT
    assert (result.row_num == by_key.cumcount() + 1).all()
    assert (result.key_rows == by_key.row_num.transform("size")).all()
    assert by_key.stamp.is_monotonic_decreasing.all()


def test_latest_per_period_partially_deduplicates_before_shuffle(
    spark, large_table_plans
):
    df = make_skewed_df(spark, 0).withColumn("period", col("id") % 3)
    latest_df = latest_per_period(df, ["key"], "period", ["id"])
    assert to_multiset(latest_df, "key", "period", "id") == to_multiset(
        df.groupBy("key", "period").max("id")
    )
    pre_shuffle_plan = get_query_plan(latest_df).split("REPARTITION_BY_COL")[1]
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_as_of_join_uses_version_valid_at_midnight_or_falls_back_to_earliest(
    spark, large_table_plans
):
    versions_df = literal_frame(
        spark,
        [
            (1, datetime(2024, 1, 10), "first"),
            (1, datetime(2024, 1, 20, 2), None),
            (1, datetime(2024, 2, 1), "last"),
        ],
        "key int, since timestamp_ntz, label string",
    )
    cases = [
        (1, date(2024, 1, 1), "first"),
        (1, date(2024, 1, 20), "first"),
        (1, date(2024, 1, 21), None),
        (1, date(2024, 2, 1), "last"),
        (1, date(2024, 2, 1), "last"),
        (1, None, None),
        (2, date(2024, 2, 1), None),
        (None, date(2024, 2, 1), None),
    ]
    df = literal_frame(
        spark,
        [(n, key, day) for n, (key, day, _) in enumerate(cases)],
        "n int, key int, day date",
    )
    joined_df = as_of_join(df, versions_df, ["key"], "day", "since", spread_by=["n"])
    assert to_multiset(joined_df, "key", "day", "label") == Counter(cases)
