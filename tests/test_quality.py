from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col, when

from lakelayers.jobs.checks import check_tables
from lakelayers.operators.frames import literal_frame
from lakelayers.operators.profiling import approximate_column_stats, exact_column_stats
from lakelayers.operators.quality import (
    ForeignKey,
    QualityRules,
    check_foreign_keys,
    check_freshness,
)
from tests.support import to_multiset

SCHEMA = "id int, code string, load int"


def test_counts_failures_for_each_rule_type(spark):
    keyed_rows = [
        (1, "a", 1),
        (1, "A", 1),
        (1, "A", 2),
        (1, "", 2),
        (2, None, 1),
        (2, None, 2),
    ]
    df = literal_frame(spark, [*keyed_rows, (None, "b", 1), (None, "c", 1)], SCHEMA)
    rules = {
        "whole": QualityRules(
            "id",
            not_null=["code"],
            unique=["code"],
            accepted_values={"code": ["a", "b", "c"]},
        ),
        "by_load": QualityRules("id", unique_within=["load"]),
        "empty": QualityRules("code"),
    }
    report = check_tables({"whole": df, "by_load": df, "empty": df.limit(0)}, rules)
    assert to_multiset(report.results) == Counter(
        [
            ("whole", "id", "unique", 2, "fail"),
            ("whole", "id", "not_null", 2, "fail"),
            ("whole", "code", "unique", 1, "fail"),
            ("whole", "code", "not_null", 2, "fail"),
            ("whole", "code", "accepted_values", 2, "fail"),
            ("by_load", "id", "unique", 1, "fail"),
            ("by_load", "id", "not_null", 2, "fail"),
            ("empty", "code", "unique", 0, "pass"),
            ("empty", "code", "not_null", 0, "pass"),
        ]
    )
    assert not report.passed and len(report.failed_rules) == 7


def test_clean_tables_pass(spark):
    assert check_tables(
        {"t": literal_frame(spark, [(1, "", 1)], SCHEMA)},
        {"t": QualityRules(not_null=["code"])},
    ).passed


def test_freshness_thresholds_trigger_only_when_exceeded(spark):
    now = datetime(2025, 1, 1)
    status_by_age = {-1: "pass", 24: "pass", 24.5: "warn", 48: "warn", 48.5: "error"}
    rows_by_table = {
        str(age): [(now - timedelta(hours=age),), (None,)] for age in status_by_age
    } | {"empty": []}
    tables = {
        name: literal_frame(spark, rows, "stamp timestamp_ntz")
        for name, rows in rows_by_table.items()
    }
    actual = to_multiset(
        check_freshness(tables, "stamp", now), "age_hours", "check_status"
    )
    assert actual == Counter([*status_by_age.items(), (None, "error")])


def test_foreign_key_check_counts_orphan_rows_and_distinct_values(spark):
    children_df = literal_frame(
        spark, [(1,), (1,), (7,), (7,), (8,), (None,)], "parent_id int"
    )
    parent_tables = {"parents": literal_frame(spark, [(1,), (1,), (None,)], "id int")}
    foreign_keys = [
        ForeignKey("children", "parent_id", "parents"),
        ForeignKey("none", "parent_id", "parents"),
    ]
    counts_df = check_foreign_keys(
        {"children": children_df, "none": children_df.limit(0)},
        parent_tables,
        foreign_keys,
    )
    assert to_multiset(counts_df) == Counter(
        [("children", "parent_id", 6, 1, 3, 2), ("none", "parent_id", 0, 0, 0, 0)]
    )


def test_exact_statistics_by_type(spark):
    rows = [
        (1, 1, "é🗼", date(2024, 1, 2), True),
        (-3, 1, "", None, None),
        (1, None, None, None, None),
    ]
    stats_df = exact_column_stats(
        literal_frame(spark, rows, "a int, b int, text string, day date, flag boolean")
    )
    midnight = datetime(2024, 1, 2)
    assert to_multiset(stats_df) == Counter(
        [
            ("a", 3, 0, 2, Decimal(-3), Decimal(1), None, None, None),
            ("b", 3, 1, 1, Decimal(1), Decimal(1), None, None, None),
            ("text", 3, 1, 2, None, None, None, None, 2),
            ("day", 3, 2, 1, None, None, midnight, midnight, None),
            ("flag", 3, 2, 1, None, None, None, None, None),
        ]
    )


def test_computes_statistics_for_empty_table(spark):
    empty_df = literal_frame(spark, [], "a int")
    assert to_multiset(exact_column_stats(empty_df)) == Counter(
        [("a", 0, 0, 0, None, None, None, None, None)]
    )
    assert to_multiset(approximate_column_stats(empty_df)) == Counter([("a", 0, 0, 0)])


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(300_000).withColumn(
        "text", when(col("id") % 2 == 0, (col("id") % 100_000).cast("string"))
    )
    stats = {row.column_name: row for row in approximate_column_stats(df).collect()}
    assert 285_000 <= stats["id"].approx_distinct <= 300_000
    assert (
        47_500 <= stats["text"].approx_distinct <= 52_500
        and stats["text"].null_count == 150_000
    )
