import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from lakelayers.llm.mixing import (
    MixtureConfig,
    mix_sources,
    assign_copy_counts,
    compute_sampling_rates,
    word_count,
)
from lakelayers.llm.queries import MIXTURE_CONFIG, source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, largest_partition_fraction, get_query_plan

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def expected_capped_targets(sizes):
    """Compute reference targets using exact fractions.

    Allocate 150% of the total size by cycling weights 5, 2 and 1, cap each source
    at twice its size, and redistribute the excess.
    """
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while weights:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: float(target)
                for source, target in (targets | allocations).items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, "a\x0bb\x0cc\rd\x1ce", "word " * 300_000]
    word_counts = sorted(
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", word_count("text"))
        .collect()
    )
    assert [count for _, count in word_counts] == [
        len((text or "").encode().split()) for text in texts
    ]


def test_caps_targets_and_redistributes_excess(spark):
    sizes = {
        None: 900,
        "": 3,
        "B": 0,
        "a": 40,
        "b": 5_000,
        "é": 700,
        "￿": 1_500,
        "🙂": 260,
        "src10": 90,
        "src2": 1,
    }
    df = make_documents_df(
        spark,
        [(0, source, size) for source, size in sizes.items()],
        DOCUMENT_SIZE_SCHEMA,
    )
    rates = compute_sampling_rates(df, MIXTURE_CONFIG, "words").collect()
    assert {row.source: row.target for row in rates} == pytest.approx(
        expected_capped_targets(sizes)
    )
    assert max(row.rate for row in rates) == 2 and [
        row.rate for row in rates if row.source == "B"
    ] == [0]


def test_named_weights_exclude_unlisted_sources_and_may_underfill_budget(spark):
    df = make_documents_df(
        spark,
        [(1, "a", 10), (2, "b", 10), (3, None, 10), (4, "c", 10)],
        DOCUMENT_SIZE_SCHEMA,
    )
    mixture = MixtureConfig({"a": 3, None: 1, "absent": 9})
    assert to_multiset(mix_sources(df, mixture, "words"), "doc_id") == {
        (1,): 3,
        (3,): 1,
    }
    assert to_multiset(
        mix_sources(df, MixtureConfig({"a": 1}, max_rate=2), "words"), "doc_id"
    ) == {(1,): 2}
    with pytest.raises(ValueError):
        MixtureConfig([1, -1])


def test_skewed_source_is_spread_across_partitions_and_targets_are_met(
    spark, large_table_plans
):
    source = when(col("id") % 3 > 0, (col("id") % 7).cast("string"))
    df = spark.range(90_000).select(
        col("id").alias("doc_id"), source.alias("source"), expr("id % 50 AS words")
    )
    copy_counts_df = assign_copy_counts(df, MIXTURE_CONFIG, "words")
    assert (
        copy_counts_df.where("copies NOT BETWEEN floor(rate) AND ceil(rate)").count()
        == 0
    )
    totals = (
        copy_counts_df.groupBy("source", "target")
        .agg(F.sum(col("copies") * col("words")))
        .collect()
    )
    assert len(totals) == 8 and all(
        sampled_words == pytest.approx(target, rel=0.02)
        for _, target, sampled_words in totals
    )
    assert largest_partition_fraction(copy_counts_df) < 0.33


def test_mix_matches_copy_counts_and_depends_on_seed_not_partitioning(spark):
    rows = [(i, f"s{i % 4}", i % 9) for i in range(300)]
    rows += [
        (None, None, None),
        (None, None, 5),
        (7, "s3", 7),
        (7, "s3", 7),
        (8, "silent", 0),
    ]
    df = make_documents_df(spark, rows, DOCUMENT_SIZE_SCHEMA)
    copy_counts = Counter()
    for row in assign_copy_counts(df, MIXTURE_CONFIG, "words").collect():
        copy_counts[row.doc_id, row.source, row.words] += row.copies
    assert set(copy_counts) == set(rows)
    assert (
        to_multiset(mix_sources(df.repartition(7), MIXTURE_CONFIG, "words"))
        == +copy_counts
    )
    assert (
        to_multiset(mix_sources(df, MixtureConfig((5, 2, 1), 1.5, 2, seed=1), "words"))
        != +copy_counts
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_equal_size_documents_with_null_or_duplicate_ids_meet_target(spark, doc_id):
    df = spark.range(30_000).selectExpr(
        "concat('text ', id) AS text", "'web' AS source"
    )
    df = df.withColumn("doc_id", lit(doc_id).cast("bigint"))
    assert mix_sources(
        df, MIXTURE_CONFIG, word_count("text"), content="text"
    ).count() == pytest.approx(45_000, rel=0.01)


def test_handles_empty_input_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a", 3), (2, "b", 4)], DOCUMENT_SIZE_SCHEMA)
    )
    assert mix_sources(df.limit(0), MIXTURE_CONFIG, "words").collect() == []
    assert_input_columns_preserved(mix_sources(df, MIXTURE_CONFIG, "words"))
    assert_input_columns_preserved(
        assign_copy_counts(df, MIXTURE_CONFIG, "words"), ["target", "rate", "copies"]
    )


def test_query_meets_targets_without_python_udfs(spark, sample):
    result_df = source_mix(spark, sample)
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = result_df.collect()
    input_rows = read_sample_table(sample, "documents")
    sizes = {
        row["doc_id"]: (row["source"], len(row["text"].encode().split()))
        for row in input_rows
    }
    assert {row.doc_id: (row.source, row.size) for row in rows} == sizes and len(
        rows
    ) == len(sizes)

    rows_by_source = {
        source: [row for row in rows if row.source == source]
        for source, _ in sizes.values()
    }
    targets = expected_capped_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(
            row.target == pytest.approx(targets[source]) and row.taken <= 2 * row.size
            for row in source_rows
        )
        max_stddev = math.sqrt(sum(row.size**2 for row in source_rows)) / 2
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            < 4 * max_stddev
        )
