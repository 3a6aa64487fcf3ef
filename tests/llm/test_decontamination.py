import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from lakelayers.llm.decontamination import drop_contaminated, find_contamination
from lakelayers.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from lakelayers.llm.winnowing import WinnowingConfig, winnow
from lakelayers.session import temporary_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan, count_rows_on_disk

ITEM_SCHEMA = "item_id bigint, text string"
NO_BROADCAST_SETTINGS = WinnowingConfig(broadcast_bytes=-1)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, window_words):
    """Return the text's word count and ``(word_index, item_id)`` hits by comparing every window."""
    words, hits = tokenize_words(text), set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        width = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hits.update(
                    (word_index, None if item_id is None else str(item_id))
                    for word_index in range(start, start + width)
                )
    return len(words), hits


def assert_matches_brute_force(spark, rows, items, settings):
    actual = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, ITEM_SCHEMA),
        settings,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        n_words, hits = brute_force_matches(row.text, items, settings.window_words)
        assert {
            (word_index, span.item_id)
            for span in row.spans
            for word_index in range(span.start, span.end)
        } == hits
        assert (row.n_words, row.n_hit) == (
            n_words,
            len({word_index for word_index, _ in hits}),
        )
    return actual


def test_winnowing_covers_every_window_at_expected_density():
    positions, _ = winnow(
        np.random.default_rng(0).integers(0, 1_000, 20_000),
        gram_words=5,
        window_words=10,
    )
    assert positions[0] < 6 and np.diff(positions).max() <= 6
    assert len(positions) / 20_000 == pytest.approx(2 / 7, abs=0.01)


@pytest.mark.parametrize(
    "settings",
    [
        WinnowingConfig(),
        WinnowingConfig(6, 2),
        WinnowingConfig(7, 7),
        NO_BROADCAST_SETTINGS,
        WinnowingConfig(6, 2, broadcast_bytes=400, filter_bytes=8),
    ],
    ids=str,
)
def test_matches_brute_force_on_heavily_overlapping_texts(spark, settings):
    rng = random.Random(1)
    items = [(i, prose(i, rng.randrange(5, 40), vocabulary=2)) for i in range(15)]
    rows = [
        (i, prose(100 + i, rng.randrange(60), vocabulary=2 + i % 2)) for i in range(120)
    ]
    actual = assert_matches_brute_force(spark, rows, items, settings)
    assert 20 < sum(row.n_hit > 0 for row in actual) < len(rows)


def test_detects_ten_word_but_not_nine_word_overlap_at_every_offset(spark):
    item_words = prose(0, 40).split()
    rows = [
        (n, f"x {' '.join(item_words[start : start + n])} y")
        for n in (9, 10)
        for start in range(30)
    ]
    decontaminated_df = drop_contaminated(
        make_documents_df(spark, rows),
        make_documents_df(spark, [(1, " ".join(item_words))], ITEM_SCHEMA),
    )
    assert to_multiset(decontaminated_df) == Counter(rows[:30])


def test_long_match_is_single_span_ignoring_case_and_punctuation(spark):
    item_text = prose(0, 200)
    documents_df = make_documents_df(
        spark, [(1, "Before: " + item_text.upper().replace(" ", ",\n") + " after")]
    )
    (row,) = find_contamination(
        documents_df, make_documents_df(spark, [(7, item_text)], ITEM_SCHEMA)
    ).collect()
    assert [tuple(span) for span in row.spans] == [(1, 201, "7")]


@pytest.mark.parametrize(
    "settings",
    [WinnowingConfig(), NO_BROADCAST_SETTINGS],
    ids=["broadcast", "shuffled"],
)
def test_handles_edge_case_documents_and_benchmark_items(spark, settings):
    passage = prose(0, 12)
    first_half = " ".join(passage.split()[:6])
    second_half = " ".join(passage.split()[6:])
    items = [
        (1, passage),
        (1, passage),
        (2, passage),
        (None, "straße İi"),
        (4, None),
        (5, "?"),
        (6, "a " * 500),
    ]
    items += [(7, "ONE"), (8, "été"), (9, prose(9, 150))]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, passage),
        (20, passage),
        (20, passage),
        (20, "other"),
        (21, first_half),
    ]
    rows += [
        (22, second_half),
        (23, "a " * 3_000),
        (24, prose(5, 250_000) + " " + passage),
    ]
    assert_matches_brute_force(spark, rows, items, settings)


def test_shuffle_and_broadcast_strategies_return_identical_spans(
    spark, large_table_plans
):
    benchmark_df = make_documents_df(
        spark, [(i % 5 or None, prose(i, 3 + 2 * i, 2)) for i in range(15)], ITEM_SCHEMA
    )
    documents_df = make_documents_df(
        spark, [(i, prose(100 + i % 70, 80, 2 + i % 2)) for i in range(100)]
    )
    shuffled_df, broadcast_df = (
        find_contamination(documents_df, benchmark_df, settings).sort("doc_id")
        for settings in (NO_BROADCAST_SETTINGS, WinnowingConfig())
    )
    assert (
        shuffled_df.dtypes == broadcast_df.dtypes
        and shuffled_df.collect() == broadcast_df.collect()
    )


def test_common_phrase_does_not_cause_candidate_explosion(spark, tmp_path):
    phrase = "which of the following statements is true"
    rows = [
        (i, f"{prose(i, 20)} {phrase} {prose(5_000 + i, 20)}") for i in range(2_000)
    ]
    documents_df = make_documents_df(spark, rows[:1_001])
    benchmark_df = make_documents_df(spark, rows[1_000:], ITEM_SCHEMA)
    with temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert (
                drop_contaminated(
                    documents_df, benchmark_df, NO_BROADCAST_SETTINGS
                ).count()
                == 1_000
            )
    windows_per_side = 1_000 * 38
    assert windows_per_side < count_rows_on_disk(tmp_path) < 1.02 * windows_per_side


def test_matches_do_not_cross_document_boundaries(spark):
    documents_df = (
        make_documents_df(
            spark, [(1, "a b c d e"), (2, "f g h i j"), (3, "lone"), (4, "some")]
        )
        .coalesce(1)
        .sort("doc_id")
    )
    benchmark_df = make_documents_df(
        spark, [(1, "a b c d e f g h i j"), (2, "lonesome")], ITEM_SCHEMA
    )
    assert drop_contaminated(documents_df, benchmark_df).count() == 4


@pytest.mark.parametrize(
    "settings",
    [WinnowingConfig(), NO_BROADCAST_SETTINGS],
    ids=["broadcast", "shuffled"],
)
def test_handles_empty_input_and_conflicting_columns(spark, settings):
    documents_df = make_documents_df(spark, [(1, "some words"), (2, "leaked")])
    benchmark_df = make_documents_df(spark, [(1, "leaked")], ITEM_SCHEMA)
    assert (
        find_contamination(documents_df.limit(0), benchmark_df, settings).collect()
        == []
    )
    assert to_multiset(
        find_contamination(documents_df, benchmark_df.limit(0), settings),
        "n_words",
        "n_hit",
    ) == {(2, 0): 1, (1, 0): 1}
    documents_df = with_conflicting_columns(documents_df)
    benchmark_df = with_conflicting_columns(benchmark_df)
    assert_input_columns_preserved(
        find_contamination(documents_df, benchmark_df, settings),
        ["n_words", "spans", "n_hit"],
    )
    assert_input_columns_preserved(
        drop_contaminated(documents_df, benchmark_df, settings)
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample):
    result_df = benchmark_overlap(spark, sample)
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count("ArrowEvalPython") == 1
    )
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL)
        assert result_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert to_multiset(result_df) == Counter(expected_rows) and any(
        row[-1] for row in expected_rows
    )
