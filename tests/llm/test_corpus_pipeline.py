from collections import Counter

import pytest

import corpus_pipeline
from lakelayers.llm.queries import read_table
from lakelayers.scratch import materialize
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Synthetic benchmark item.
BENCHMARK_TEXT = (
    "which of these rivers is the longest one that flows north into the sea"
)


@pytest.fixture(scope="module")
def clean(sample):
    """Return up to 150 sample documents with many distinct words and no shared word 6-grams."""
    rows, seen_ngrams = [], set()
    for row in read_sample_table(sample, "documents"):
        words = row["text"].lower().split()
        ngrams = set(zip(*(words[offset:] for offset in range(6))))
        if len(set(words)) > 150 and not ngrams & seen_ngrams:
            rows.append((row["doc_id"], row["text"], row["lang"], row["source"]))
        seen_ngrams |= ngrams
    return rows[:150]


def store(spark, folder, rows):
    with_conflicting_columns(make_documents_df(spark, rows, SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_documents_df(
        spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, clean):
    *base_rows, (_, unlabelled_text, *_), (_, base_text, *labels) = clean
    longest_row = max(base_rows, key=lambda row: len(row[1]))
    unknown_language_rows = [
        (-1, None, "en", "src0"),
        (-2, "", None, None),
        (-3, "123 456", "de", "src1"),
    ]
    duplicate_rows = [
        base_rows[0],
        (10_001, *base_rows[1][1:]),
        (10_002, longest_row[1] + " so", *longest_row[2:]),
    ]
    contaminated_rows = [(10_003, f"{base_text} {BENCHMARK_TEXT.upper()}.", *labels)]
    valid_rows = [*base_rows, (None, unlabelled_text * 500, None, None)]
    folder = store(
        spark,
        tmp_path,
        valid_rows + unknown_language_rows + duplicate_rows + contaminated_rows,
    )

    outputs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])
    language_filtered, deduplicated, decontaminated, mixed, sharded = (
        to_multiset(df, *df.columns[:4]) for df in outputs[1:]
    )
    assert language_filtered == Counter(valid_rows + duplicate_rows + contaminated_rows)
    assert deduplicated == Counter(valid_rows + contaminated_rows)
    assert decontaminated == Counter(valid_rows)
    # The very long document's source dominates the corpus, so all other sources are upsampled 2x.
    assert mixed in (Counter(base_rows * 2 + valid_rows[-1:]), Counter(valid_rows * 2))
    assert sharded == mixed
    assert sorted(to_multiset(outputs[-1], "slot", "shard")) == [
        divmod(position, 24) for position in range(mixed.total())
    ]
    assert_input_columns_preserved(outputs[-1], ["row_number", "shard", "slot"])

    corpus_pipeline.main([folder, f"{folder}/shards"])
    columns = ("doc_id", "text", "shard", "slot")
    assert to_multiset(spark.read.parquet(f"{folder}/shards"), *columns) == to_multiset(
        outputs[-1], *columns
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path, [])).collect() == []
