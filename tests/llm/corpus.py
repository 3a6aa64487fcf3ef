"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from lakelayers.operators.frames import literal_frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key count copy copies place first stays spans n_words n_hit digest found findings fingerprint score lang_pred "
    "prediction shard slot row_number position total size rate target draw part ids content date payload _salt _range"
).split() + ["dotted.name"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "one",
    "ÉTÉ Straße İi",
    "日本語 の 文",
    "a\x00b c d",
    "🙂 ok 🙂",
]


def prose(seed, num_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return literal_frame(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_input_columns_preserved(result_df, overwritten_columns=()):
    """Assert that each conflicting column appears once and that exactly ``overwritten_columns`` have changed values."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert rows
    for row in rows:
        assert {
            name for name in CONFLICTING_COLUMNS if row[name] != f"own {name}"
        } == set(overwritten_columns)


def read_sample_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
