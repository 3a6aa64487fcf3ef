"""Pipeline that turns raw documents into shuffled training shards.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing ``documents.parquet`` and ``benchmark.parquet``. All stages except the last preserve their input
columns, including extra ones. Empty input produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from lakelayers.llm.decontamination import drop_contaminated
from lakelayers.llm.language import filter_by_language_score, train_language_model
from lakelayers.llm.mixing import mix_sources, word_count
from lakelayers.llm.queries import (
    MIXTURE_CONFIG,
    SHARDS,
    SIMHASH_CONFIG,
    WINNOWING,
    is_held_out,
    read_table,
)
from lakelayers.llm.sharding import assign_shards, write_shards
from lakelayers.llm.simhash import drop_near_duplicates
from lakelayers.scratch import RollingCheckpoint
from lakelayers.session import build_session

MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or have no language more likely than all others combined.

    The model is trained on labelled documents outside the holdout set. If there are none, no document is identified.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~is_held_out())), MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows, exact duplicates and near-duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), WINNOWING)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to roughly its target share. Upsampled rows keep their id."""
    return mix_sources(
        docs, MIXTURE_CONFIG, word_count("text"), content=xxhash64("text")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Each copy of a document gets a distinct position."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared directory.

    Each checkpoint is deleted once the next is written, so the directory holds at most two copies of the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
