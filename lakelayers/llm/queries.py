"""Predefined corpus queries with production configs: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains ``documents.parquet``, ``benchmark.parquet`` and ``pages.parquet``. Each query processes its full
table and returns one row per input row. Output files are written to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakelayers.llm.capture_index import (
    merge_capture_runs,
    resolve_revisits,
    write_capture_runs,
)
from lakelayers.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from lakelayers.llm.decontamination import find_contamination
from lakelayers.llm.language import identify_language, train_language_model
from lakelayers.llm.main_text import extract_main_text
from lakelayers.llm.mixing import MixtureConfig, assign_copy_counts, word_count
from lakelayers.llm.sharding import assign_shards
from lakelayers.llm.simhash import SimHashConfig, find_near_duplicate_groups
from lakelayers.llm.token_files import read_token_files, write_token_files
from lakelayers.llm.warc import REVISIT, ArchiveConfig, write_archives
from lakelayers.llm.winnowing import WinnowingConfig
from lakelayers.scratch import materialize, scratch_path

WINNOWING = WinnowingConfig(window_words=10)
SIMHASH_CONFIG = SimHashConfig(shingle_words=3, radius=3)
MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), scale=1.5, max_rate=2)
ARCHIVE_CONFIG = ArchiveConfig(min_revisit_bytes=0)
SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
# The pages have no capture timestamps, so they are archived as a single crawl.
CRAWLED_AT = "2025-01-01T00:00:00Z"
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 8

# DuckDB reference query for benchmark_overlap: a brute-force comparison of every window of every text.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)
), widths AS (
    SELECT DISTINCT least(10, len(words)) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT text_no, item_id, is_item, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts JOIN widths ON NOT is_item OR width = least(10, len(words))
), hits AS (
    SELECT text_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT d.text_no, i.item_id, unnest(range(d.start, d.start + d.width)) AS word
          FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item)
    GROUP BY text_no
)
SELECT doc_id, len(words)::BIGINT AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0)::BIGINT AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (text_no) WHERE NOT is_item
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the 20% of documents held out from language model training, and false for a null id."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and summarize the matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(array_distinct(array_compact("spans.item_id")))
    return find_contamination(
        documents.select("doc_id", "text"), benchmark, WINNOWING
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials: standalone matches, and weak matches confirmed by a linked match.

    A standalone finding spans its full match, so the span of an assignment starts at the variable name.
    """

    def build_span(finding: Column) -> Column:
        start = when(finding["weak"], finding["start"]).otherwise(
            finding["match_start"]
        )
        rank = array_position(
            lit([pattern.kind for pattern in CREDENTIAL_PATTERNS]), finding["kind"]
        )
        text = concat_ws(":", finding["kind"], start, finding["end"])
        return struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(findings: Column) -> Column:
        return array_join(sort_array(transform(findings, build_span))["text"], ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda f: f["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        sha2(format_spans(F.filter("findings", lambda f: ~f["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        size(array_compact("findings.partner_start")).cast("bigint").alias("n_linked"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read back each document's offset, token count and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """

    def compute_checksums(ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(row.values.to_numpy().astype("<u4")) for row in ids], pa.int64()
        )

    path = scratch_path(spark, "token-ids")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_file, END_OF_DOCUMENT
    )
    checksum = arrow_udf(compute_checksums, "bigint")("ids")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SIMHASH_CONFIG
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    model = train_language_model(documents.filter(~is_held_out()))
    return identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives by merging sorted runs, and return the metadata of each capture."""
    path = scratch_path(spark, "crawl")
    archives = write_archives(
        read_table(spark, data_dir, "pages"),
        f"{path}/archives",
        lit(CRAWLED_AT),
        ARCHIVE_CONFIG,
    )
    index = merge_capture_runs(
        write_capture_runs(archives, f"{path}/runs"), f"{path}/index"
    )
    return resolve_revisits(index).select(
        "page_id",
        "response.payload_bytes",
        "payload_digest",
        "record_type",
        when(col("record_type") == REVISIT, col("response.page_id")).alias("refers_to"),
        "url_key",
        "timestamp",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle that balances shards by row count."""
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, SHARDS).select(
        *doc_metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture whose source weights cycle through 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents")
    sizes = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        xxhash64("text").alias("content"),
    )
    return assign_copy_counts(
        materialize(sizes), MIXTURE_CONFIG, "size", content="content"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )
