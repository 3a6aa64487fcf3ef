"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and exact, tiled Hamming distance comparison.

Fingerprints are deduplicated first, then grouped into bounded-size tiles whose members share the same popcount. All
pairs across two tiles are compared with one vectorized XOR and bit count in NumPy. The difference in popcount is a
lower bound on Hamming distance, so tile pairs whose popcounts differ by more than the radius are pruned: Spark never
generates them.

That bound alone leaves about half of all pairs, so tiles are built within buckets. The bits are split into more blocks
than the radius. Two fingerprints within the radius differ in at most that many blocks, so they share a bucket for some
combination of blocks. No match is missed, and the work scales linearly rather than quadratically with the corpus. A
skewed bucket is split into more tiles, and its tile pairs are distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lakelayers.functions.columns import constant_array
from lakelayers.llm.rows import ROW_COLUMN, nulls_last_key, pack, unpack
from lakelayers.llm.tasks import map_texts, prepare_workers
from lakelayers.operators.components import connected_components
from lakelayers.operators.joins import lookup_join
from lakelayers.scratch import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_BATCH = 60_000
_MAX_BLOCK_COMBINATIONS = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprints of ``shingle_words``-word shingles match if their Hamming distance is at most ``radius``.

    ``tile_size`` and ``bucket_size`` are measured in distinct fingerprints and affect only performance, not results.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_size: int = 1_024
    bucket_size: int = 8_192

    def __post_init__(self):
        if (
            min(self.shingle_words, self.tile_size, self.bucket_size) < 1
            or not 0 <= self.radius < BITS
        ):
            raise ValueError(
                f"Sizes must be positive, and the radius from 0 to {BITS - 1}."
            )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts, and a text with too
    few words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bits = b"".join(
            _compute_fingerprint(raw.lower().split(), shingle_words)
            for raw in texts.cast("binary").to_pylist()
        )
        return pa.array(np.frombuffer(bits, "<i8"))

    return map_texts(text, fingerprint_batch, pa.int64())


def find_near_duplicate_groups(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id) for each input row.

    Null and blank texts are matched like any others. Rows with duplicate or null ids are grouped by their own texts,
    and ``component_id`` is null only if every id in the connected component is null.
    """
    fingerprint = simhash(text, settings.shingle_words)
    hashed = materialize(
        documents.select(col(doc_id).alias("key"), fingerprint.alias("fingerprint"))
    )
    grouped = _join_group_min_key(hashed, settings, "left")
    return grouped.select(
        col("key").alias("doc_id"),
        "fingerprint",
        coalesce("first", "key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving the input columns.

    Ties on id are broken by a content hash, and exact duplicates are reduced to one row.
    """
    key = struct(nulls_last_key(doc_id).alias("id"), xxhash64(text).alias("content"))
    hashed = materialize(
        documents.select(
            key.alias("key"), simhash(text, settings.shingle_words).alias("fingerprint")
        )
    )
    members = _join_group_min_key(hashed, settings, "inner")
    key_counts = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    # Track only keys with rows to remove: keys dropped entirely, and retained keys that have duplicates.
    affected_keys = key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    keep_flags, metrics = materialize_with_metrics(
        affected_keys, repeated=count_if("stays")
    )

    flagged = pack(documents, key=key).join(keep_flags, "key", "left")
    deduped = flagged.filter(isnull("stays"))
    if metrics["repeated"]:
        rank = row_number().over(
            Window.partitionBy("key").orderBy(xxhash64(to_json(ROW_COLUMN)))
        )
        deduped = deduped.unionByName(
            flagged.filter("stays")
            .withColumn("place", rank)
            .filter("place = 1")
            .drop("place")
        )
    return unpack(deduped)


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(member, root)`` edges that yield the same connected components as all pairs within the radius.

    ``fingerprints`` has about ``count`` distinct values of ``fingerprint``. Each tile pair emits a spanning forest,
    which avoids emitting every pair in a large near-duplicate cluster.
    """
    prepare_workers(fingerprints.sparkSession)
    pairs = generate_tile_pairs(fingerprints, count, settings).select("left", "right")
    return pairs.mapInArrow(
        partial(_compare_tiles, radius=settings.radius), "member bigint, root bigint"
    )


def generate_tile_pairs(
    fingerprints: DataFrame, count: int, settings: SimHashConfig
) -> DataFrame:
    """Return each candidate tile pair once, as the fingerprint arrays ``left`` and ``right``."""
    num_buckets = max(1, math.ceil(count / settings.bucket_size))
    masks = constant_array(_build_block_masks(settings.radius, num_buckets), "bigint")
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    bucketed = fingerprints.select(
        "fingerprint", posexplode(masks).alias("choice", "mask")
    ).select(
        "fingerprint",
        (
            col("choice").cast("bigint") * num_buckets
            + pmod(xxhash64(masked_bits), lit(num_buckets))
        ).alias("bucket"),
        bit_count("fingerprint").alias("ones"),
    )
    group_keys = ["bucket", "ones"]
    tile_counts = bucketed.groupBy(*group_keys).agg(
        ceil(F.count("*") / settings.tile_size).alias("tiles")
    )
    skewed_groups = materialize(tile_counts.filter(col("tiles") > 1))
    num_tiles = coalesce("tiles", lit(1))
    tiles = (
        bucketed.join(skewed_groups, group_keys, "left")
        .groupBy(
            *group_keys, pmod(xxhash64("fingerprint", "ones"), num_tiles).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("right"))
    )

    target_popcount = explode(sequence("ones", col("ones") + settings.radius))
    tile_key = struct("ones", "tile")
    left_tiles = (
        tiles.select(
            "bucket",
            tile_key.alias("home"),
            col("right").alias("left"),
            target_popcount.alias("ones"),
        )
        .join(skewed_groups, group_keys, "left")
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .filter(col("home") <= tile_key)
    )
    return left_tiles.join(tiles.hint("merge"), [*group_keys, "tile"])


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    """Return the fingerprint as eight little-endian bytes."""
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = len(words) - width + 1 if words else 0
    for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def _build_block_masks(radius: int, num_buckets: int) -> list[int]:
    """Build signed bitmasks wide enough to populate ``num_buckets`` buckets.

    Any two fingerprints within ``radius`` are equal under at least one mask.
    """
    num_blocks = radius + 1
    while (
        BITS * (num_blocks - radius) // num_blocks < math.log2(num_buckets)
        and math.comb(num_blocks + 1, radius) <= _MAX_BLOCK_COMBINATIONS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            list(map(sum, combinations(block_masks, num_blocks - radius))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_tile, right_tile in zip(batch["left"], batch["right"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            is_distinct = left[left_idx] != right[right_idx]
            if is_distinct.any():
                edges.append(
                    _build_spanning_forest(
                        left[left_idx[is_distinct]], right[right_idx[is_distinct]]
                    )
                )
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["member", "root"])


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a two-row array of non-root nodes and their roots, where a root is the minimum of its component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _join_group_min_key(
    hashed: DataFrame, settings: SimHashConfig, how: str
) -> DataFrame:
    """Join each multi-row group's minimum key, as ``first``, onto materialized ``(key, fingerprint)`` rows."""
    aggregated = hashed.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    )
    distinct, metrics = materialize_with_metrics(aggregated, count=F.count("*"))
    groups = connected_components(
        distinct,
        "fingerprint",
        find_near_duplicate_edges(distinct, metrics["count"], settings),
    )
    members = materialize(
        distinct.join(groups, "fingerprint").filter("copies > 1 OR group_size > 1")
    )
    min_keys = members.groupBy("group_id").agg(F.min("first").alias("first"))
    labelled = lookup_join(
        members.drop("first"),
        min_keys,
        ["group_id"],
        "inner",
        spread_by=["fingerprint"],
        census=members,
    )
    return lookup_join(
        hashed,
        labelled.select("fingerprint", "first"),
        ["fingerprint"],
        how,
        spread_by=["key"],
        census=hashed,
    )
