import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat, lit, size, when

from lakelayers.llm.queries import simhash_groups
from lakelayers.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
    generate_tile_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import to_multiset, largest_partition_fraction

UINT64_MASK = 2**64 - 1


def reference_simhash(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(fingerprints, radius=3):
    """Map each node in ``{node: fingerprint}`` to the smallest node in its connected component."""
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    )
    return find_connected_components(fingerprints, edges)


def make_fingerprint_chains(chains, steps, most_flips):
    """Generate signed 64-bit fingerprints in chains whose neighbours differ by at most ``most_flips`` bits."""
    rng, fingerprints = random.Random(0), set()
    for value in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(chains))]:
        for _ in range(steps):
            fingerprints.add(value - (value >> 63 << 64))
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, most_flips))
            )
    return sorted(fingerprints)


def make_fingerprints_df(spark, fingerprints):
    return make_documents_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )


@pytest.mark.parametrize("width", [1, 3])
def test_simhash_matches_reference_implementation(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "two Words",
        "A b\x0bC\x0cd",
        "a b c a b c a b",
        "x " * 70_000,
        prose(0, 130_000),
    ]
    actual = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", simhash("text", width))
        .collect()
    )
    assert [value & UINT64_MASK for _, value in sorted(actual)] == [
        reference_simhash(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    ("settings", "assumed_count"),
    [
        (SimHashConfig(), 500),
        (SimHashConfig(tile_size=4, bucket_size=50), 500),
        (SimHashConfig(radius=5, tile_size=16), 500),
        (SimHashConfig(), 10**10),
        (SimHashConfig(), 10**13),
    ],
    ids=str,
)
def test_edges_yield_same_components_as_brute_force(spark, settings, assumed_count):
    values = make_fingerprint_chains(
        chains=40, steps=12, most_flips=settings.radius + 1
    )
    edges = find_near_duplicate_edges(
        make_fingerprints_df(spark, values), assumed_count, settings
    ).collect()
    assert find_connected_components(values, edges) == brute_force_groups(
        dict(zip(values, values)), settings.radius
    )


def test_skewed_bucket_is_tiled_and_pairs_are_spread_across_partitions(
    spark, large_table_plans
):
    centre = 0x0F0F_0F0F_0F0F_0F0F
    cluster = {
        centre ^ sum(1 << bit for bit in bits)
        for n in range(6)
        for bits in combinations(range(0, 26, 2), n)
    }
    pairs_df = generate_tile_pairs(
        make_fingerprints_df(spark, cluster),
        len(cluster),
        SimHashConfig(tile_size=64, bucket_size=100),
    )
    popcount_diff = F.abs(bit_count(col("left")[0]) - bit_count(col("right")[0]))
    max_tile_size, max_popcount_diff = pairs_df.agg(
        F.max(size("left")), F.max(popcount_diff)
    ).first()
    assert max_tile_size < 2 * 64 and max_popcount_diff == 3
    assert largest_partition_fraction(pairs_df) < 0.3


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = prose(1, 3_000)
    text_a = prose(2, 50)
    text_b = prose(3, 50)
    rows = [
        (5, None),
        (3, ""),
        (4, " "),
        (9, long_text),
        (8, long_text + " more"),
        (7, long_text.upper()),
        (None, long_text),
    ]
    rows += [
        (20, text_a),
        (20, text_a),
        (21, text_a),
        (20, text_b),
        (None, "no id"),
        (None, "no id"),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [3, 3, 3, 7, 7, 7, 7, 20, 20, 20, 20, None, None]
    assert to_multiset(
        find_near_duplicate_groups(df), "doc_id", "component_id"
    ) == Counter(zip((i for i, _ in rows), expected))

    deduped_df = drop_near_duplicates(df)
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        [(3, ""), (7, long_text.upper()), (20, text_a), (20, text_b), rows[-1]]
    )
    assert_input_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_heavily_duplicated_text_does_not_skew_partitions(spark, large_table_plans):
    text = when(col("id") % 3 == 0, "the same text").otherwise(
        concat(lit("text "), "id")
    )
    groups_df = find_near_duplicate_groups(
        spark.range(60_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert (
        groups_df.filter("component_id = IF(doc_id % 3 = 0, 0, doc_id)").count()
        == 60_000
    )
    assert largest_partition_fraction(groups_df) < 0.25


def test_simhash_groups_query_matches_brute_force(spark, sample, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_table(sample, "documents")
    ]
    rows += [(-1 - doc_id, f"{text} more") for doc_id, text in rows[:100]]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = brute_force_groups(fingerprints)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in groups.items()
    )
    assert to_multiset(simhash_groups(spark, str(tmp_path))) == expected
    assert any(
        fingerprints[doc_id] != fingerprints[group_id]
        for doc_id, group_id in groups.items()
    )
