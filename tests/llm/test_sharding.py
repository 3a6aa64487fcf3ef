import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    corr,
    count_distinct,
    schema_of_variant,
    to_json,
    when,
)

from lakelayers.llm.queries import shard_assignment
from lakelayers.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    nulls_first,
    get_query_plan,
)


def assert_round_robin_sharding(rows, num_shards):
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(position, num_shards) for position in range(len(rows))
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 21, 1_000, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, count):
    permutation = FeistelPermutation(count, seed=7)
    permuted_df = spark.range(count).withColumn(
        "position", permutation.position_of(col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.row_number_at(col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(count))
    assert all(row.back == row.id for row in rows)


def test_permutation_does_not_overflow_at_a_trillion_rows(spark):
    count = 10**12 + 1
    permutation = FeistelPermutation(count, seed=-(2**63))
    permuted_df = spark.range(count - 500, count).withColumn(
        "position", permutation.position_of(col("id"))
    )
    is_valid = col("position").between(0, count - 1) & (
        permutation.row_number_at(col("position")) == col("id")
    )
    assert permuted_df.where(is_valid).count() == 500


def test_permutation_is_uncorrelated_with_ids_and_across_seeds(spark):
    seed1_position, seed2_position = (
        FeistelPermutation(20_000, seed).position_of(col("id")) for seed in (1, 2)
    )
    assert (
        max(
            map(
                abs,
                spark.range(20_000)
                .agg(corr("id", seed1_position), corr(seed1_position, seed2_position))
                .first(),
            )
        )
        < 0.03
    )


def test_edge_case_rows_get_unique_positions_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "b"),
        (None, None),
        (3, "z"),
        (4, "one"),
        (4, "one"),
        (-9, prose(0, 200_000)),
    ]
    df = make_documents_df(spark, rows)
    sharded_rows = assign_shards(df, 4).sort("row_number").collect()
    assert_round_robin_sharding(sharded_rows, 4)
    assert [(row.doc_id, row.text) for row in sharded_rows] == sorted(
        rows, key=lambda row: list(map(nulls_first, row))
    )
    assert (
        assign_shards(df.repartition(5), 4).sort("row_number").collect() == sharded_rows
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, [(1, "a"), (2, "b")])), 5
    )
    assert_input_columns_preserved(sharded_df, ["row_number", "shard", "slot"])
    with pytest.raises(ValueError):
        assign_shards(sharded_df, 0)


def test_preserves_map_columns(spark):
    df = spark.range(2).selectExpr("1 AS doc_id", "map('licence', -id) AS meta")
    sharded_rows = assign_shards(df, 2).sort("row_number").collect()
    assert [row.meta for row in sharded_rows] == [{"licence": -1}, {"licence": 0}]


@pytest.mark.parametrize("count", [6, 30_000])
def test_preserves_nested_map_and_variant_columns(spark, count):
    df = spark.range(count).selectExpr(
        "1 AS doc_id",
        "IF(id % 3 > 0, named_struct('tags', array(map('licence', id % 3))), NULL) AS meta",
        "IF(id % 2 > 0, CAST(DATE '2024-01-01' AS VARIANT), CAST('2024-01-01' AS VARIANT)) AS raw",
    )
    sharded_df = assign_shards(df, 4)
    content_columns = [to_json("meta"), to_json("raw"), schema_of_variant("raw")]
    assert to_multiset(sharded_df, *content_columns) == to_multiset(
        df, *content_columns
    )
    assert_round_robin_sharding(sharded_df.select("shard", "slot").collect(), 4)


def test_heavily_duplicated_rows_get_unique_positions_without_skew(
    spark, large_table_plans
):
    df = spark.range(300_000).select(when(col("id") % 3 > 0, col("id")).alias("doc_id"))
    sharded_df = assign_shards(df, 24)
    position = col("slot") * 24 + col("shard")
    assert set(
        sharded_df.agg(
            F.count("*"), count_distinct(position), F.max(position) + 1
        ).first()
    ) == {300_000}
    assert largest_partition_fraction(sharded_df) < 0.25


def test_writes_shards_in_slot_order(spark, tmp_path, large_table_plans):
    write_shards(
        assign_shards(spark.range(1_001).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    for shard, row_count in enumerate([501, 500]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1
        assert [
            slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(row_count))


def test_query_assigns_every_document_without_python_udfs(spark, sample):
    result_df = shard_assignment(spark, sample)
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    rows = result_df.collect()
    assert_round_robin_sharding(rows, 24)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(sample, "documents")
    }
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert (
        to_multiset(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
