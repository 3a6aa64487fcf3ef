import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from lakelayers.concurrency import parallel_map
from lakelayers.operators.frames import literal_frame
from lakelayers.operators.merge import KeySet, upsert
from lakelayers.scratch import RollingCheckpoint, materialize, temporarily_stored
from lakelayers.session import temporary_settings
from lakelayers.sources.landing import land, read_landing
from lakelayers.sources.warehouse import Warehouse
from tests.support import to_multiset, failing, get_query_plan, count_rows_on_disk

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(warehouse):
    return warehouse.table("bronze", "things")


def collect_paths(files_df):
    return {path for (path,) in to_multiset(files_df, "path")}


def merge(keyed_table, batch):
    return keyed_table.merge(
        batch,
        lambda existing_df: upsert(existing_df, batch, keyed_table.keys, ["value"]),
    )


def test_table_can_be_rebuilt_from_itself_without_affecting_readers(spark, table):
    original_df = table.replace(spark.range(3)).read()
    table.replace(original_df.select((col("id") * 2).alias("double")))
    assert table.read().columns == ["double"]
    assert to_multiset(table.read()) == Counter([(0,), (2,), (4,)])
    assert to_multiset(original_df) == Counter([(0,), (1,), (2,)])


def test_failed_write_leaves_rows_and_properties_unchanged(spark, table):
    table.replace(spark.range(3), properties={"load": 1})
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing(table.read()), properties={"load": 2})
    assert table.read().count() == 3 and table.properties() == {"load": 1}


def test_tables_and_landing_support_hadoop_viewfs(spark, tmp_path):
    mount = f"m{uuid.uuid4().hex}"
    with temporary_settings(
        spark, {f"fs.viewfs.mounttable.{mount}.link./data": tmp_path.as_uri()}
    ):
        table = Warehouse(spark, f"viewfs://{mount}/data/warehouse", None).table(
            "bronze", "things"
        )
        for row_count in (3, 2):
            table.replace(spark.range(row_count), properties={"rows": row_count})
            land(table.read(), f"viewfs://{mount}/data/landed", MONDAY)
        assert (
            table.properties() == {"rows": 2}
            and spark.read.parquet(f"{tmp_path}/landed").count() == 2
        )


def test_reading_missing_table_raises_file_not_found(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_with_schema_evolution_preserves_files_and_is_idempotent(spark, table):
    original_files = collect_paths(table.replace(spark.range(1)).files())
    batch_df = literal_frame(spark, [("x", 5)], "label string, ID bigint")
    with pytest.raises(Exception, match="made to fail"):
        table.append(batch_df.union(failing(batch_df)), "monday")
    assert table.read().count() == 1
    table.append(batch_df, "monday").append(batch_df, "monday")
    assert to_multiset(table.read()) == Counter([(0, None), (5, "x")])
    assert original_files < collect_paths(table.files())


def test_catalog_stays_in_sync_with_data_schema_and_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ware house"), f"t{uuid.uuid4().hex}_")
    table = warehouse.table("silver", "things").replace(spark.range(5))
    assert spark.table(table.name).count() == 5
    table.replace(
        literal_frame(
            spark, [("a", 1), ("b", 2), ("c", None)], "label string, part int"
        ),
        "part",
    )
    table.replace_partitions(
        literal_frame(spark, [("d", 2)], "label string, part int"), "part"
    )
    expected = Counter([("a", 1), ("d", 2), ("c", None)])
    assert to_multiset(spark.table(table.name)) == to_multiset(table.read()) == expected

    spark.sql(f"DROP TABLE {table.name}")
    warehouse.register_tables()
    assert to_multiset(spark.table(table.name)) == expected


def test_managed_table_with_same_name_is_not_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), f"t{uuid.uuid4().hex}_")
    table = warehouse.table("gold", "things")
    spark.sql(f"CREATE SCHEMA {warehouse.namespace_prefix}gold")
    spark.range(2).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(spark.range(1))
    assert spark.table(table.name).count() == 2


def test_catalog_statistics_are_preserved_until_data_changes(spark, tmp_path):
    table = (
        Warehouse(spark, str(tmp_path), f"t{uuid.uuid4().hex}_")
        .table("gold", "things")
        .replace(spark.range(5))
    )
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES (team = 'sales')")

    def describe_table():
        return {
            name: value
            for name, value, _ in spark.sql(f"DESCRIBE EXTENDED {table.name}").collect()
        }

    table.analyze()
    table.set_properties(retention_hours=1).register()
    assert describe_table()["Statistics"].endswith(" 5 rows")
    table.replace(spark.range(2)).append(spark.range(1), "more")
    assert spark.table(table.name).count() == 3
    assert (
        "team=sales" in describe_table()["Table Properties"]
        and "Statistics" not in describe_table()
    )


def test_land_overwrites_only_target_date_partition(spark, tmp_path):
    path = str(tmp_path / "landed")
    schema = "id int, ingest_date date"
    land(literal_frame(spark, [(1, MONDAY), (1, MONDAY), (2, TUESDAY)], schema), path)
    monday_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(path).glob(f"ingest_date={MONDAY}/*.parquet")
    }

    land(literal_frame(spark, [(3,)], "id int"), path, TUESDAY)
    assert to_multiset(read_landing(spark, path, schema)) == Counter(
        [(1, MONDAY), (1, MONDAY), (3, TUESDAY)]
    )
    assert to_multiset(spark.read.parquet(path)) == to_multiset(
        read_landing(spark, path)
    )
    with pytest.raises(Exception, match="made to fail"):
        land(failing(spark.read.parquet(path)), path)
    assert spark.read.parquet(path).count() == 3
    land(literal_frame(spark, [], "id int"), path, TUESDAY)
    assert to_multiset(read_landing(spark, path, schema)) == Counter(
        [(1, MONDAY), (1, MONDAY)]
    )
    assert monday_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in monday_mtimes.items()
    )


def test_read_landing_merges_schemas_of_externally_written_partitions(spark, tmp_path):
    literal_frame(spark, [(1,)], "id int").write.parquet(
        f"{tmp_path}/ingest_date={MONDAY}"
    )
    literal_frame(spark, [(2, "x")], "id int, label string").write.parquet(
        f"{tmp_path}/ingest_date={TUESDAY}"
    )
    assert to_multiset(read_landing(spark, str(tmp_path))) == Counter(
        [(1, None, MONDAY), (2, "x", TUESDAY)]
    )
    land(literal_frame(spark, [(3,)], "id int"), str(tmp_path), TUESDAY)
    assert to_multiset(read_landing(spark, str(tmp_path))) == Counter(
        [(1, MONDAY), (3, TUESDAY)]
    )
    with pytest.raises(ValueError, match="not in a folder per day"):
        land(
            literal_frame(spark, [(3,)], "id int"),
            f"{tmp_path}/ingest_date={MONDAY}",
            TUESDAY,
        )


def values(spark, keys, value):
    return literal_frame(
        spark, [(key, value) for key in keys], "id bigint, value string"
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "200"])
def test_merge_writes_only_delta_rows_and_reads_are_consistent(
    spark, tmp_path, broadcast_limit
):
    warehouse = Warehouse(spark, str(tmp_path), f"t{uuid.uuid4().hex}_")
    keyed_table = warehouse.keyed_table("bronze", "things", ["id"])
    evolved_df = values(spark, [5, 950, 5_000, None], "new").withColumn("extra", lit(1))
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        merge(
            merge(keyed_table, values(spark, [None, *range(5_000)], "old")), evolved_df
        )
        with pytest.raises(Exception, match="made to fail"):
            keyed_table.merge(evolved_df, failing)
        keyed_table.merge(
            values(spark, [5, 6], "gone"),
            lambda existing_df: existing_df.limit(0),
            may_remove=True,
        )

    expected = Counter(
        (key, "old", None) for key in [None, *range(5_000)] if key not in (5, 6, 950)
    )
    expected += Counter((key, "new", 1) for key in (950, 5_000, None))
    assert (
        to_multiset(warehouse.table("bronze", "things").read())
        == to_multiset(spark.table(keyed_table.name))
        == expected
    )
    assert count_rows_on_disk(tmp_path) == 5_001 + 4 + 5

    keyed_table.replace(keyed_table.read())
    assert to_multiset(keyed_table.read()) == to_multiset(
        spark.table(keyed_table.name)
    ) == expected and "Join" not in get_query_plan(keyed_table.read())


def test_delta_rows_are_compacted_once_write_cost_reaches_base_size(spark, warehouse):
    keyed_table = merge(
        warehouse.keyed_table("bronze", "things", ["id"]),
        values(spark, range(10), "old"),
    )
    initial_location = keyed_table.location()
    assert (
        merge(keyed_table, values(spark, range(5, 5_000), "new")).location()
        == initial_location
    )
    assert (
        merge(keyed_table, values(spark, [0], "newer")).location() != initial_location
    )
    assert to_multiset(keyed_table.read(), "value") == {
        ("newer",): 1,
        ("old",): 4,
        ("new",): 4_995,
    }


def test_sparse_key_range_filters_are_pushed_down(spark, table, large_table_plans):
    ids = range(-(2**63), 2**63, 2**54)
    lookup_keys = [ids[0], ids[700], 2**63 - 1, None]
    matched_df = KeySet(values(spark, lookup_keys, ""), ["id"]).within(
        table.replace(values(spark, ids, "old")).read()
    )
    assert to_multiset(matched_df, "id") == Counter([(ids[0],), (ids[700],)])
    assert "PushedFilters: [Or(" in get_query_plan(matched_df)


def test_key_set_lookup_distributes_hot_key_across_partitions(spark, large_table_plans):
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "md5(string(id)) AS value"
    )
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_settings(spark, skew_join_settings):
        matched_df = materialize(
            KeySet(spark.range(90_000), ["id"])
            .within(df)
            .withColumn("task", spark_partition_id())
        )
    assert max(to_multiset(matched_df, "task").values()) < 0.2 * 90_000


def test_merge_supports_string_keys(spark, warehouse, large_table_plans):
    keyed_table = warehouse.keyed_table("bronze", "things", ["id"])
    for rows in ([("a", "old"), ("b", "old")], [("b", "new")]):
        merge(keyed_table, literal_frame(spark, rows, "id string, value string"))
    assert to_multiset(keyed_table.read()) == Counter([("a", "old"), ("b", "new")])


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.startswith(f"file://{checkpoint_dir}/")
        for file in materialize(spark.range(3)).inputFiles()
    )
    with temporarily_stored(spark.range(3)) as df:
        file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file.exists()
    assert not file.parent.exists() and Path(checkpoint_dir).exists()


def test_parallel_map_skips_pending_items_after_failure(spark):
    started_items = []

    def process_item(item):
        started_items.append(item)
        return 1 / item

    assert parallel_map(spark, process_item, [1, 2, 4]) == [1, 0.5, 0.25]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, process_item, [5, 0, 6], threads=1)
    assert 5 in started_items and 6 not in started_items


def test_rolling_checkpoint_retains_only_last_successful_write(spark):
    checkpoint = RollingCheckpoint()
    df = spark.range(3)
    files = []
    for _ in range(3):
        df = checkpoint.store(df.select((col("id") + 1).alias("id")))
        files.append(Path(df.inputFiles()[0].removeprefix("file://")))
    with pytest.raises(Exception, match="made to fail"):
        checkpoint.store(failing(df))
    assert [file.exists() for file in files] == [False, False, True]
    assert sorted(to_multiset(df)) == [(3,), (4,), (5,)]
