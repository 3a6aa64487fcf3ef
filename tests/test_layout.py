import logging
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from lakelayers.jobs import layout
from lakelayers.jobs.maintenance import MaintenanceConfig, maintain_tables
from lakelayers.operators.clustering import cluster_by_zorder
from lakelayers.operators.frames import literal_frame
from tests.support import to_multiset

COLUMNS = ["customer", "day", "product"]


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "sales")


def make_skewed_sales_df(spark, row_count=30_000):
    """Generate skewed sales: a third for one customer, a third for one product, and some with a null day."""
    return spark.range(row_count).selectExpr(
        "id",
        "if(pmod(hash(id, 1), 3) = 0, 500, pmod(hash(id, 2), 1000)) AS customer",
        "if(id % 50 = 0, NULL, date_add(DATE '2022-01-01', pmod(hash(id, 3), 900))) AS day",
        "if(pmod(hash(id, 4), 3) = 0, 1, cast(pow(pmod(hash(id, 5), 400), 5) AS bigint)) AS product",
    )


@pytest.mark.parametrize("columns", [COLUMNS[:1], COLUMNS[:2], COLUMNS], ids=len)
def test_clustering_produces_balanced_files_with_narrow_value_ranges(
    spark, table, columns
):
    layout.cluster_table(table.replace(make_skewed_sales_df(spark)), columns, files=64)
    sales_pdf = table.read().select("*", "_metadata.file_name").toArrow().to_pandas()
    assert sorted(sales_pdf.id) == list(range(30_000))
    assert (
        sales_pdf.file_name.nunique() <= 64
        and sales_pdf.file_name.value_counts(normalize=True).max() < 0.05
    )
    for column in columns:
        non_null_pdf = sales_pdf.dropna(subset=column)
        ranks = (
            non_null_pdf[column].rank(method="dense").groupby(non_null_pdf.file_name)
        )
        assert (ranks.max() - ranks.min() + 1).mean() / non_null_pdf[
            column
        ].nunique() < 0.6


def test_zorder_rejects_too_many_columns_and_unsupported_types(spark):
    df = literal_frame(spark, [], "a int, b int, c int, label string")
    with pytest.raises(ValueError, match="1 to 3 columns"):
        cluster_by_zorder(df, df.columns, 4)
    with pytest.raises(TypeError, match="label is string"):
        cluster_by_zorder(df, ["a", "label"], 4)


def test_reclusters_only_changed_tables_or_selected_partitions(spark, table):
    df = make_skewed_sales_df(spark, 300).withColumn("part", col("id") % 3)
    clustered_files = to_multiset(
        layout.cluster_table(table.replace(df, "part"), ["customer"]).files()
    )
    assert (
        to_multiset(layout.cluster_table(table, ["customer"]).files())
        == clustered_files
    )

    rewritten_files = (
        to_multiset(layout.cluster_table(table, ["product"], partitions=[1]).files())
        - clustered_files
    )
    assert rewritten_files == to_multiset(table.files([1]))
    assert (
        not to_multiset(layout.cluster_table(table, ["customer"]).files())
        & clustered_files
    )
    assert to_multiset(table.read()) == to_multiset(df)


@pytest.mark.parametrize("flatten", [True, False])
def test_compaction_produces_files_near_target_size(spark, table, flatten):
    df = make_skewed_sales_df(spark).withColumn("part", col("id") % 2)
    target_bytes = 60_000
    layout.compact_table(
        table.replace(df.repartition(24), "part"), target_bytes, flatten
    )
    file_sizes = [size for (size,) in table.files().select("length").collect()]
    assert (
        2 < len(file_sizes) <= 2 + 2 * sum(file_sizes) / target_bytes
        and max(file_sizes) < 2 * target_bytes
    )
    assert table.partition_column() == (None if flatten else "part")
    assert to_multiset(table.read()) == to_multiset(df)


def test_write_by_month_enables_partition_pruning(spark, table):
    df = literal_frame(
        spark,
        [(1, date(2024, 1, 31)), (2, date(2024, 2, 1)), (3, None)],
        "id int, day date",
    )
    layout.write_by_month(table, df, "day", "month")
    assert to_multiset(table.read(), "id", "month") == Counter(
        [(1, date(2024, 1, 1)), (2, date(2024, 2, 1)), (3, None)]
    )
    assert len(table.read([date(2024, 2, 1)]).inputFiles()) == 1


def test_maintenance_records_retention_and_statistics_and_skips_missing_tables(
    spark, warehouse, table, caplog
):
    table.replace(make_skewed_sales_df(spark, 100).repartition(4))
    warehouse.store("gold", "empty", spark.range(0))
    configs = [
        MaintenanceConfig("silver", "sales", ("customer", "day")),
        MaintenanceConfig("gold", "empty"),
        MaintenanceConfig("gold", "missing"),
    ]
    with caplog.at_level(logging.WARNING):
        report_df = maintain_tables(warehouse, configs)

    assert "gold.missing" in caplog.text
    assert to_multiset(report_df.drop("size_bytes")) == Counter(
        [
            ("silver", "sales", 720, "customer,day", 100, "parquet", 1),
            ("gold", "empty", 2160, None, 0, "parquet", 1),
        ]
    )
    assert table.properties()["retention_hours"] == 720
    statistics = to_multiset(
        warehouse.table("operations", "column_statistics").read(),
        "column_name",
        "null_count",
    )
    assert statistics == Counter(
        [("id", 0), ("id", 0), ("customer", 0), ("day", 2), ("product", 0)]
    )

    assert to_multiset(maintain_tables(warehouse, configs[1:]), "table_name") == {
        ("empty",): 1
    }
    assert (
        to_multiset(
            warehouse.table("operations", "column_statistics").read(),
            "column_name",
            "null_count",
        )
        == statistics
    )
