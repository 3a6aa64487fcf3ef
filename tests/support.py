"""Helpers for building small DataFrames and inspecting results and query plans."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, col, floor, lit, rand, spark_partition_id

from lakelayers.operators.frames import literal_frame
from lakelayers.plans.source_tables import METADATA_COLUMNS, ORDER_LINE

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Spark settings for end-to-end query runs, keyed by landing area.
QUERY_SETTINGS = {
    "sample": {},
    "odd": {**NO_BROADCAST, "spark.sql.session.timeZone": "America/Los_Angeles"},
}


def to_multiset(rows, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def make_sparse_df(spark, types, records):
    """Build a DataFrame from dicts, filling missing columns with null."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    return literal_frame(
        spark, [tuple(record.get(name) for name in types) for record in records], schema
    )


def make_landing_df(spark, source, records):
    return make_sparse_df(spark, {**source.columns, **METADATA_COLUMNS}, records)


def make_order_lines_df(spark, num_lines, quantity=1):
    """Build order lines with a unit price of 1, four per order, alternating between products 0 and 1."""
    line_id = col("id")
    values = {
        "sales_order_id": floor(line_id / 4),
        "sales_order_detail_id": line_id,
        "product_id": line_id % 2,
        "order_qty": lit(quantity),
        "unit_price": lit(1),
        "line_total": lit(quantity),
    }
    types = {**ORDER_LINE.columns, **METADATA_COLUMNS}
    columns = [
        values.get(name, lit(None)).cast(data_type).alias(name)
        for name, data_type in types.items()
    ]
    return spark.range(0, num_lines, numPartitions=2).select(*columns)


def failing(rows):
    """Return the DataFrame with a filter that raises an error when evaluated."""
    return rows.filter(assert_true(rand() < 0, "made to fail").isNull())


def get_query_plan(rows):
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain()
    return buffer.getvalue()


def largest_partition_fraction(rows):
    sizes = [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_rows_on_disk(folder):
    """Count the rows in all Parquet part files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def count_shuffled_rows(rows, carrying=None):
    """Execute ``rows`` and count the shuffle records written by its final physical plan.

    If ``carrying`` is given, count only shuffles whose schema includes that column.
    """

    def is_matching_exchange(node):
        return node.nodeName() == "Exchange" and (
            carrying is None or carrying in node.schema().fieldNames()
        )

    def count_written(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange(node)
            else 0
        )
        return node_records + sum(
            count_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_written(rows._jdf.queryExecution().executedPlan())


def nulls_first(value):
    """Return a sort key that orders ``None`` before all other values."""
    return (value is not None, value)


def connect_duckdb(landing_dir):
    """Open a DuckDB connection with a view for each raw table in the landing area."""
    conn = duckdb.connect(config={"threads": 2})
    for path in Path(landing_dir).glob("raw_*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def assert_matches_sql(result, sql, landing_dir):
    """Assert that the Arrow table ``result`` has the same columns and multiset of rows as the DuckDB query."""
    with connect_duckdb(landing_dir) as conn:
        conn.register("result", result)
        conn.execute(f"CREATE TABLE expected AS {sql}")
        assert result.column_names == conn.table("expected").columns
        assert (
            conn.sql("FROM result EXCEPT ALL FROM expected").fetchall() == []
        ), "unexpected rows"
        assert (
            conn.sql("FROM expected EXCEPT ALL FROM result").fetchall() == []
        ), "missing rows"
