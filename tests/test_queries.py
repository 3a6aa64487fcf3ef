"""Validate each query against its reference SQL, or against invariants if its result is nondeterministic.

Each query runs on the sample tables, and on the edge-case landing data with large-table plans and a different time zone.
"""

import math
from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from lakelayers.queries import load_expected_sql
from lakelayers.queries.index import QUERIES
from tests.support import QUERY_SETTINGS, assert_matches_sql, connect_duckdb

NONDETERMINISTIC_QUERIES = {
    "approx_column_stats",
    "approx_rfm_scores",
    "approx_sales_reach",
    "cluster_by_zorder",
    "compact_files",
    "customer_clusters",
    "customer_value_forecast",
    "ingest_customer_addresses",
    "maintain_tables",
    "product_recommendations",
    "repeat_purchase_scores",
}

COLUMNS_FILE = Path(__file__).with_name("result_columns.txt")
RESULT_COLUMNS = dict(
    line.split(": ") for line in COLUMNS_FILE.read_text().splitlines()
)

SALES_SQL = f"({load_expected_sql('silver_salesorder')})"
RFM_MEASURES_SQL = f"""
    SELECT customer_id, DATE '2025-01-01' - max(order_date) AS days_since_last_order,
           count(DISTINCT sales_order_id) AS order_count, coalesce(sum(line_total), 0) AS revenue
    FROM {SALES_SQL} WHERE order_date IS NOT NULL GROUP BY 1
"""
MIDYEAR_SPLIT_SQL = f"""(
    SELECT *, order_date < DATE '2024-07-01' AS past FROM {SALES_SQL} WHERE order_date <= DATE '2024-12-31'
)"""

pytestmark = pytest.mark.parametrize("data", QUERY_SETTINGS)


@pytest.fixture(scope="module")
def outcomes(query_runs):
    return {data: run.get(timeout=3600) for data, run in query_runs.items()}


@pytest.fixture
def result(outcomes, data, name):
    outcome = outcomes[data][name]
    if isinstance(outcome, str):
        pytest.fail(outcome, pytrace=False)
    return outcome


@pytest.fixture
def landing(landings, data):
    return landings[data]


def parametrize_queries(*names):
    return pytest.mark.parametrize("name", names)


def fetch_sql_rows(landing, sql):
    with connect_duckdb(landing) as conn:
        return conn.sql(sql).fetchall()


@parametrize_queries(
    *(name for name in QUERIES if name not in NONDETERMINISTIC_QUERIES)
)
def test_result_matches_expected_sql(result, name, landing):
    assert_matches_sql(result, load_expected_sql(name), landing)


@parametrize_queries(*RESULT_COLUMNS)
def test_result_matches_expected_schema(result, name):
    schema = from_arrow_schema(result.schema, prefer_timestamp_ntz=True)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == RESULT_COLUMNS[name]
    )


@parametrize_queries("ingest_customer_addresses")
def test_bridge_table_merges_on_composite_key_and_records_source_path(result, landing):
    assert_matches_sql(
        result.drop(["ingest_date", "_source_path"]),
        load_expected_sql("bronze_customeraddress"),
        landing,
    )
    assert set(result["_source_path"].to_pylist()) == {
        f"{landing}/raw_customeraddress.parquet"
    }


@parametrize_queries("approx_column_stats")
def test_approx_column_stats_are_within_tolerance(result, landing):
    assert result.num_rows == 100
    with connect_duckdb(landing) as conn:
        for row in result.to_pylist():
            counts_sql = "SELECT count(*), count({column_name}), count(DISTINCT {column_name}) FROM {table_name}"
            ((row_count, non_null_count, distinct_count),) = conn.sql(
                counts_sql.format(**row)
            ).fetchall()
            assert (row["row_count"], row["null_count"]) == (
                row_count,
                row_count - non_null_count,
            )
            assert abs(row["approx_distinct"] - distinct_count) <= max(
                2, 0.1 * distinct_count
            )
            assert row["approx_distinct"] <= non_null_count


@parametrize_queries("approx_sales_reach")
def test_approx_sales_reach_is_within_tolerance(result, landing):
    periods_sql = (
        "unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all'])"
    )
    exact_rows = fetch_sql_rows(
        landing,
        f"""SELECT label, count(*), count(DISTINCT sales_order_id), count(DISTINCT customer_id),
                   count(DISTINCT product_id)
            FROM (SELECT *, {periods_sql} AS label FROM {SALES_SQL} WHERE order_date IS NOT NULL) GROUP BY 1 ORDER BY 1""",
    )
    approx_rows = sorted(tuple(row.values()) for row in result.to_pylist())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


@parametrize_queries("approx_rfm_scores")
def test_approx_rfm_scores_are_within_one_percent_rank_error(result, landing):
    assert_matches_sql(result.select(range(4)), RFM_MEASURES_SQL, landing)
    row_count = result.num_rows
    tolerance = 0.01 * result.num_rows + 1
    for measure_col, score_col in zip(result.columns[1:4], result.columns[4:]):
        values = measure_col.to_pylist()
        pairs = set(zip(values, score_col.to_pylist()))
        assert len(pairs) == len(set(values))
        for value, score in pairs:
            rank = sum(other > value for other in values)
            assert (
                1 + 5 * max(rank - tolerance, 0) // row_count
                <= score
                <= min(5, 1 + 5 * (rank + tolerance) // row_count)
            )


@parametrize_queries("cluster_by_zorder")
def test_zorder_clustering_preserves_all_rows(result, landing):
    order_lines_sql = f"SELECT sales_order_detail_id, customer_id, order_date, product_id FROM {SALES_SQL}"
    assert_matches_sql(result.drop(["file_name"]), order_lines_sql, landing)
    assert 1 < len(set(result["file_name"].to_pylist())) <= 64


@parametrize_queries("compact_files")
def test_compaction_preserves_totals_and_reduces_file_count(result, landing):
    totals_sql = """SELECT unnest(['before', 'after']) AS stage, count(*) AS row_count,
                       count(DISTINCT sales_order_detail_id) AS distinct_lines, sum(line_total) AS total_amount
                FROM raw_salesorderdetail"""
    assert_matches_sql(result.select(range(4)), totals_sql, landing)
    file_counts = {row["stage"]: row["file_count"] for row in result.to_pylist()}
    assert (
        file_counts["before"]
        >= fetch_sql_rows(
            landing, "SELECT count(DISTINCT ingest_date) FROM raw_salesorderdetail"
        )[0][0]
    )
    assert file_counts["after"] == 1


@parametrize_queries("maintain_tables")
def test_maintenance_reports_every_table_with_correct_row_count(result, landing):
    ingest_sql = load_expected_sql("ingest_tables")
    count_queries = [
        f"SELECT 'bronze' AS layer, table_name, rows_after_second AS row_count FROM ({ingest_sql})"
    ]
    for table in ("customer", "product", "salesorder"):
        count_queries.append(
            f"SELECT 'silver', '{table}', count(*) FROM ({load_expected_sql(f'backfill_{table}')})"
        )
    count_queries.append(
        f"SELECT 'gold', 'gold_sales_summary', count(*) FROM ({load_expected_sql('gold_sales_summary')})"
    )
    assert_matches_sql(
        result.select(["layer", "table_name", "row_count"]),
        " UNION ALL ".join(count_queries),
        landing,
    )

    rows = result.to_pylist()
    assert all(
        row["retention_hours"] == (2160 if row["layer"] == "gold" else 720)
        for row in rows
    )
    assert sum(row["cluster_columns"] is not None for row in rows) == 7
    assert all(
        row["file_format"] == "parquet"
        and row["file_count"] > 0
        and row["size_bytes"] > 0
        for row in rows
    )


@parametrize_queries("customer_clusters")
def test_every_customer_is_assigned_to_a_cluster(result, landing):
    assert_matches_sql(result.drop(["cluster_id"]), RFM_MEASURES_SQL, landing)
    assert set(result["cluster_id"].to_pylist()) <= set(range(5))


@parametrize_queries("repeat_purchase_scores")
def test_repeat_purchase_scores_have_valid_probabilities_and_correct_labels(
    result, landing
):
    expected_sql = f"""SELECT customer_id, count(DISTINCT sales_order_id) FILTER (past) AS order_count,
                       DATE '2024-07-01' - max(order_date) FILTER (past) AS days_since_last_order,
                       bool_or(NOT past) AS bought_again
                FROM {MIDYEAR_SPLIT_SQL} GROUP BY 1 HAVING bool_or(past)"""
    assert_matches_sql(result.drop(["purchase_probability"]), expected_sql, landing)
    assert all(
        0 <= probability <= 1
        for probability in result["purchase_probability"].to_pylist()
    )


@parametrize_queries("customer_value_forecast")
def test_forecast_has_finite_non_negative_predictions_and_correct_actuals(
    result, landing
):
    expected_sql = f"""SELECT customer_id, coalesce(sum(line_total) FILTER (past), 0) AS past_revenue,
                       coalesce(sum(line_total) FILTER (NOT past), 0) AS actual_revenue
                FROM {MIDYEAR_SPLIT_SQL} GROUP BY 1 HAVING bool_or(past)"""
    assert_matches_sql(result.drop(["predicted_revenue"]), expected_sql, landing)
    assert all(
        0 <= amount < math.inf for amount in result["predicted_revenue"].to_pylist()
    )


@parametrize_queries("product_recommendations")
def test_recommendations_are_ranked_and_limited_to_available_products(result, landing):
    available_products = fetch_sql_rows(
        landing,
        f"""SELECT product_id FROM ({load_expected_sql("silver_product")})
            WHERE (sell_start_date > '2025-01-01' OR sell_end_date <= '2025-01-01'
                   OR discontinued_date <= '2025-01-01') IS NOT TRUE""",
    )
    recommendations = result.to_pandas().sort_values(
        ["customer_id", "recommendation_rank"]
    )
    buyers = fetch_sql_rows(
        landing,
        f"SELECT customer_id FROM {SALES_SQL} WHERE (order_date >= '2025-01-01') IS NOT TRUE",
    )
    assert buyers and set(recommendations.customer_id) == {
        customer_id for (customer_id,) in buyers
    }
    assert set(recommendations.product_id) <= {
        product_id for (product_id,) in available_products
    }
    for _, group in recommendations.groupby("customer_id"):
        assert (
            list(group.recommendation_rank) == list(range(1, len(group) + 1))
            and len(group) <= 10
        )
        assert (
            group.product_id.is_unique
            and group.probability.astype("float32").is_monotonic_decreasing
        )
