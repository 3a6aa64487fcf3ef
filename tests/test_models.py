"""Test the sales models against hand-calculated results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from lakelayers.operators.frames import literal_frame
from lakelayers.plans import gold, marts, sales_reports, segments, silver
from lakelayers.plans.histories import build_history
from lakelayers.plans.source_tables import (
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    PRODUCT_MODEL,
)
from tests.support import to_multiset, make_landing_df

FIRST_LOAD = {"modified_date": datetime(2024, 1, 1), "ingest_date": date(2024, 1, 2)}
SECOND_LOAD = {"modified_date": datetime(2024, 1, 2), "ingest_date": date(2024, 1, 3)}


def make_header_record(
    order_id, customer_id, is_online, tax, freight, total_due, load=FIRST_LOAD
):
    amounts = dict(
        zip(
            ["tax_amt", "freight", "total_due"], map(Decimal, [tax, freight, total_due])
        )
    )
    order_fields = {
        "sales_order_id": order_id,
        "customer_id": customer_id,
        "order_date": datetime(2024, 1, 1, 13),
    }
    return {**order_fields, "online_order_flag": is_online, **amounts, **load}


def make_line_record(
    line_id, order_id, product_id, quantity, price, discount, total, load=FIRST_LOAD
):
    amounts = dict(
        zip(
            ["unit_price", "unit_price_discount", "line_total"],
            map(Decimal, [price, discount, total]),
        )
    )
    ids = {
        "sales_order_detail_id": line_id,
        "sales_order_id": order_id,
        "product_id": product_id,
    }
    return {**ids, "order_qty": quantity, **amounts, **load}


def make_product_record(product_id, name, cost="6", load=FIRST_LOAD):
    return {
        "product_id": product_id,
        "product_name": name,
        "standard_cost": Decimal(cost),
        **load,
    }


@pytest.fixture(scope="module")
def headers(spark):
    nulled_customer_rows = [
        make_header_record(3, 9, True, 1, 1, 1),
        make_header_record(3, None, True, 1, 1, 1, SECOND_LOAD),
    ]
    rows = [
        make_header_record(1, 7, True, 8, 2, 110),
        make_header_record(2, 7, False, 4, 1, 55),
        *nulled_customer_rows,
    ]
    return make_landing_df(spark, ORDER_HEADER, rows)


@pytest.fixture(scope="module")
def lines(spark):
    corrected_rows = [
        make_line_record(1, 1, 1, 9, 10, "0.1", 81),
        make_line_record(1, 1, 1, 2, 10, "0.1", 18, SECOND_LOAD),
    ]
    invalid_rows = [
        make_line_record(4, 3, 1, 1, 1, 0, 1),
        make_line_record(5, 99, 1, 1, 1, 0, 1),
    ]
    valid_rows = [
        make_line_record(2, 1, 1, 1, 20, 0, 20),
        make_line_record(3, 2, 2, 1, 0, 0, 0),
    ]
    return make_landing_df(
        spark, ORDER_LINE, [*corrected_rows, *valid_rows, *invalid_rows]
    )


@pytest.fixture(scope="module")
def products(spark):
    nulled_name_rows = [
        make_product_record(4, "Bell"),
        make_product_record(4, None, load=SECOND_LOAD),
    ]
    valid_rows = [
        make_product_record(1, " Lamp "),
        make_product_record(2, "Free"),
        make_product_record(3, "Unsold"),
    ]
    return make_landing_df(spark, PRODUCT, [*valid_rows, *nulled_name_rows])


def test_invalid_latest_row_does_not_fall_back_to_older_version(
    products, headers, lines
):
    assert to_multiset(silver.products(products), "product_name") == Counter(
        [("Lamp",), ("Free",), ("Unsold",)]
    )
    assert to_multiset(
        silver.sales_lines(headers, lines), "sales_order_detail_id"
    ) == Counter([(1,), (2,), (3,)])


def test_backfills_keep_rows_with_null_product_name_or_customer(
    products, headers, lines
):
    assert (4, None) in to_multiset(
        silver.backfill_products(products), "product_id", "product_name"
    )
    assert (4, None) in to_multiset(
        silver.backfill_sales_lines(headers, lines),
        "sales_order_detail_id",
        "customer_id",
    )


@pytest.mark.parametrize(
    ("grain", "amounts"),
    [
        ("line", (20, 5, 275, Decimal("91.67"))),
        ("order", (12, 3, 165, Decimal("82.50"))),
    ],
)
def test_header_amounts_aggregate_at_line_or_order_grain(
    headers, lines, grain, amounts
):
    summary_df = gold.sales_summary(silver.sales_lines(headers, lines), grain)
    assert to_multiset(summary_df) == Counter(
        [("2024-01", 2024, 1, 2, 1, 4, 38, *amounts, 19, 1, 1, 50.0)]
    )


def test_margins_of_sold_free_and_unsold_products(products, headers, lines):
    performance_df = gold.product_performance(
        silver.sales_lines(headers, lines), silver.products(products)
    )
    order_date = date(2024, 1, 1)
    assert to_multiset(
        performance_df,
        "product_id",
        *performance_df.columns[len(gold.PRODUCT_ATTRIBUTES) :],
    ) == Counter(
        [
            (1, 3, 1, 38, 15, 10, 20, 5, 2, 60, 20, order_date, order_date),
            (2, 1, 1, *[0] * 6, None, -6, order_date, order_date),
            (3, *[None] * 12),
        ]
    )


def test_rfm_scores_map_to_expected_segments(spark):
    scores = [
        (5, 4, 4),
        (4, 3, 3),
        (5, 1, 1),
        (4, 1, 1),
        (2, 3, 1),
        (2, 2, 2),
        (3, 1, 1),
    ]
    segment_col = segments.assign_segment(col("r"), col("f"), expr("r + f + m"))
    actual = (
        literal_frame(spark, scores, "r int, f int, m int")
        .select(segment_col)
        .collect()
    )
    assert tuple(name for (name,) in actual) == segments.SEGMENTS


@pytest.mark.parametrize(("current_only", "quantities"), [(False, [9, 2]), (True, [2])])
def test_fact_sales_includes_all_line_versions_unless_current_only(
    products, headers, lines, current_only, quantities
):
    lookup_dfs = PRODUCT.newest(products), ORDER_HEADER.newest(headers)
    fact_df = marts.fact_sales(
        build_history(lines, ORDER_LINE), *lookup_dfs, current_only
    )
    single_version_rows = [(2, 1, 7), (3, 1, 7), (4, 1, None), (5, 1, None)]
    expected = Counter(
        [*((1, quantity, 7) for quantity in quantities), *single_version_rows]
    )
    assert (
        to_multiset(fact_df, "sales_order_detail_id", "order_qty", "customer_id")
        == expected
    )


def test_dim_product_can_keep_natural_key_and_drops_deleted_products(spark, products):
    model_history_df = build_history(
        make_landing_df(spark, PRODUCT_MODEL, []), PRODUCT_MODEL
    )
    dimension_df = marts.dim_product(
        build_history(products, PRODUCT), model_history_df, keep_natural_key=True
    )
    assert to_multiset(
        dimension_df, "product_sk", "product_id", "product_name", "model"
    ) == Counter([(1, 4, None, None)])


def test_growth_is_null_when_comparison_month_has_no_sales(spark):
    revenues = {
        (2023, 1): 100,
        (2023, 12): 0,
        (2024, 1): 150,
        (2024, 3): 200,
        (2024, 4): 100,
    }
    rows = [
        (f"{year}-{month:02d}", year, month, Decimal(amount))
        for (year, month), amount in revenues.items()
    ]
    schema = "order_month string, order_year int, order_month_num int, total_revenue decimal(38,2)"
    assert to_multiset(
        sales_reports.sales_trend(literal_frame(spark, rows, schema))
    ) == Counter(
        [
            ("2023-01", 100, None, None, 100),
            ("2023-12", 0, None, None, 100),
            ("2024-01", 150, None, 50, 150),
            ("2024-03", 200, None, None, 350),
            ("2024-04", 100, -50, None, 450),
        ]
    )
