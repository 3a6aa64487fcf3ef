"""Test the physical query plans generated for large tables."""

import re
from datetime import date

import pytest

from lakelayers.operators.quality import run_checks
from lakelayers.plans import gold, silver
from lakelayers.plans.histories import build_history
from lakelayers.plans.rules import SOURCE_RULES
from lakelayers.plans.source_tables import CUSTOMER, ORDER_HEADER, ORDER_LINE, SOURCES
from lakelayers.session import temporary_settings
from lakelayers.sources.landing import Landing
from tests.support import get_query_plan

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture
def landing(spark, odd_landing):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield Landing(spark, odd_landing)


def sales(landing):
    return silver.sales_lines(ORDER_HEADER.landed(landing), ORDER_LINE.landed(landing))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_deduplication_reduces_rows_before_single_shuffle(landing):
    post_shuffle, pre_shuffle = get_query_plan(
        silver.customers(CUSTOMER.landed(landing))
    ).split("Exchange")
    assert (
        "row_number(), 1, Partial" in pre_shuffle
        and "row_number(), 1, Final" in post_shuffle
    )
    assert "IsNotNull(customer_id)" in pre_shuffle and "password" not in pre_shuffle


def test_sales_join_reuses_header_partitioning(landing):
    assert count_shuffles(get_query_plan(sales(landing))) == 3


def test_monthly_summary_prunes_columns_and_avoids_expand(landing):
    plan = get_query_plan(gold.sales_summary(sales(landing)))
    assert count_shuffles(plan) == 5 and "Expand" not in plan
    assert not re.search(
        "order_comment|row_guid|unit_price",
        " ".join(re.findall("ReadSchema: .*", plan)),
    )


def test_cutoff_filter_is_pushed_down_to_scan(landing):
    assert (
        get_query_plan(sales(landing.before(date(2024, 12, 1)))).count(
            "LessThan(ingest_date,2024-12-01)"
        )
        == 2
    )


@pytest.mark.parametrize(
    "source", [CUSTOMER, ORDER_LINE], ids=lambda source: source.name
)
def test_build_history_uses_single_shuffle_for_all_loads(landing, source):
    assert (
        count_shuffles(get_query_plan(build_history(source.landed(landing), source)))
        == 1
    )


def test_customer_scoring_avoids_global_window(landing):
    plan = get_query_plan(
        gold.customer_lifetime_value(
            sales(landing), silver.customers(CUSTOMER.landed(landing))
        )
    )
    assert "SinglePartition" not in plan and "ntile" not in plan


def test_quality_checks_scan_each_table_once(landing):
    plan = get_query_plan(
        run_checks(
            {source.landed_name: source.landed(landing) for source in SOURCES},
            SOURCE_RULES,
        )
    )
    assert plan.count("FileScan") == len(SOURCES) and count_shuffles(plan) == 3
