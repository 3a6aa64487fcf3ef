import re

from lakelayers.operators.frames import literal_frame
from lakelayers.plans.product_reports import CATEGORY, PARENT, category_revenue_rollup
from tests.support import to_multiset, make_order_lines_df, get_query_plan


def test_cyclic_rollup_counts_orders_once_without_grouping_by_order_and_ancestor(
    spark, large_table_plans
):
    parents = {1: 2, 2: 1, 3: 1, 4: 2, 5: None}
    categories_df = literal_frame(
        spark, list(parents.items()), f"{CATEGORY} bigint, {PARENT} bigint"
    )
    products_df = literal_frame(
        spark,
        [(0, 3), (1, 4), (2, 99), (3, None)],
        f"product_id bigint, {CATEGORY} bigint",
    )
    rollup_df = category_revenue_rollup(
        make_order_lines_df(spark, 40), products_df, categories_df
    )
    grouping_keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", get_query_plan(rollup_df))
    assert grouping_keys and not any(
        CATEGORY in keys and "sales_order_id" in keys for keys in grouping_keys
    )
    expected = [
        (1, 4, 2, 10, 40),
        (2, 4, 2, 10, 40),
        (3, 1, 1, 10, 20),
        (4, 1, 1, 10, 20),
        (5, 1, 0, 0, 0),
    ]
    assert to_multiset(rollup_df) == dict.fromkeys(expected, 1)
