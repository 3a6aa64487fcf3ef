"""Product and category reports. ``sales`` and ``products`` always refer to the silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
)

from lakelayers.functions.money import gross_profit, sum_or_zero
from lakelayers.operators.cleaning import drop_null_rows, top_k_per_key
from lakelayers.operators.hierarchy import resolve_ancestors, build_tree_paths
from lakelayers.operators.history import VALID_FROM
from lakelayers.operators.joins import as_of_join, lookup_join
from lakelayers.plans.gold import product_performance
from lakelayers.plans.source_tables import ORDER_LINE, PRODUCT
from lakelayers.scratch import materialize

CATEGORY = "product_category_id"
PARENT = "parent_category_id"


def top_products_by_category(
    sales: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per category by non-null gross profit. A null category forms its own group."""
    performance = product_performance(sales, products, extra_attributes=[CATEGORY])
    sort_order = [desc("gross_profit"), asc("product_id")]
    ranked = top_k_per_key(
        drop_null_rows(performance, ["gross_profit"]),
        [CATEGORY],
        sort_order,
        k,
        "profit_rank",
    )
    return ranked.select(
        CATEGORY,
        "profit_rank",
        "product_id",
        "product_name",
        "total_revenue",
        "gross_profit",
    )


def margin_at_order_time(sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Compute line profit using the cost as of the start of the order date, falling back to the earliest known cost."""
    lines = sales.select(
        "sales_order_detail_id", "product_id", "order_date", "order_qty", "line_total"
    )
    costs = product_history.select(
        "product_id", col(VALID_FROM).alias("cost_valid_from"), "standard_cost"
    )
    with_cost = as_of_join(
        lines,
        costs,
        PRODUCT.keys,
        "order_date",
        "cost_valid_from",
        spread_by=ORDER_LINE.keys,
    )
    return with_cost.select(
        "sales_order_detail_id",
        "product_id",
        "order_date",
        "cost_valid_from",
        "standard_cost",
        gross_profit("line_total", "standard_cost", "order_qty").alias("line_profit"),
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and path, or why it is unresolved. ``categories`` must have unique keys."""
    paths = build_tree_paths(categories, CATEGORY, PARENT)
    return paths.withColumnsRenamed(
        {"root": "root_category_id", "path": "category_path"}
    )


def category_revenue_rollup(
    sales: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    census: DataFrame | None = None,
) -> DataFrame:
    """Roll up category count, product count, distinct orders and revenue over each category's subtree.

    Revenue is pre-aggregated by category. Each order is reduced to the set of its lines' categories and their
    ancestors and counted once for each, avoiding aggregation state per order-ancestor pair. Skewed product keys are
    detected from ``census``, which defaults to ``sales``; in that case ``sales`` should be materialized.
    """
    census = sales if census is None else census
    ancestors = resolve_ancestors(categories, CATEGORY, PARENT).select(
        CATEGORY, "lineage"
    )
    catalogue = materialize(
        drop_null_rows(products.select("product_id", CATEGORY), [CATEGORY])
    )

    def group_by_ancestor(df: DataFrame) -> GroupedData:
        return df.withColumn(CATEGORY, explode("lineage")).groupBy(CATEGORY)

    def roll_up_measure(df: DataFrame, measure: Column, name: str) -> DataFrame:
        category_totals = df.groupBy(CATEGORY).agg(measure.alias(name))
        return group_by_ancestor(category_totals.join(ancestors, CATEGORY)).agg(
            sum_or_zero(name).alias(name)
        )

    lines = sales.select(
        "sales_order_id", "sales_order_detail_id", "product_id", "line_total"
    )
    joined = lookup_join(
        lines,
        catalogue,
        ["product_id"],
        "inner",
        spread_by=["sales_order_detail_id"],
        census=census,
    )
    category_sales = materialize(
        joined.select("sales_order_id", CATEGORY, "line_total")
    )
    order_categories = (
        lookup_join(
            category_sales,
            ancestors,
            [CATEGORY],
            "inner",
            spread_by=["sales_order_id"],
            census=category_sales,
        )
        .groupBy("sales_order_id")
        .agg(array_distinct(flatten(collect_set("lineage"))).alias("lineage"))
    )
    return (
        group_by_ancestor(ancestors)
        .agg(count("*").alias("category_count"))
        .join(roll_up_measure(catalogue, count("*"), "product_count"), CATEGORY, "left")
        .join(
            group_by_ancestor(order_categories).agg(count("*").alias("total_orders")),
            CATEGORY,
            "left",
        )
        .join(
            roll_up_measure(category_sales, F.sum("line_total"), "total_revenue"),
            CATEGORY,
            "left",
        )
        .fillna(0)
    )
