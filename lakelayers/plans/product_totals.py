"""Per-product sales totals that can be updated incrementally from a change feed.

Distinct order counts and first and last dates cannot be retracted from a total, so totals are derived from additive
counts and sums per product and day. Each order has a single date, so order counts are additive across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from lakelayers.operators.changes import change_sign
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.merge import KeySet

# The line-level sales columns required to compute the totals.
SALES_COLUMNS = (
    "product_id",
    "order_date",
    "sales_order_id",
    "order_qty",
    "line_total",
)

_PRODUCT_DAY_KEYS = ["product_id", "order_date"]
_PRODUCT_ORDER_KEYS = [*_PRODUCT_DAY_KEYS, "sales_order_id"]
_ADDITIVE_MEASURES = [
    "lines",
    "units",
    "lines_with_units",
    "revenue",
    "lines_with_revenue",
]


def daily_product_totals(sales: DataFrame) -> DataFrame:
    """Aggregate additive measures by product and order date."""
    grouped = drop_null_rows(sales, ["product_id"]).groupBy(*_PRODUCT_DAY_KEYS)
    return grouped.agg(
        *_additive_aggregates(lit(1)), count_distinct("sales_order_id").alias("orders")
    )


def corrected_product_days(
    days: DataFrame, changes: DataFrame, sales_before: DataFrame
) -> DataFrame:
    """Apply the ``changes`` since ``sales_before`` to the daily totals in ``days``, dropping rows with no lines left.

    ``sales_before`` is only used to check whether a changed order had other lines for the same product.
    """
    changes = drop_null_rows(changes, ["product_id"])
    previous_lines = KeySet(changes, ["sales_order_id", "product_id"]).within(
        sales_before.select(*_PRODUCT_ORDER_KEYS)
    )
    combined = changes.select(
        *_PRODUCT_ORDER_KEYS, "order_qty", "line_total", change_sign().alias("sign")
    ).unionByName(previous_lines, allowMissingColumns=True)
    per_order = combined.groupBy(*_PRODUCT_ORDER_KEYS).agg(
        *_additive_aggregates(col("sign")), count_if(isnull("sign")).alias("had")
    )
    had_lines = col("had") > 0
    has_lines = col("had") + col("lines") > 0
    deltas = per_order.filter(isnotnull("lines")).select(
        *_PRODUCT_DAY_KEYS,
        *_ADDITIVE_MEASURES,
        (has_lines.cast("bigint") - had_lines.cast("bigint")).alias("orders"),
    )
    sums = [F.sum(name).alias(name) for name in [*_ADDITIVE_MEASURES, "orders"]]
    return (
        days.unionByName(deltas)
        .groupBy(*_PRODUCT_DAY_KEYS)
        .agg(*sums)
        .filter(col("lines") > 0)
    )


def product_totals(days: DataFrame) -> DataFrame:
    """Roll up daily totals to one row per product. A sum is null, not zero, when no non-null line values remain."""
    return days.groupBy("product_id").agg(
        when(F.sum("lines_with_units") > 0, F.sum("units")).alias("total_units_sold"),
        when(F.sum("lines_with_revenue") > 0, F.sum("revenue")).alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )


def _additive_aggregates(sign: Column) -> list[Column]:
    measures = [
        sign,
        sign * col("order_qty").cast("bigint"),
        when(isnotnull("order_qty"), sign),
        sign * col("line_total"),
        when(isnotnull("line_total"), sign),
    ]
    return [
        F.sum(measure).alias(name)
        for measure, name in zip(measures, _ADDITIVE_MEASURES)
    ]
