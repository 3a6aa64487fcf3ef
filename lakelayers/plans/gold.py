"""Gold KPI tables by month, customer and product. ``sales`` always refers to line-level silver sales."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    month,
    when,
    year,
)

from lakelayers.functions.dates import (
    days_until,
    month_label,
    month_start,
    resolve_run_time,
)
from lakelayers.functions.money import (
    gross_margin_pct,
    gross_profit,
    round_decimal,
    rounded_ratio,
    safe_percent,
)
from lakelayers.operators.cleaning import round_measures
from lakelayers.plans.segments import SCORES, rfm_segments
from lakelayers.scratch import materialize

# Whether an order's tax, freight and total count once per line (matching existing dashboards) or once per order.
HeaderGrain = Literal["line", "order"]

# The line-level sales columns required by the three models.
SALES_COLUMNS = (
    "sales_order_id",
    "customer_id",
    "order_date",
    "online_order_flag",
    "tax_amt",
    "freight",
    "total_due",
    "product_id",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
)
PRODUCT_ATTRIBUTES = (
    "product_id",
    "product_name",
    "product_number",
    "color",
    "standard_cost",
    "list_price",
    "product_size",
    "weight",
    "sell_start_date",
    "sell_end_date",
    "discontinued_date",
)


def orders(sales: DataFrame, *header_columns: str) -> DataFrame:
    """Aggregate to one row per order with the given header columns, ``line_count``, ``units`` and ``revenue``.

    This turns distinct order counts into row counts and reduces skew by distributing a customer's lines by order.
    """
    return sales.groupBy("sales_order_id", *header_columns).agg(
        count("*").alias("line_count"),
        F.sum("order_qty").alias("units"),
        F.sum("line_total").alias("revenue"),
    )


def sales_summary(sales: DataFrame, header_grain: HeaderGrain = "line") -> DataFrame:
    """Summarize orders, customers, amounts and channel mix by month. Undated lines are grouped under a null month."""
    per_order = orders(
        sales,
        "customer_id",
        "order_date",
        "online_order_flag",
        "tax_amt",
        "freight",
        "total_due",
    )
    weight = _header_weight(header_grain)
    monthly = per_order.groupBy(month_start("order_date").alias("month")).agg(
        count("*").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("units").alias("total_units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum(col("tax_amt") * weight).alias("tax"),
        F.sum(col("freight") * weight).alias("freight"),
        *_total_due_aggregates(weight),
        count_if(col("online_order_flag")).alias("online_orders"),
        count_if(~col("online_order_flag")).alias("offline_orders"),
    )
    return monthly.select(
        month_label("month").alias("order_month"),
        year("month").alias("order_year"),
        month("month").alias("order_month_num"),
        "total_orders",
        "unique_customers",
        "total_units_sold",
        round_decimal("revenue").alias("total_revenue"),
        round_decimal("tax").alias("total_tax"),
        round_decimal("freight").alias("total_freight"),
        round_decimal("due_sum").alias("total_due"),
        rounded_ratio("due_sum", "due_count").alias("avg_order_value"),
        rounded_ratio("revenue", "total_orders").alias("revenue_per_order"),
        "online_orders",
        "offline_orders",
        safe_percent("online_orders", "total_orders", 1)
        .cast("double")
        .alias("online_order_pct"),
    )


def customer_metrics(
    sales: DataFrame, as_of: date, header_grain: HeaderGrain = "line"
) -> DataFrame:
    """Return unrounded lifetime metrics per customer in ``sales``, including those missing from the customer table."""
    totals = (
        orders(sales, "customer_id", "order_date", "total_due")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            *_total_due_aggregates(_header_weight(header_grain)),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            count_distinct(month_start("order_date")).alias("active_months"),
        )
    )
    return totals.withColumn(
        "days_since_last_order", days_until("last_order_date", as_of)
    )


def customer_lifetime_value(
    sales: DataFrame,
    customers: DataFrame,
    as_of: date | None = None,
    header_grain: HeaderGrain = "line",
    best_is_high: bool = False,
) -> DataFrame:
    """Return lifetime value, RFM scores and segment for each customer in ``customers`` with at least one order.

    Customers missing from ``customers`` are included in scoring and dropped afterwards. See :func:`rfm_segments` for
    ``best_is_high``.
    """
    metrics = materialize(
        customer_metrics(sales, as_of or resolve_run_time().date(), header_grain)
    )
    return (
        rfm_segments(metrics, best_is_high)
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "full_name",
            "email_address",
            "company_name",
            "order_count",
            round_decimal("revenue").alias("total_revenue"),
            rounded_ratio("due_sum", "due_count").alias("avg_order_value"),
            "first_order_date",
            "last_order_date",
            "days_since_last_order",
            datediff("last_order_date", "first_order_date").alias(
                "customer_tenure_days"
            ),
            "active_months",
            *SCORES,
            "rfm_total",
            "customer_segment",
        )
    )


def product_performance(
    sales: DataFrame, products: DataFrame, extra_attributes: Sequence[str] = ()
) -> DataFrame:
    """Return volume, price, discount and margin metrics per product. Metrics are null for products with no sales.

    Price and discount are averaged over lines, not weighted by quantity. Prices are before discount.

    ``sales`` is scanned twice. Counting distinct orders in the same aggregation would keep partial aggregates of every
    measure per order and product, which is nearly one row per line.
    """
    order_counts = sales.groupBy("product_id").agg(
        count_distinct("sales_order_id").alias("total_orders")
    )
    metrics = sales.groupBy("product_id").agg(
        F.sum("order_qty").alias("total_units_sold"),
        F.sum("line_total").alias("revenue"),
        F.sum("unit_price").alias("price_sum"),
        count("unit_price").alias("price_count"),
        F.min("unit_price").alias("min_selling_price"),
        F.max("unit_price").alias("max_selling_price"),
        F.sum("unit_price_discount").alias("discount_sum"),
        count("unit_price_discount").alias("discount_count"),
        F.sum(col("unit_price_discount") * col("unit_price") * col("order_qty")).alias(
            "total_discount_amount"
        ),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    metrics = round_measures(
        metrics, ["min_selling_price", "max_selling_price", "total_discount_amount"]
    )
    return (
        products.join(metrics, "product_id", "left")
        .join(order_counts, "product_id", "left")
        .select(
            *PRODUCT_ATTRIBUTES,
            *extra_attributes,
            "total_units_sold",
            "total_orders",
            round_decimal("revenue").alias("total_revenue"),
            rounded_ratio("price_sum", "price_count").alias("avg_selling_price"),
            "min_selling_price",
            "max_selling_price",
            safe_percent("discount_sum", "discount_count").alias("avg_discount_pct"),
            "total_discount_amount",
            gross_margin_pct("price_sum", "price_count", "standard_cost").alias(
                "gross_margin_pct"
            ),
            round_decimal(
                gross_profit("revenue", "standard_cost", "total_units_sold")
            ).alias("gross_profit"),
            "first_sale_date",
            "last_sale_date",
        )
    )


def _header_weight(header_grain: HeaderGrain) -> Column:
    return {"line": col("line_count"), "order": lit(1)}[header_grain]


def _total_due_aggregates(weight: Column) -> list[Column]:
    """Return the weighted sum and count of non-null order totals, so their mean can be rounded exactly."""
    due = col("total_due")
    return [
        F.sum(due * weight).alias("due_sum"),
        F.sum(when(due.isNotNull(), weight)).alias("due_count"),
    ]
