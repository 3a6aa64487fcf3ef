"""Sales reports by period and region. ``sales`` always refers to line-level silver sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from lakelayers.functions.dates import month_label, month_start
from lakelayers.functions.money import safe_percent, sum_or_zero
from lakelayers.functions.text import blank_to_null
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.frames import union_labelled
from lakelayers.operators.history import (
    VALID_FROM,
    VALID_TO,
    current_versions,
    collapse_value_intervals,
)
from lakelayers.operators.joins import lookup_join
from lakelayers.plans.gold import orders

# 2**14 registers give a standard error of about 0.8% in at most 16 KB.
REACH_SKETCH_BITS = 14
REACH_IDS = {
    "approx_orders": "sales_order_id",
    "approx_customers": "customer_id",
    "approx_products": "product_id",
}


def sales_trend(summary: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date revenue from the monthly summary.

    Range frames use calendar months, so a missing month is never skipped over. The window holds one row per month.
    """
    revenue = col("total_revenue")
    month_window = Window.orderBy(col("order_year") * 12 + col("order_month_num"))

    def growth_pct(lag_months: int) -> Column:
        previous_revenue = F.max(revenue).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_percent(revenue - previous_revenue, previous_revenue)

    return drop_null_rows(summary, ["order_month"]).select(
        "order_month",
        "total_revenue",
        growth_pct(1).alias("month_growth_pct"),
        growth_pct(12).alias("year_growth_pct"),
        F.sum(revenue)
        .over(month_window.partitionBy("order_year"))
        .alias("year_to_date_revenue"),
    )


def shipping_summary(sales: DataFrame) -> DataFrame:
    """Summarize total orders, orders shipped after their due date and freight by month and shipping method."""
    shipments = sales.select(
        "sales_order_id",
        "order_date",
        "ship_method",
        "ship_date",
        "due_date",
        "freight",
    )
    return (
        shipments.distinct()
        .groupBy(month_label("order_date").alias("order_month"), "ship_method")
        .agg(
            count("*").alias("total_orders"),
            count_if(col("ship_date") > col("due_date")).alias("late_orders"),
            F.sum("freight").cast("decimal(38,4)").alias("total_freight"),
        )
    )


def revenue_by_region(
    sales: DataFrame, address_history: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Aggregate monthly sales by the ship-to address's current country and province, which are null if unknown.

    Skewed address keys are detected from ``census``. It defaults to ``sales``, which should then be materialized.
    """
    census = sales if census is None else census
    region_columns = ["country_region", "state_province"]
    addresses = current_versions(address_history).select(
        col("address_id").alias("ship_to_address_id"),
        *(blank_to_null(name).alias(name) for name in region_columns),
    )
    per_order = orders(sales, "customer_id", "order_date", "ship_to_address_id").drop(
        "line_count", "units"
    )
    return (
        lookup_join(
            per_order,
            addresses,
            ["ship_to_address_id"],
            spread_by=["sales_order_id"],
            census=census,
        )
        .groupBy(month_start("order_date").alias("order_month"), *region_columns)
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("order_month", month_label("order_month"))
    )


def restated_revenue(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Compare monthly order counts and revenue between previously reported and current sales."""
    snapshots = {
        "reported": orders(reported, "order_date"),
        "current": orders(current, "order_date"),
    }
    is_reported = col("side") == "reported"
    monthly = (
        union_labelled(snapshots, "side")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count_if(is_reported).alias("reported_orders"),
            count_if(~is_reported).alias("current_orders"),
            sum_or_zero(when(is_reported, col("revenue"))).alias("reported_revenue"),
            sum_or_zero(when(~is_reported, col("revenue"))).alias("current_revenue"),
        )
    )
    revenue_change = col("current_revenue") - col("reported_revenue")
    return monthly.withColumns(
        {"order_month": month_label("order_month"), "revenue_change": revenue_change}
    )


def status_durations(header_history: DataFrame, as_of: date) -> DataFrame:
    """Return one row per order status interval with its duration in days. Open intervals are measured to ``as_of``."""
    intervals = collapse_value_intervals(
        header_history, ["sales_order_id"], "order_status"
    ).withColumnRenamed("next_value", "next_status")
    end_date = coalesce(col("left_at").cast("date"), lit(as_of))
    return intervals.withColumn("days_in_status", datediff(end_date, "entered_at"))


def daily_status_totals(header_history: DataFrame, as_of: date) -> DataFrame:
    """Return the count and value of orders in each status after each day's load, up to ``as_of``.

    To avoid exploding versions by day, each emits a positive delta when it opens and a negative one when it closes.
    Only the daily net deltas, at most one per status and day, are accumulated and forward-filled.
    """
    deltas = stack(lit(2), VALID_FROM, lit(1), VALID_TO, lit(-1)).alias(
        "moment", "sign"
    )
    daily_deltas = (
        header_history.select("order_status", "total_due", deltas)
        .groupBy("order_status", col("moment").cast("date").alias("since"))
        .agg(
            F.sum("sign").alias("orders"),
            sum_or_zero(col("sign") * col("total_due")).alias("amount"),
        )
        .filter(col("since") <= as_of)
    )
    status_window = Window.partitionBy("order_status").orderBy("since")
    intervals = daily_deltas.withColumns(
        {
            "until": coalesce(lead("since").over(status_window) - 1, lit(as_of)),
            "total_orders": F.sum("orders").over(status_window),
            "total_due": F.sum("amount").over(status_window),
        }
    )
    status_date = explode(sequence("since", "until")).alias("status_date")
    return intervals.filter(col("total_orders") > 0).select(
        status_date, "order_status", "total_orders", "total_due"
    )


def monthly_reach_sketches(sales: DataFrame) -> DataFrame:
    """Return monthly line counts and HyperLogLog sketches of orders, customers and products."""
    sketches = [
        hll_sketch_agg(column, REACH_SKETCH_BITS).alias(name)
        for name, column in REACH_IDS.items()
    ]
    by_month = drop_null_rows(sales, ["order_date"]).groupBy(
        month_start("order_date").alias("month")
    )
    return by_month.agg(count("*").alias("line_count"), *sketches)


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders, customers and products per month, per year and overall (``all``)."""
    periods = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in REACH_IDS
    ]
    by_period = sketches.withColumn("period_label", explode(periods)).groupBy(
        "period_label"
    )
    return by_period.agg(F.sum("line_count").alias("line_count"), *estimates)
