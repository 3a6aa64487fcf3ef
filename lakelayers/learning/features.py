"""Point-in-time customer features and outcome labels."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    when,
)

from lakelayers.functions.columns import as_column
from lakelayers.functions.dates import days_until
from lakelayers.functions.money import sum_or_zero
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.plans.gold import orders

RECENT_DAYS = 183
# Prior for the number of days between orders, used to smooth the estimate for customers with few orders.
DEFAULT_ORDER_GAP_DAYS = 90


def get_dated_orders(sales: DataFrame) -> DataFrame:
    """Return the customer, date and revenue of each order with a non-null date."""
    orders_df = orders(
        drop_null_rows(sales, ["order_date"]), "customer_id", "order_date"
    )
    return orders_df.select("customer_id", "order_date", "revenue")


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days at ``as_of``, order count and revenue, ignoring lines with null dates."""
    return (
        get_dated_orders(sales)
        .groupBy("customer_id")
        .agg(
            days_until(F.max("order_date"), as_of).alias("days_since_last_order"),
            count("*").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def build_features_and_labels(
    orders_df: DataFrame, cutoff: date, end: date
) -> DataFrame:
    """Build per-customer features from orders before ``cutoff`` and labels from orders in ``[cutoff, end)``.

    Customers with no orders before ``cutoff`` are excluded.
    """
    order_date = col("order_date")
    revenue = col("revenue")
    is_before_cutoff = order_date < cutoff
    is_recent = is_before_cutoff & (order_date >= cutoff - timedelta(days=RECENT_DAYS))
    features_df = (
        orders_df.filter(order_date < end)
        .groupBy("customer_id")
        .agg(
            days_until(F.max(when(is_before_cutoff, order_date)), cutoff).alias(
                "days_since_last_order"
            ),
            days_until(F.min(order_date), cutoff).alias("days_since_first_order"),
            count_if(is_before_cutoff).alias("order_count"),
            count_if(is_recent).alias("recent_order_count"),
            sum_or_zero(when(is_before_cutoff, revenue)).alias("past_revenue"),
            bool_or(~is_before_cutoff).alias("bought_again"),
            sum_or_zero(when(~is_before_cutoff, revenue)).alias("actual_revenue"),
        )
    )
    recency_days = col("days_since_last_order")
    smoothed_gap = (
        col("days_since_first_order") - recency_days + DEFAULT_ORDER_GAP_DAYS
    ) / col("order_count")
    cadence_features = {
        "usual_gap_days": smoothed_gap,
        "missed_orders": recency_days / smoothed_gap,
    }
    return features_df.filter(col("order_count") > 0).withColumns(cadence_features)


def log_scale(measure: Column | str) -> Column:
    """Return ln(1 + x), clipping negative values to 0, so that outliers do not dominate a model."""
    return log1p(greatest(as_column(measure).cast("double"), lit(0.0)))
