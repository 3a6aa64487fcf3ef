"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from lakelayers.functions.columns import classify
from lakelayers.operators.ranking import (
    add_approximate_quantile_scores,
    add_quantile_scores,
)

SCORES = ("recency_score", "frequency_score", "monetary_score")
# Segment names in rule evaluation order.
SEGMENTS = (
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "New Customers",
    "At Risk",
    "Lost",
    "Needs Attention",
)
NO_SEGMENT = "None"

_MEASURES = dict(zip(SCORES, ("days_since_last_order", "order_count", "revenue")))


def rfm_segments(metrics: DataFrame, best_is_high: bool = False) -> DataFrame:
    """Add exact RFM quintile scores, their sum and a segment to materialized ``metrics``, breaking ties by customer ID.

    By default, each measure is ranked in descending order to match existing reports. This gives 5 to the most recent
    buyers but 1 to the most frequent and highest-spending ones. ``best_is_high`` gives 5 to the best customers on all
    three measures, as the segment names imply.
    """
    measures = (
        {**_MEASURES, "recency_score": "last_order_date"} if best_is_high else _MEASURES
    )
    scores = add_quantile_scores(
        metrics, "customer_id", measures, descending=not best_is_high
    )
    recency, frequency, monetary = map(col, SCORES)
    with_total = scores.withColumn("rfm_total", recency + frequency + monetary)
    return with_total.withColumn(
        "customer_segment", assign_segment(recency, frequency, col("rfm_total"))
    )


def approximate_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Add descending quintile scores from approximate boundaries, avoiding a sort. Equal values get equal scores."""
    return add_approximate_quantile_scores(metrics, _MEASURES)


def assign_segment(recency: Column, frequency: Column, total: Column) -> Column:
    # Conditions for the first six segments; the last segment is the default.
    conditions = (
        total >= 13,
        total >= 10,
        total >= 7,
        (recency >= 4) & (frequency <= 2),
        (recency <= 2) & (frequency >= 3),
        (recency <= 2) & (frequency <= 2),
    )
    return classify(list(zip(conditions, SEGMENTS)), SEGMENTS[-1])


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count customers per segment transition. A customer missing from either table has segment ``"None"`` there."""
    old_segments = before.select(
        "customer_id", col("customer_segment").alias("segment_before")
    )
    new_segments = after.select(
        "customer_id", col("customer_segment").alias("segment_after")
    )
    transitions = old_segments.join(new_segments, "customer_id", "full").fillna(
        NO_SEGMENT
    )
    return transitions.groupBy("segment_before", "segment_after").agg(
        count("*").alias("customers")
    )
