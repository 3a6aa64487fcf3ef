"""Customer reports. ``sales`` always refers to line-level silver sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, lit, nullif

from lakelayers.functions.dates import month_index, month_label, month_start
from lakelayers.functions.money import sum_or_zero
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from lakelayers.operators.history import current_versions
from lakelayers.operators.joins import lookup_join
from lakelayers.scratch import materialize


def cohort_lifetime_value(sales: DataFrame) -> DataFrame:
    """Return active customers, revenue and cumulative revenue by first-purchase month and months elapsed.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months despite skew.
    """
    customer_months = (
        drop_null_rows(sales, ["order_date"])
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    totals = customer_months.groupBy(
        "cohort", (month_index("month") - month_index("cohort")).alias("months_since")
    ).agg(count("*").alias("active_customers"), sum_or_zero("revenue").alias("revenue"))
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return totals.select(
        month_label("cohort").alias("cohort_month"),
        "months_since",
        first("active_customers").over(cohort_window).alias("cohort_size"),
        "active_customers",
        "revenue",
        F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def linked_customer_groups(
    customers: DataFrame, bridge_history: DataFrame
) -> DataFrame:
    """Group silver customers linked directly or transitively by a shared email or current postal address."""
    emails = materialize(
        customers.select(
            "customer_id", nullif("email_address", lit("")).alias("email_address")
        )
    )
    ids = emails.select("customer_id")
    bridge = current_versions(bridge_history).select("customer_id", "address_id")
    addresses = materialize(
        lookup_join(
            bridge,
            ids,
            ["customer_id"],
            "semi",
            spread_by=["address_id"],
            census=bridge,
        )
    )
    email_edges = build_edges_by_shared_value(emails, "customer_id", "email_address")
    address_edges = build_edges_by_shared_value(addresses, "customer_id", "address_id")
    return connected_components(ids, "customer_id", email_edges.union(address_edges))
