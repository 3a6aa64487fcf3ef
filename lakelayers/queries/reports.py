"""Reports on sales, customers and products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakelayers.concurrency import parallel_map
from lakelayers.learning.features import compute_rfm_metrics
from lakelayers.plans import (
    customer_reports,
    gold,
    product_reports,
    sales_reports,
    segments,
)
from lakelayers.plans.histories import build_history
from lakelayers.plans.source_tables import (
    ADDRESS,
    CUSTOMER_ADDRESS,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT,
    PRODUCT_CATEGORY,
)
from lakelayers.queries import inputs
from lakelayers.queries.timeline import FIRST_SCORING_DAY, REPORTING_DAY, TODAY
from lakelayers.scratch import materialize
from lakelayers.sources.landing import Landing
from lakelayers.sources.warehouse import GOLD, Warehouse


def sales_summary_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, counting each order's tax, freight and total once."""
    summary = gold.sales_summary(
        inputs.sales(Landing(spark, data_dir)), header_grain="order"
    )
    return summary.select(
        "order_month",
        "total_orders",
        "total_revenue",
        "total_tax",
        "total_freight",
        "total_due",
        "avg_order_value",
    )


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-over-month growth, year-over-year growth and the year-to-date total."""
    return sales_reports.sales_trend(
        gold.sales_summary(inputs.sales(Landing(spark, data_dir)))
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by ship-to country and province."""
    landing = Landing(spark, data_dir)
    addresses = inputs.current(landing, ADDRESS)
    return sales_reports.revenue_by_region(
        inputs.sales(landing), addresses, census=ORDER_HEADER.landed(landing)
    )


def restated_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving and corrected rows changed the monthly figures reported on November 1."""
    landing = Landing(spark, data_dir)
    return sales_reports.restated_revenue(
        inputs.sales(landing.through(REPORTING_DAY)), inputs.sales(landing)
    )


def approx_sales_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and products by month, by year and overall from stored monthly sketches."""
    sketches = sales_reports.monthly_reach_sketches(
        inputs.sales(Landing(spark, data_dir))
    )
    return sales_reports.reach_by_period(
        Warehouse.scratch(spark).store(GOLD, "monthly_reach_sketches", sketches)
    )


def rfm_best_is_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments, where the most recent, most frequent and highest-spending customers score 5."""
    landing = Landing(spark, data_dir)
    clv = gold.customer_lifetime_value(
        inputs.sales(landing), inputs.customers(landing), TODAY, best_is_high=True
    )
    return clv.select("customer_id", *segments.SCORES, "rfm_total", "customer_segment")


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, so tied values get the same score."""
    return segments.approximate_rfm_scores(
        materialize(compute_rfm_metrics(inputs.sales(Landing(spark, data_dir)), TODAY))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer segment transitions between the first scoring date and today."""
    landing = Landing(spark, data_dir)
    landing_as_of = {
        FIRST_SCORING_DAY: landing.through(FIRST_SCORING_DAY),
        TODAY: landing,
    }

    def score_customers(day: date) -> DataFrame:
        return gold.customer_lifetime_value(
            inputs.sales(landing_as_of[day]), inputs.customers(landing_as_of[day]), day
        )

    return segments.segment_migration(
        *parallel_map(spark, score_customers, landing_as_of)
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend for each monthly acquisition cohort."""
    return customer_reports.cohort_lifetime_value(
        inputs.sales(Landing(spark, data_dir))
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records into accounts linked by shared postal and email addresses."""
    landing = Landing(spark, data_dir)
    return customer_reports.linked_customer_groups(
        inputs.customers(landing), inputs.current(landing, CUSTOMER_ADDRESS)
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products in each category."""
    landing = Landing(spark, data_dir)
    return product_reports.top_products_by_category(
        inputs.sales(landing), inputs.products(landing)
    )


def margin_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's profit using the product cost at order time rather than the current cost."""
    landing = Landing(spark, data_dir)
    return product_reports.margin_at_order_time(
        inputs.sales(landing), build_history(PRODUCT.landed(landing), PRODUCT)
    )


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a category hierarchy of any depth, flagging missing parents and cycles."""
    return product_reports.category_paths(
        inputs.newest(Landing(spark, data_dir), PRODUCT_CATEGORY)
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales for each category, including all of its descendants."""
    landing = Landing(spark, data_dir)
    categories = inputs.newest(landing, PRODUCT_CATEGORY)
    return product_reports.category_revenue_rollup(
        inputs.sales(landing),
        inputs.products(landing),
        categories,
        census=ORDER_LINE.landed(landing),
    )
