"""Audits that explain where landed rows go and whether amounts add up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    isnotnull,
    struct,
    when,
)

from lakelayers.functions.money import sum_or_zero
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.frames import combine_columns_by_key
from lakelayers.operators.history import VALID_TO
from lakelayers.operators.joins import lookup_join
from lakelayers.operators.quality import find_duplicate_values
from lakelayers.plans.source_tables import MODIFIED_DATE, Source
from lakelayers.scratch import materialize
from lakelayers.sources.landing import INGEST_DATE

TOLERANCE = Decimal("0.01")


def line_control_totals() -> list[Column]:
    """Aggregates over order lines that no rewrite of their files may change."""
    return [
        count("*").alias("row_count"),
        count_distinct("sales_order_detail_id").alias("distinct_lines"),
        F.sum("line_total").alias("total_amount"),
    ]


def find_duplicate_keys(landed: DataFrame, source: Source) -> DataFrame:
    """The keys that landed more than once: in how many rows and loads, and with how many different contents."""
    content = struct(*(name for name in source.columns if name not in source.keys))
    return find_duplicate_values(
        landed,
        source.keys,
        count_distinct(INGEST_DATE).alias("load_count"),
        count_distinct(content).alias("content_count"),
    )


def build_row_reconciliation(
    landed: DataFrame, source: Source, silver: DataFrame
) -> DataFrame:
    """One row that splits the landed rows into those without a key, duplicates, filtered keys and rows in silver."""
    key = source.keys[0]
    arrived = landed.agg(
        count("*").alias("landed"),
        count(key).alias("keyed"),
        count_distinct(key).alias("keys"),
    )
    both = combine_columns_by_key([], arrived, silver.agg(count("*").alias("kept")))
    rows, keyed, keys, kept = map(col, both.columns)
    return both.select(
        rows.alias("landed_rows"),
        (rows - keyed).alias("null_key_rows"),
        (keyed - keys).alias("duplicate_rows"),
        (keys - kept).alias("filtered_rows"),
        kept.alias("silver_rows"),
    )


def find_deleted_keys(
    silver: DataFrame, history: DataFrame, source: Source, sales: DataFrame
) -> DataFrame:
    """The keys of a silver table whose history is closed: since when, and their number of lines and revenue.

    Ingestion never deletes, so these rows go on counting in the gold tables while the dimensions have dropped them.
    """
    (key,) = source.keys
    closed = history.groupBy(key).agg(
        F.max(VALID_TO).alias("deleted_at"), every(isnotnull(VALID_TO)).alias("gone")
    )
    sold = sales.groupBy(key).agg(
        count("*").alias("line_count"), F.sum("line_total").alias("total_revenue")
    )
    lingering = closed.filter("gone").drop("gone").join(silver.select(key), key, "semi")
    return lingering.join(sold, key, "left").fillna(0).withColumnRenamed(key, "key_id")


def find_unbalanced_orders(
    sales: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """The orders whose header amounts or line totals are off by more than ``tolerance``, or cannot be verified."""
    # The product has eight places and the stored total six. Their difference would be cut to six unless both are
    # narrowed first; a total too large for that is far from any possible product.
    expected = col("unit_price") * col("order_qty") * (1 - col("unit_price_discount"))
    error = col("line_total").try_cast("decimal(37,8)") - expected.cast("decimal(37,8)")
    wrong = coalesce(
        F.abs(error) > tolerance, isnotnull("line_total") & expected.isNotNull()
    )

    due_gap = col("total_due") - col("sub_total") - col("tax_amt") - col("freight")
    per_order = sales.groupBy(
        "sales_order_id", "sub_total", "tax_amt", "freight", "total_due"
    ).agg(
        count("*").alias("line_count"),
        F.sum("line_total").alias("lines"),
        count_if(wrong).alias("wrong_lines"),
    )
    gaps = per_order.select(
        "sales_order_id",
        "line_count",
        (col("sub_total") - col("lines")).alias("sub_total_gap"),
        due_gap.cast("decimal(38,6)").alias("total_due_gap"),
        "wrong_lines",
    )
    adds_up = (F.abs("sub_total_gap") <= tolerance) & (
        F.abs("total_due_gap") <= tolerance
    )
    return gaps.filter(~adds_up.eqNullSafe(True) | (col("wrong_lines") > 0))


def audit_late_arrivals(landed: DataFrame, source: Source) -> DataFrame:
    """Per load, the rows that a watermark extract would miss (late) and that would overwrite newer data (stale)."""
    stamp = col(MODIFIED_DATE)
    key_and_load = [*source.keys, INGEST_DATE]
    rows = landed.select(*key_and_load, MODIFIED_DATE)
    earlier_loads = Window.orderBy(INGEST_DATE).rowsBetween(
        Window.unboundedPreceding, -1
    )

    # One row per day of loading, which bounds both the unpartitioned window and the broadcast.
    watermarks = (
        rows.groupBy(INGEST_DATE)
        .agg(F.max(stamp).alias("newest"))
        .select(
            INGEST_DATE, F.max("newest").over(earlier_loads).alias("prior_watermark")
        )
    )
    # Few keys ever go back in time. Stored, this list has a known size and can usually be broadcast.
    setbacks = materialize(
        drop_null_rows(rows, source.keys)
        .groupBy(*key_and_load)
        .agg(F.min(stamp).alias("oldest"), F.max(stamp).alias("newest"))
        .withColumn(
            "known", F.max("newest").over(earlier_loads.partitionBy(*source.keys))
        )
        .filter(col("oldest") < col("known"))
        .select(*key_and_load, "known")
    )
    # Only a late row can be stale. All others collapse into one row per load before the lookup, and so do copies.
    is_late = stamp < col("prior_watermark")
    late_only = [
        when(is_late, col(name)).alias(name) for name in [*source.keys, MODIFIED_DATE]
    ]
    counted = (
        rows.join(broadcast(watermarks), INGEST_DATE)
        .select(
            INGEST_DATE, "prior_watermark", *late_only, stamp.isNull().alias("undated")
        )
        .groupBy(INGEST_DATE, "prior_watermark", *source.keys, MODIFIED_DATE, "undated")
        .count()
    )

    def rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    return (
        lookup_join(
            counted, setbacks, key_and_load, spread_by=[MODIFIED_DATE], census=rows
        )
        .groupBy(INGEST_DATE, "prior_watermark")
        .agg(
            F.sum("count").alias("row_count"),
            rows_where(col("undated")).alias("undated_rows"),
            rows_where(stamp.isNotNull()).alias("late_rows"),
            rows_where(stamp < col("known")).alias("stale_rows"),
        )
    )
