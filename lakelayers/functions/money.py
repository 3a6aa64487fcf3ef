"""Exact decimal arithmetic. Results are rounded once from the exact value, using HALF_UP (ties away from zero)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif

from lakelayers.functions.columns import as_column


def round_decimal(amount: Column | str, scale: int = 2) -> Column:
    return F.round(amount, scale).cast(f"decimal(38,{scale})")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Return the rounded quotient of integers or decimals with up to six places; null if the denominator is zero.

    Spark rounds the quotient of high-precision decimals to six places, so double rounding would turn 0.0049996 into
    0.01. Subtracting the remainder first makes the division exact and truncates it after one extra digit.
    """
    divisor = nullif(as_column(denominator), lit(0))
    scaled_numerator = as_column(numerator).cast("decimal(38,6)") * 10 ** (scale + 1)
    scaled_quotient = ((scaled_numerator - scaled_numerator % divisor) / divisor).cast(
        "decimal(32,0)"
    )
    return round_decimal(scaled_quotient * lit(Decimal(1).scaleb(-scale - 1)), scale)


def safe_percent(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``; null if ``total`` is zero."""
    return rounded_ratio(as_column(part) * 100, total, scale)


def cents_to_dollars(cents: Column | str, scale: int = 2) -> Column:
    """Convert integer cents to dollars with ``scale`` decimal places and enough precision for any 64-bit value."""
    dollars = as_column(cents).cast("decimal(20,0)") * lit(Decimal("0.01"))
    return F.round(dollars, scale).cast(
        f"decimal({max(20, 18 + scale)},{max(0, scale)})"
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Return a sum aggregate that yields 0 when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def gross_profit(
    revenue: Column | str, unit_cost: Column | str, units: Column | str
) -> Column:
    """Return revenue minus the cost of goods sold, unrounded."""
    return as_column(revenue) - as_column(unit_cost) * as_column(units)


def gross_margin_pct(
    price_sum: Column | str, price_count: Column | str, unit_cost: Column | str
) -> Column:
    """Return gross margin as a percentage of the mean price. Taking the sum and count avoids rounding the mean."""
    return safe_percent(gross_profit(price_sum, unit_cost, price_count), price_sum)
