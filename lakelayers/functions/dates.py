"""Date and time helpers. Timestamps are timezone-naive UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, expr, lit, month, trunc, year

from lakelayers.functions.columns import as_column


def resolve_run_time(at: datetime | None = None) -> datetime:
    """Return ``at`` as a naive UTC datetime, defaulting to the current time."""
    at = at or datetime.now(timezone.utc)
    return at.astimezone(timezone.utc).replace(tzinfo=None) if at.tzinfo else at


def load_timestamp(at: datetime | None = None) -> Column:
    """Return the result of :func:`resolve_run_time` as a literal column."""
    return lit(resolve_run_time(at).isoformat()).cast("timestamp_ntz")


def at_time_of_day(date_col: Column | str, time_of_day: time) -> Column:
    return as_column(date_col).cast("timestamp_ntz") + expr(
        f"INTERVAL '{time_of_day.isoformat()}' HOUR TO SECOND"
    )


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month. This is a cheaper grouping key than :func:`month_label`."""
    return trunc(as_column(date_col).cast("date"), "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(as_column(date_col).cast("date"), "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def days_until(date_col: Column | str, as_of: date) -> Column:
    return datediff(lit(as_of), date_col)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours; negative if ``start`` is after ``end``."""
    elapsed = as_column(end).cast("timestamp_ntz") - as_column(start).cast(
        "timestamp_ntz"
    )
    return elapsed.cast("decimal(24,6)").cast("double") / 3600
