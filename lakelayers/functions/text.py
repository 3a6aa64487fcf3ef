"""Text cleaning. Trimming removes only leading and trailing spaces (U+0020), not tabs or non-breaking spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, lower, nullif, trim


def blank_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def normalize_email(email: Column | str) -> Column:
    return lower(trim(email))


def full_name(*parts: Column | str) -> Column:
    """Join the trimmed, non-blank name parts with single spaces; return an empty string if there are none."""
    return concat_ws(" ", *map(blank_to_null, parts))


def padded_name(*parts: Column | str) -> Column:
    """Join the untrimmed name parts with spaces, replacing each null part with a space."""
    return concat_ws(" ", *(coalesce(part, lit(" ")) for part in parts))
