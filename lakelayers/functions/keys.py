"""Composite and surrogate keys derived from multiple columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, concat_ws, md5, when

from lakelayers.functions.columns import all_of, as_column

# String format of derived keys. Persisted keys depend on these values, so they must not change.
COMPOSITE_SEPARATOR = "-"
SURROGATE_SEPARATOR = "|"
SURROGATE_NULL = "NULL"


def composite_key(*columns: Column | str) -> Column:
    """Build a human-readable key such as ``17-204``; null if any column is null."""
    string_cols = _cast_to_strings(columns)
    return when(
        all_of(col.isNotNull() for col in string_cols),
        concat_ws(COMPOSITE_SEPARATOR, *string_cols),
    )


def surrogate_key(*columns: Column | str) -> Column:
    """Build a deterministic, non-null key as an MD5 hex digest.

    Null hashes the same as the string ``NULL`` and separators within values are not escaped, so use this as a row
    identifier, not for change detection.
    """
    return md5(
        array_join(
            array(*_cast_to_strings(columns)), SURROGATE_SEPARATOR, SURROGATE_NULL
        )
    )


def _cast_to_strings(columns: tuple[Column | str, ...]) -> list[Column]:
    return [as_column(col).cast("string") for col in columns]
