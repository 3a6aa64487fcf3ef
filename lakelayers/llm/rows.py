"""Helpers for passing input columns through joins and windows without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct

ROW_COLUMN = "row"


def pack(df: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in the ``row`` struct and append the named temporary columns."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(expr.alias(name) for name, expr in temp_cols.items()),
    )


def unpack(packed: DataFrame, /, **new_cols: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack` and append ``new_cols``, replacing columns of the same name."""
    retained = [
        name
        for name in packed.schema[ROW_COLUMN].dataType.names
        if name.lower() not in new_cols
    ]
    return packed.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in retained),
        *(expr.alias(name) for name, expr in new_cols.items()),
    )


def null_safe_key(column: str) -> Column:
    """Wrap the column in a struct so that nulls compare equal and sort first."""
    return struct(col(column).alias("value"))


def nulls_last_key(column: str) -> Column:
    """Wrap the column in a struct, as field ``value``, so that nulls compare equal and sort last."""
    return struct(isnull(column).alias("missing"), col(column).alias("value"))
