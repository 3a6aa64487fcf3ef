"""Strict casting of strings to typed values.

Spark's casts are lenient: they accept ``2024`` as a date, ``yes`` as a boolean and ``1e3`` as a decimal. Here a
value must first match the format for its type, and ``try_cast`` then checks numeric ranges and date validity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_BOOLEAN_PATTERN = r"(?i:true|false|1|0)"


def strict_cast(
    text: Column, data_type: DataType, round_decimals: bool = True
) -> Column:
    """Cast ``text`` to ``data_type``, returning null for invalid values.

    Decimals that exceed the type's scale are rounded, or become null if ``round_decimals`` is false.
    """
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_get_type_pattern(data_type, round_decimals)}\z"),
        text.try_cast(data_type),
    )


def _get_type_pattern(data_type: DataType, round_decimals: bool) -> str:
    match data_type:
        case IntegralType():
            return _INTEGER_PATTERN
        case DecimalType(scale=scale) if not round_decimals:
            return (
                rf"{_INTEGER_PATTERN}(\.[0-9]{{1,{scale}}})?"
                if scale
                else _INTEGER_PATTERN
            )
        case FractionalType():
            return rf"{_INTEGER_PATTERN}(\.[0-9]+)?"
        case BooleanType():
            return _BOOLEAN_PATTERN
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType() | TimestampType():
            return f"{_DATE_PATTERN} {_TIME_PATTERN}"
    raise TypeError(f"Text cannot be converted to {data_type.simpleString()}.")
