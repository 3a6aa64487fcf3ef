"""Helpers for multi-column conditions, labels and SQL quoting."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_json,
    lit,
    map_entries,
    schema_of_variant,
    stack,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort and group by the type, i.e. it contains no map or variant at any nesting level."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def to_orderable(column: Column, data_type: DataType) -> Column:
    """Convert ``column`` to a sort and grouping key: maps become entry arrays, and variants their JSON and schema."""
    if is_orderable(data_type):
        return column
    if isinstance(data_type, VariantType):
        return array(to_json(column), schema_of_variant(column))
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return to_orderable(map_entries(column), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        return transform(
            column, lambda element: to_orderable(element, data_type.elementType)
        )
    return when(
        column.isNotNull(),
        struct(
            *(to_orderable(column[field.name], field.dataType) for field in data_type)
        ),
    )


def classify(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """Return the label of the first matching ``(condition, label)`` rule, or ``default`` if none matches."""
    (condition, label), *remaining_rules = rules
    return reduce(
        lambda acc, rule: acc.when(*rule), remaining_rules, when(condition, label)
    ).otherwise(default)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, lit(name)) for name, condition in conditions.items())
    )


def unpivot(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Build a ``select`` expression that produces one row per named value."""
    stack_args = [arg for name, value in values.items() for arg in (lit(name), value)]
    return stack(lit(len(values)), *stack_args).alias(name_column, value_column)


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal from one JSON string; ``lit`` would need a JVM call and a plan node per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
