"""Data quality checks that find invalid rows and count failures across rule sets."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from lakelayers.functions.columns import all_not_null, classify, names_where, unpivot
from lakelayers.functions.dates import hours_between, load_timestamp
from lakelayers.operators.cleaning import drop_null_rows
from lakelayers.operators.frames import (
    literal_frame,
    union_all,
    union_labelled,
    union_allow_missing,
)

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class QualityRules:
    """Data quality rules for one table.

    ``key`` must be unique and not null. ``unique_within`` scopes uniqueness checks to the given columns, so that a
    value may repeat in another load, for example.
    """

    key: str | None = None
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[object]] = field(default_factory=dict)
    unique_within: Sequence[str] = ()

    def listed(self) -> list[tuple[str, str]]:
        """Return a ``(column, rule type)`` pair for each rule."""
        key = [self.key] if self.key else []
        columns_by_rule = {
            UNIQUE: [*key, *self.unique],
            NOT_NULL: [*key, *self.not_null],
            ACCEPTED_VALUES: self.accepted_values,
        }
        return [
            (column, rule)
            for rule, columns in columns_by_rule.items()
            for column in dict.fromkeys(columns)
        ]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``column`` of ``table`` references the key of ``parent``."""

    table: str
    column: str
    parent: str


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicated non-null combinations of ``columns``, with ``row_count`` and any extra aggregates."""
    counts_df = (
        drop_null_rows(df, columns)
        .groupBy(*columns)
        .agg(count("*").alias("row_count"), *extra_aggs)
    )
    return counts_df.filter(col("row_count") > 1)


def find_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the rows with nulls in required columns, listing those columns in ``missing_columns``."""
    null_checks = {name: col(name).isNull() for name in required_cols}
    return df.filter(~all_not_null(required_cols)).withColumn(
        "missing_columns", names_where(null_checks)
    )


def find_unexpected_values(
    df: DataFrame, accepted: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Return ``column_name``, ``bad_value`` and ``row_count`` for each non-null value not accepted, in one scan."""
    invalid_values = {
        name: when(~col(name).isin(*allowed), col(name).cast("string"))
        for name, allowed in accepted.items()
    }
    return (
        df.select(unpivot(invalid_values, "column_name", "bad_value"))
        .filter(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def freshness_status(
    age_hours: Column,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> Column:
    """Classify an age as ``pass``, ``warn`` or ``error``. Upper bounds are inclusive; a null age is an error."""
    return classify(
        [(age_hours <= warn_after, "pass"), (age_hours <= error_after, "warn")], "error"
    )


def check_freshness(
    tables: Mapping[str, DataFrame],
    timestamp_col: str,
    as_of: datetime | None = None,
    warn_after: float = WARN_AFTER_HOURS,
    error_after: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Return each table's latest ``timestamp_col``, its age in hours at ``as_of``, and its freshness status."""
    latest_df = union_labelled(
        {
            name: df.agg(F.max(timestamp_col).alias("newest_modified"))
            for name, df in tables.items()
        }
    )
    age_df = latest_df.withColumn(
        "age_hours", hours_between("newest_modified", load_timestamp(as_of))
    )
    return age_df.withColumn(
        "check_status", freshness_status(col("age_hours"), warn_after, error_after)
    )


def row_counts(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the ``table_name`` and row count of each table, including empty tables."""
    return union_labelled(
        {table: df.agg(count("*").alias(count_col)) for table, df in tables.items()}
    )


def run_checks(
    tables: Mapping[str, DataFrame], rules: Mapping[str, QualityRules]
) -> DataFrame:
    """Return one row per rule of the given tables, with its ``failures`` count and a ``pass`` or ``fail`` status.

    ``not_null`` counts rows; ``unique`` and ``accepted_values`` count distinct invalid values. Each table is computed
    once, and all tables and rules share a single aggregation over narrow rows.
    """
    checks = list(
        enumerate((table, *rule) for table in tables for rule in rules[table].listed())
    )
    candidates_df = union_allow_missing(
        _find_candidate_violations(
            df,
            rules[name],
            {
                rule_id: (column, rule_type)
                for rule_id, (table, column, rule_type) in checks
                if table == name
            },
        )
        for name, df in tables.items()
    )

    def has_rule_type(expected_type: str) -> Column:
        return col("_rule").isin(
            [
                rule_id
                for rule_id, (_, _, rule_type) in checks
                if rule_type == expected_type
            ]
        )

    value = struct(
        *(name for name in candidates_df.columns if not name.startswith("_within_"))
    )
    failures_df = (
        candidates_df.groupBy(*candidates_df.columns)
        .count()
        .filter(~has_rule_type(UNIQUE) | (col("count") > 1))
        .groupBy("_rule")
        .agg(
            when(has_rule_type(NOT_NULL), F.sum("count"))
            .otherwise(count_distinct(value))
            .alias("failures")
        )
    )
    checks_df = literal_frame(
        candidates_df.sparkSession,
        [(rule_id, *rule) for rule_id, rule in checks],
        "_rule int, table_name string, column_name string, rule_name string",
    )
    # At most one row per rule is broadcast.
    results_df = (
        checks_df.join(broadcast(failures_df), "_rule", "left").drop("_rule").fillna(0)
    )
    return results_df.withColumn(
        "check_status", when(col("failures") == 0, "pass").otherwise("fail")
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame],
    parent_keys: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    """Count the checked rows, null rows, orphan rows and distinct orphan values for each foreign key.

    ``parent_keys`` maps each parent to a single-column DataFrame. Each table is scanned once for all its foreign keys,
    and values are aggregated before the lookup, so a frequent value contributes only one row to the join.
    """
    value_counts_df = union_all(
        _count_foreign_key_values(
            tables[table], [key for key in foreign_keys if key.table == table]
        )
        for table in dict.fromkeys(key.table for key in foreign_keys)
    )
    parent_keys_df = union_labelled(
        {name: df.toDF("value") for name, df in parent_keys.items()}, "parent"
    ).distinct()
    is_null = col("value").isNull()
    is_orphan = ~is_null & col("_known").isNull()
    counts_df = (
        value_counts_df.join(
            parent_keys_df.withColumn("_known", lit(True)), ["parent", "value"], "left"
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(when(is_null, col("count"))).alias("null_rows"),
            F.sum(when(is_orphan, col("count"))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )
    checks = [(key.table, key.column) for key in foreign_keys]
    checks_df = literal_frame(
        value_counts_df.sparkSession, checks, "table_name string, column_name string"
    )
    # At most one row per foreign key is broadcast.
    return checks_df.join(broadcast(counts_df), checks_df.columns, "left").fillna(0)


def _count_foreign_key_values(
    df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    references = [
        struct(
            lit(key.table).alias("table_name"),
            lit(key.column).alias("column_name"),
            lit(key.parent).alias("parent"),
            col(key.column).alias("value"),
        )
        for key in foreign_keys
    ]
    return (
        df.select(inline(array(*references)))
        .groupBy("table_name", "column_name", "parent", "value")
        .count()
    )


def _find_candidate_violations(
    df: DataFrame, rules: QualityRules, rules_by_id: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Return one narrow row per possible violation, with its ``_rule`` ID and its value in a column per data type."""
    conditions, exprs_by_col = [], defaultdict(list)
    for rule_id, (name, rule_type) in rules_by_id.items():
        value = col(name)
        is_current_rule = col("_rule") == rule_id
        if rule_type == NOT_NULL:
            conditions.append(when(value.isNull(), rule_id))
            continue
        is_candidate = (
            value.isNotNull()
            if rule_type == UNIQUE
            else ~value.isin(*rules.accepted_values[name])
        )
        conditions.append(when(is_candidate, rule_id))
        exprs_by_col[f"_value_{_type_label(df, name)}"].append(
            when(is_current_rule, value)
        )
        for scope in rules.unique_within if rule_type == UNIQUE else ():
            exprs_by_col[f"_within_{scope}_{_type_label(df, scope)}"].append(
                when(is_current_rule, col(scope))
            )

    candidates_df = df.withColumn("_rule", explode(array(*conditions))).filter(
        isnotnull("_rule")
    )
    return candidates_df.select(
        "_rule",
        *(coalesce(*exprs).alias(column) for column, exprs in exprs_by_col.items()),
    )


def _type_label(df: DataFrame, column: str) -> str:
    return re.sub(r"\W", "_", df.select(column).dtypes[0][1])
