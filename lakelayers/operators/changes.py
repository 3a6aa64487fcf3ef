"""Change data capture (CDC) feeds: inserts, deletes, and update preimages and postimages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lead,
    lit,
    stack,
    struct,
    when,
)

from lakelayers.operators.cleaning import (
    latest_per_key,
    latest_per_period,
    newest_first,
)
from lakelayers.operators.history import VALID_FROM, VALID_TO, value_columns
from lakelayers.operators.merge import distinct_keys
from lakelayers.scratch import materialize

CHANGE_TYPE = "change_type"
CHANGED_AT = "changed_at"
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"

# Membership flags for a DataFrame that combines two snapshots of a table. A row present in both appears only once.
IN_BEFORE = "_then"
IN_AFTER = "_now"


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows, with ``change_type``, that turn ``before`` into ``after``. Keys must be unique and not null."""
    values = struct(*(name for name in after.columns if name not in keys))
    old_df = before.select(*keys, values.alias("_old"))
    new_df = after.select(*keys, values.alias("_new"))
    joined = old_df.join(new_df, list(keys), "full")
    old, new = col("_old"), col("_new")
    images = array(
        struct(
            old.alias("_values"),
            when(new.isNull(), DELETE).otherwise(PREIMAGE).alias(CHANGE_TYPE),
        ),
        struct(
            new.alias("_values"),
            when(old.isNull(), INSERT).otherwise(POSTIMAGE).alias(CHANGE_TYPE),
        ),
    )
    changes = (
        joined.filter(~old.eqNullSafe(new))
        .select(*keys, inline(images))
        .filter(col("_values").isNotNull())
    )
    return changes.select(*keys, "_values.*", CHANGE_TYPE).select(
        *after.columns, CHANGE_TYPE
    )


def flag_latest_before_and_after(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str], is_before: Column
) -> DataFrame:
    """Return each key's latest row matching ``is_before`` and latest overall, flagged ``IN_BEFORE`` and ``IN_AFTER``."""
    candidates = latest_per_period(
        df.withColumn(IN_BEFORE, is_before), keys, IN_BEFORE, recency
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*newest_first([*recency, IN_BEFORE]))
    )
    return candidates.withColumn(IN_AFTER, row_number == 1).filter(
        col(IN_BEFORE) | col(IN_AFTER)
    )


def diff_flagged_snapshots(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply :func:`diff_snapshots` to the two snapshots in a flagged DataFrame, skipping rows present in both."""
    candidates = materialize(snapshots.filter(col(IN_BEFORE) != col(IN_AFTER)))
    before, after = (
        candidates.filter(flag).drop(IN_BEFORE, IN_AFTER)
        for flag in (IN_BEFORE, IN_AFTER)
    )
    return diff_snapshots(before, after, keys)


def history_to_change_feed(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert an SCD Type 2 history to a change feed with ``changed_at`` and ``change_type``.

    Each version emits one change when it opens and another when it closes. Contiguous versions produce an update.
    """
    window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    classified = history.withColumns(
        {
            "_opened_by": when(
                lag(VALID_TO).over(window) == col(VALID_FROM), POSTIMAGE
            ).otherwise(INSERT),
            "_closed_by": when(
                lead(VALID_FROM).over(window) == col(VALID_TO), PREIMAGE
            ).otherwise(DELETE),
        }
    )
    events = stack(lit(2), VALID_FROM, "_opened_by", VALID_TO, "_closed_by").alias(
        CHANGED_AT, CHANGE_TYPE
    )
    return classified.select(*value_columns(history), events).filter(
        col(CHANGED_AT).isNotNull()
    )


def apply_changes(
    target: DataFrame | None, changes: DataFrame, keys: Sequence[str], sequence: str
) -> DataFrame:
    """Apply a feed's upserts and deletes to ``target``, ordered by the ``sequence`` column, which is retained.

    Each change contains the full row, so only the latest change per key is needed.
    """
    effective = changes.filter(col(CHANGE_TYPE) != PREIMAGE)
    upserts = (
        latest_per_key(effective, keys, [sequence])
        .filter(col(CHANGE_TYPE) != DELETE)
        .drop(CHANGE_TYPE)
    )
    if target is None:
        return upserts
    return upserts.unionByName(
        target.join(distinct_keys(effective, keys), list(keys), "anti")
    )


def change_sign() -> Column:
    """Return 1 for a row added to an aggregate and -1 for a row retracted from it."""
    return when(col(CHANGE_TYPE).isin(INSERT, POSTIMAGE), 1).otherwise(-1)
