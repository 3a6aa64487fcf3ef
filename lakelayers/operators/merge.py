"""Merge a batch into a table by key. A target of ``None`` means the table does not exist yet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, octet_length
from pyspark.sql.types import BinaryType, IntegralType, StringType

from lakelayers.functions.columns import all_not_null, quote_name
from lakelayers.operators.cleaning import latest_per_key, drop_null_rows
from lakelayers.operators.key_filter import KeyBloomFilter
from lakelayers.operators.schemas import union_with_schema_evolution
from lakelayers.operators.skew import fits_broadcast

# Limit on the number of ID ranges pushed down to a scan to locate a batch's keys.
KEY_RANGES = 64


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    action: str | None = None,
) -> DataFrame:
    """Upsert the latest batch row for each key, replacing the entire target row even if the target row is newer.

    Nothing is deleted. Rows with a null in the key never match, so all of them are inserted; they bypass the joins to
    avoid skewing a single task. New columns are added to the schema. ``action`` names an optional column that records
    whether a row was ``kept``, ``updated`` or ``inserted``.
    """
    keys, has_key = list(keys), all_not_null(keys)
    latest_df = latest_per_key(batch, keys, recency)
    null_key_df = batch.filter(~has_key)
    if target is None:
        inserted_df = null_key_df.unionByName(latest_df)
        return (
            inserted_df.withColumn(action, lit("inserted")) if action else inserted_df
        )

    unchanged_df = target.filter(~has_key).unionByName(
        target.filter(has_key).join(distinct_keys(batch, keys), keys, "anti")
    )
    if action:
        target_keys_df = distinct_keys(target, keys).withColumn(action, lit("updated"))
        latest_df = latest_df.join(target_keys_df, keys, "left").fillna(
            {action: "inserted"}
        )
        null_key_df = null_key_df.withColumn(action, lit("inserted"))
        unchanged_df = unchanged_df.withColumn(action, lit("kept"))
    return union_with_schema_evolution(unchanged_df, null_key_df.unionByName(latest_df))


def upsert_latest(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
) -> DataFrame:
    """Return the latest row for each non-null key across the target and the batch.

    The merge is idempotent. The batch takes precedence on ties; otherwise the order of batches does not matter.
    """
    if target is None:
        return latest_per_key(batch, keys, recency)
    combined_df = union_with_schema_evolution(
        target.withColumn("_in_batch", lit(False)),
        batch.withColumn("_in_batch", lit(True)),
    )
    return latest_per_key(combined_df, keys, [*recency, "_in_batch"]).drop("_in_batch")


class KeySet:
    """The distinct non-null keys of a batch, used to find matching rows in large tables.

    The size of the keys is computed once. If they can be broadcast, searching a table requires no shuffle; otherwise
    only the rows that pass a :class:`KeyBloomFilter` are shuffled. ``batch`` should be cheap to scan.
    """

    def __init__(self, batch: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._all = drop_null_rows(batch, keys).select(*keys)
        fields = self._all.schema
        lengths = [
            octet_length(key.name)
            for key in fields
            if isinstance(key.dataType, (StringType, BinaryType))
        ]
        ids = (
            col(self.keys[0])
            if isinstance(fields[0].dataType, IntegralType)
            else lit(None).cast("bigint")
        )
        size_bytes = F.sum(sum(lengths, lit(8 * len(fields))))
        size_bytes, count, self._least, self._greatest = self._all.agg(
            size_bytes, F.count("*"), F.min(ids), F.max(ids)
        ).first()
        self.rows = self._all.distinct()
        self._filter = (
            None
            if fits_broadcast(batch, size_bytes or 0)
            else KeyBloomFilter(self._all, count)
        )
        # AQE splits skewed partitions only if the other side of the join does not come directly from an aggregation.
        self._lookup = (
            self.rows.hint("rebalance") if self._filter else broadcast(self._all)
        )

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. Large tables sorted by an integer key benefit from data skipping."""
        if self._least is not None and not fits_broadcast(df):
            df = df.filter(self._in_ranges)
        return self._join(df, "semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set, including those with a null in the key."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        candidates_df, unmatched_df = (
            self._filter.split(df) if self._filter else (df, df.limit(0))
        )
        joined_df = candidates_df.join(self._lookup, self.keys, how).selectExpr(
            *map(quote_name, df.columns)
        )
        return unmatched_df.union(joined_df) if how == "anti" else joined_df

    @cached_property
    def _in_ranges(self) -> Column:
        key = quote_name(self.keys[0])
        bucket_width = (self._greatest - self._least) // KEY_RANGES + 1
        ranges = (
            self._all.groupBy(expr(f"{key} div {bucket_width}"))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        return expr(
            " OR ".join(
                f"({key} >= {low} AND {key} <= {high})" for _, low, high in ranges
            )
        )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return drop_null_rows(df, keys).select(*keys).distinct()
