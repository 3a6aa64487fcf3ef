"""Bloom filters that let rows unaffected by a join or deduplication be identified at scan time and skip the shuffle."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from lakelayers.functions.columns import quote_name
from lakelayers.operators.skew import fits_broadcast

# Only non-zero words are broadcast, so the minimum size adds no overhead for small key sets.
MIN_WORDS = 2**17
MAX_WORDS = 2**20

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_PASSES = "_passes_filter"


class KeyBloomFilter:
    """A Bloom filter over the keys in ``keys_df``; ``size`` is the approximate key count, if known.

    The filter is a broadcast table of at most ``MAX_WORDS`` 64-bit words. It has no false negatives. The false positive
    rate is a few percent and rises beyond six million keys, so an exact check must follow.
    """

    def __init__(self, keys_df: DataFrame, size: int | None = None):
        self._members, self._size = keys_df, size

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches. Each output scans ``rows``.

        All rows are returned as possible matches if the table is small or broadcast joins are disabled.
        """
        if fits_broadcast(rows) or not fits_broadcast(rows, measured_bytes=0):
            return rows, rows.limit(0)
        flagged_df = self.flag(rows, _PASSES)
        return flagged_df.filter(col(_PASSES)).drop(_PASSES), flagged_df.filter(
            ~col(_PASSES)
        ).drop(_PASSES)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row passes the filter.

        All rows pass unless each key is an integer or a plain string on both sides, so that equal values hash equally.
        """
        types = _hashed_types(self._members, self._members.columns)
        if None in types or types != _hashed_types(rows, self._members.columns):
            return rows.withColumn(name, lit(True))
        digest = xxhash64(
            *(
                col(quote_name(key)).cast(dtype)
                for key, dtype in zip(self._members.columns, types)
            )
        )
        word_index = pmod(shiftright(digest, 6 * _BITS_PER_KEY), lit(self._words))
        mask = _bit_mask(digest)
        words_df = self._members.groupBy(word_index.alias("_filter_word")).agg(
            bit_or(mask).alias("_filter_bits")
        )
        joined_df = rows.join(
            broadcast(words_df), word_index == col("_filter_word"), "left"
        )
        # Without the coalesce, Spark rewrites this as an inner join and pushes a subsequent semi or anti join below it.
        might_contain = coalesce("_filter_bits", lit(0)).bitwiseAND(mask) == mask
        return joined_df.select(
            *map(quote_name, rows.columns), might_contain.alias(name)
        )

    @cached_property
    def _words(self) -> int:
        key_count = self._members.count() if self._size is None else self._size
        return min(max(key_count // _KEYS_PER_WORD, MIN_WORDS), MAX_WORDS)


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows whose key is definitely unique, shuffling only the keys.

    This pays off when most keys are unique. ``rows`` is scanned several times, so it should come directly from files.
    """
    if fits_broadcast(rows):
        return rows, rows.limit(0)
    duplicate_keys_df = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .drop("_rows")
    )
    # With more duplicate keys than this, over half of the rows are shuffled regardless of the filter's accuracy.
    return KeyBloomFilter(duplicate_keys_df, size=rows.count() // 4).split(rows)


def filter_matching_any(
    rows: DataFrame, filters: Sequence[KeyBloomFilter]
) -> DataFrame:
    """Return the rows that pass at least one of the filters, using a single scan."""
    flag_cols = [f"{_PASSES}_{i}" for i in range(len(filters))]
    for key_filter, flag_col in zip(filters, flag_cols):
        rows = key_filter.flag(rows, flag_col)
    return rows.filter(reduce(operator.or_, map(col, flag_cols))).drop(*flag_cols)


def _hashed_types(rows: DataFrame, keys: Sequence[str]) -> list[str | None]:
    key_types = [field.dataType for field in rows.select(*map(quote_name, keys)).schema]
    return [
        (
            "bigint"
            if isinstance(t, IntegralType)
            else "string" if t == StringType() else None
        )
        for t in key_types
    ]


def _bit_mask(digest: Column) -> Column:
    positions = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
