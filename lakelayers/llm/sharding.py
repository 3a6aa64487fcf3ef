"""A reproducible shuffle into shards of equal row counts, with built-in functions only.

Rows are numbered in order of their ids. A keyed Feistel network maps each number to a position in the shuffled order,
and positions are dealt to the shards in turn. Shard and slot thus follow from the row number, the row count and the
seed alone, and a data loader can compute the way back without any table.

The network permutes a rectangle that is just large enough for the rows (Black and Rogaway, CT-RSA 2002). A number that
lands on one of the few spare cells is permuted again until it is back in range, which is called cycle walking.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lakelayers.llm.rows import null_safe_key, pack, unpack
from lakelayers.operators.joins import lookup_join
from lakelayers.operators.ranking import add_row_number_per_key, add_running_total

FEISTEL_STEPS = 8


class FeistelPermutation:
    """A bijection on the numbers from 0 to ``count - 1``, chosen by ``seed``."""

    def __init__(self, count: int, seed: int):
        self.count, self.seed = max(1, count), seed
        self._height = math.isqrt(self.count - 1) + 1
        self._width = -(-self.count // self._height)

    def position_of(self, row_number: Column) -> Column:
        def step(value: Column, number: Column) -> Column:
            left = _integer_divide(value, self._width)
            right = value % self._width
            return (
                right * self._height
                + (left + self._scramble(right, number)) % self._height
            )

        return self._walk(row_number, sequence(lit(1), lit(FEISTEL_STEPS)), step)

    def row_number_at(self, position: Column) -> Column:
        """The inverse of :meth:`position_of`."""

        def step(value: Column, number: Column) -> Column:
            right = _integer_divide(value, self._height)
            mixed = value % self._height
            return (
                pmod(mixed - self._scramble(right, number), lit(self._height))
                * self._width
                + right
            )

        return self._walk(position, sequence(lit(FEISTEL_STEPS), lit(1)), step)

    def _scramble(self, half: Column, step_number: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), step_number, half),
            lit(self._height),
        )

    def _walk(
        self,
        start: Column,
        step_numbers: Column,
        step: Callable[[Column, Column], Column],
    ) -> Column:
        """A walk meets no spare cell twice, so as many further tries as there are spare cells always suffice."""
        spare_cells = self._height * self._width - self.count

        def try_again(value: Column, _: Column) -> Column:
            return when(value < self.count, value).otherwise(
                aggregate(step_numbers, value, step)
            )

        def into_range(value: Column) -> Column:
            tries = array_repeat(value, spare_cells)
            return when(value < self.count, value).otherwise(
                aggregate(tries, value, try_again)
            )

        return aggregate(step_numbers, start.cast("bigint"), step, into_range)


def assign_shards(
    documents: DataFrame, shards: int, seed: int = 0, *, doc_id: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (from 0, in order of id), ``shard`` and ``slot``, which runs from 0 without gaps in a shard.

    The shards' row counts are at most one apart, and the outcome does not depend on how the input is partitioned. Rows
    without an id come first. Rows with one id are ordered by their other columns, which may be of any type, and
    identical rows each get a place of their own. Texts play no other part, so they may be null or of any length.

    Ids are counted and summed up on their own. The whole rows are read once and shuffled once.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    documents = documents.drop(*{"row_number", "shard", "slot"} - {doc_id})
    packed = pack(documents, key=null_safe_key(doc_id))
    summed = add_running_total(
        packed.groupBy("key").count(), [], ["key"], "count", "through", "total"
    )
    earlier = summed.select("key", (col("through") - col("count")).alias("earlier"))
    copies = add_row_number_per_key(packed, ["key"], [], "copy")
    numbered = lookup_join(
        copies, earlier, ["key"], "inner", spread_by=["copy"], census=packed
    )

    row_number = col("earlier") + col("copy") - 1
    placed = numbered.withColumn(
        "position", FeistelPermutation(documents.count(), seed).position_of(row_number)
    )
    shard = (col("position") % shards).cast("int")
    slot = _integer_divide(col("position"), shards)
    return unpack(placed, row_number=row_number, shard=shard, slot=slot)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Store the rows of :func:`assign_shards` in a new folder per shard, whose files by name are in slot order.

    A large shard is written by many tasks.
    """
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.mode("errorifexists").partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
