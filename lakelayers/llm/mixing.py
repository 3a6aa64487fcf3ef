"""Mix sources to target weights by upsampling and downsampling their documents, using only built-in functions.

Sizes are summed per source, and a source's sampling rate is its target divided by its size. Each document is emitted
``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate. Documents are not
shuffled as long as the rates can be broadcast; otherwise, skewed sources are salted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from lakelayers.functions.columns import as_column, constant_array
from lakelayers.llm.rows import nulls_last_key, pack, unpack
from lakelayers.operators.joins import lookup_join
from lakelayers.operators.ranking import add_surrogate_key
from lakelayers.scratch import materialize

_RANDOM_BITS = 53


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture.

    A budget of ``scale`` times the corpus size is allocated by weight, with each source capped at ``max_rate`` times
    its own size. Any excess is redistributed by weight among the other sources; if none has capacity, the mixture
    stays under budget.

    ``weights`` maps source names to weights, with 0 for unlisted sources. It may instead be a list, which is assigned
    round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_rate) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative."
            )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def compute_sampling_rates(
    documents: DataFrame,
    mixture: MixtureConfig,
    size: Column | str,
    *,
    source: str = "source",
) -> DataFrame:
    """Return ``source_size``, ``weight``, ``target`` and ``rate`` (0 for size 0) per ``source``, including null."""
    sizes_df = documents.groupBy(col(source).alias("source")).agg(
        F.sum(_size(size)).alias("source_size")
    )
    weighted_df = _assign_weights(materialize(sizes_df), mixture.weights)
    max_size = col("source_size") * float(mixture.max_rate)
    target = least(
        max_size,
        col("weight") * _solve_size_per_weight(weighted_df, max_size, mixture.scale),
    )
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)),
        lit(float(mixture.max_rate)),
    )
    return weighted_df.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def assign_copy_counts(
    documents: DataFrame,
    mixture: MixtureConfig,
    size: Column | str,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    content: Column | str | None = None,
) -> DataFrame:
    """Add ``copies``, the number of times to emit the row, and its source's ``source_size``, ``target`` and ``rate``.

    ``size`` is a document's token count, such as :func:`word_count`; null counts as 0. Null is a separate source.

    Sampling depends only on the seed, source, id and ``content``, so it is deterministic regardless of partitioning.
    ``content`` lets documents with null or duplicate ids be sampled independently: pass the text or a hash of it. It
    defaults to the size. Rows that match on all of these are each counted and get the same number of copies.
    """
    rates_df = compute_sampling_rates(
        documents, mixture, size, source=source
    ).withColumn("key", nulls_last_key("source"))
    row_hash = xxhash64(
        lit(mixture.seed), source, doc_id, _size(size) if content is None else content
    )
    uniform_hash = shiftrightunsigned(row_hash, 64 - _RANDOM_BITS) / float(
        2**_RANDOM_BITS
    )
    packed_df = pack(documents, key=nulls_last_key(source), draw=uniform_hash)
    joined_df = lookup_join(
        packed_df, rates_df, ["key"], "inner", spread_by=["draw"], census=packed_df
    )
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("bigint")
    return unpack(
        joined_df,
        **{name: col(name) for name in ("source_size", "target", "rate")},
        copies=copies,
    )


def mix_sources(
    documents: DataFrame,
    mixture: MixtureConfig,
    size: Column | str,
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    content: Column | str | None = None,
) -> DataFrame:
    """Emit each row zero or more times, as determined by :func:`assign_copy_counts`, with only the input columns."""
    content = _size(size) if content is None else as_column(content)
    packed_df = pack(
        documents,
        doc_id=col(doc_id),
        source=col(source),
        size=_size(size),
        content=content,
    )
    copy_counts_df = assign_copy_counts(packed_df, mixture, "size", content="content")
    return unpack(
        copy_counts_df.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )


def _size(size: Column | str) -> Column:
    return coalesce(as_column(size).cast("bigint"), lit(0))


def _assign_weights(
    sizes_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: weight for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            constant_array(named_weights, "string"),
            constant_array(named_weights.values(), "double"),
        )
        default_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            0.0
        )
        return sizes_df.withColumn(
            "weight", coalesce(weight_map[col("source").cast("string")], default_weight)
        )
    ranked_df = add_surrogate_key(sizes_df, [asc_nulls_last("source")], "rank")
    return ranked_df.withColumn(
        "weight", constant_array(weights, "double")[(col("rank") - 1) % len(weights)]
    )


def _solve_size_per_weight(
    sources_df: DataFrame, max_size: Column, scale: float
) -> float:
    """Find the target size per unit of weight by water-filling. Each pass redistributes capped sources' excess."""
    size_per_weight = 0.0
    while True:
        is_uncapped = col("weight") * size_per_weight < max_size
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_uncapped, 0.0).otherwise(max_size)),
            F.sum(when(is_uncapped, col("weight"))),
        ).first()
        next_estimate = (
            (scale * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
