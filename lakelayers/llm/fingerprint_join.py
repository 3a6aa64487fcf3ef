"""Shuffle join on winnowing fingerprints, for benchmarks that are too large to broadcast.

The corpus is winnowed in one scan, during which a Bloom filter of the benchmark discards most non-matching windows.
Both sides expand each fingerprint to the windows in which it is the minimum hash. The join key is the fingerprint plus
the window's words, so a common n-gram in different contexts causes no join fan-out: every joined row is a true match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
)
from xxhash import xxh64_intdigest

from lakelayers.llm.tasks import (
    SLICE_BYTES,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
    text_or_empty,
)
from lakelayers.llm.winnowing import (
    WinnowingConfig,
    hash_ngrams,
    split_words,
    sliding_window_min,
)
from lakelayers.operators.joins import lookup_join
from lakelayers.scratch import materialize, materialize_with_metrics

_WINDOW_SCHEMA = (
    "start bigint, width int, fingerprint bigint, whole_hash bigint, words binary"
)
# This size gives the Bloom filter a false positive rate of about 1 in 700.
_FILTER_BYTES_PER_WINDOW = 4
_SPACE = pa.scalar(b" ", pa.large_binary())


class _Windows(NamedTuple):
    """Windows of ``width`` words, each with its text's word count, minimum n-gram hash and full-window hash."""

    width: int
    text_words: np.ndarray
    fingerprints: np.ndarray
    whole_hashes: np.ndarray


class _BloomFilter:
    """Bloom filter with one bit per fingerprint and one per full-window hash. Only bitmap cells reach the driver."""

    def __init__(self, windows: DataFrame, size_bytes: int):
        self.cells = np.zeros(max(1, size_bytes // 8), np.int64)
        hashes = windows.select(
            explode(array("fingerprint", "whole_hash")).alias("hash")
        )
        bits = hashes.select(pmod("hash", lit(64 * len(self.cells))).alias("bit"))
        bitmask = expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("ones")
        nonzero_cells = (
            bits.groupBy(shiftright("bit", 6).alias("cell")).agg(bitmask).toArrow()
        )
        self.cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["ones"].to_numpy()

    def may_have(self, windows: _Windows) -> np.ndarray:
        return self._is_set(windows.fingerprints) & self._is_set(windows.whole_hashes)

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes % (64 * len(self.cells))
        return (self.cells[bits >> 6] >> (bits & 63)) & 1 == 1


def text_digest(text: Column | str) -> Column:
    return unhex(sha2(text_or_empty(text), 256))


def find_spans_by_digest(
    documents: DataFrame, text: str, items: DataFrame, settings: WinnowingConfig
) -> DataFrame:
    """Return ``digest`` and ``spans`` for each distinct text that shares a window with an ``(item_id, text)`` item."""
    spark = documents.sparkSession
    prepare_workers(spark)

    def matches_item_width(windows: _Windows) -> np.ndarray:
        return np.minimum(windows.text_words, settings.window_words) == windows.width

    item_key = struct("item_id", text_digest("text").alias("digest"))
    keyed_items = items.select(item_key.alias("item"), "text")
    item_windows = _extract_windows(
        keyed_items,
        "item",
        range(1, settings.window_words + 1),
        settings.gram_words,
        matches_item_width,
    )
    benchmark_windows, metrics = materialize_with_metrics(
        item_windows.drop("start").distinct(),
        windows=count("*"),
        widths=collect_set("width"),
    )
    size_bytes = min(
        settings.filter_bytes, _FILTER_BYTES_PER_WINDOW * metrics["windows"]
    )
    bloom = spark.sparkContext.broadcast(_BloomFilter(benchmark_windows, size_bytes))

    texts = documents.select(
        text_digest(text).alias("digest"), text_or_empty(text).alias("text")
    )
    prefiltered = _extract_windows(
        texts,
        "digest",
        metrics["widths"],
        settings.gram_words,
        lambda windows: bloom.value.may_have(windows),
    )
    candidates = materialize(prefiltered.drop("whole_hash").distinct())
    join_keys = ["fingerprint", "words"]
    hits = lookup_join(
        candidates,
        benchmark_windows.select(*join_keys, "item"),
        join_keys,
        "inner",
        spread_by=["digest", "start"],
        census=candidates,
    )
    return _merge_overlapping_windows(hits)


def _extract_windows(
    texts: DataFrame,
    key_col: str,
    widths: Sequence[int],
    gram_words: int,
    predicate: Callable[[_Windows], np.ndarray],
) -> DataFrame:
    """Extract the windows of each ``text`` that satisfy ``predicate``, along with the text's ``key_col`` value."""

    def process_slice(keys: pa.Array, text_slice: pa.Array) -> Iterator[pa.RecordBatch]:
        words, counts = split_words(text_slice)
        encoded = words.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxh64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )[encoded.indices.to_numpy()]
        word_to_text = np.arange(len(counts)).repeat(counts)
        text_offsets = lengths_to_offsets(counts)
        for width in (width for width in widths if width <= len(words)):
            ngram_size = min(gram_words, width)
            window_to_text = word_to_text[: len(words) - width + 1]
            fingerprints = sliding_window_min(
                hash_ngrams(word_hashes, ngram_size), width - ngram_size + 1
            ).view(np.int64)
            window_hashes = hash_ngrams(word_hashes, width).view(np.int64)
            in_one_text = window_to_text == word_to_text[width - 1 :]
            positions = np.flatnonzero(
                in_one_text
                & predicate(
                    _Windows(width, counts[window_to_text], fingerprints, window_hashes)
                )
            )
            window_words = pc.binary_join_element_wise(
                *(words.take(positions + shift) for shift in range(width)), _SPACE
            )
            yield pa.record_batch(
                {
                    key_col: keys.take(window_to_text[positions]),
                    "start": positions - text_offsets[window_to_text[positions]],
                    "width": np.full(len(positions), width, np.int32),
                    "fingerprint": fingerprints[positions],
                    "whole_hash": window_hashes[positions],
                    "words": window_words.cast(pa.binary()),
                }
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_slice in iter_slices(batch["text"], SLICE_BYTES):
                yield from process_slice(
                    batch[key_col][row_offset : row_offset + len(text_slice)],
                    text_slice,
                )
                row_offset += len(text_slice)

    return texts.mapInArrow(
        process_batches, f"{key_col} {dict(texts.dtypes)[key_col]}, {_WINDOW_SCHEMA}"
    )


def _merge_overlapping_windows(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into spans per text and item. An item's windows all have the same width."""
    window_spec = Window.partitionBy("digest", "item").orderBy("start")
    starts_new_span = col("start") > lag("start").over(window_spec) + col("width")
    with_span_ids = hits.withColumn("after_gap", starts_new_span).withColumn(
        "span", count_if("after_gap").over(window_spec)
    )
    spans = with_span_ids.groupBy("digest", "item", "span").agg(
        F.min("start").alias("start"), F.max(col("start") + col("width")).alias("end")
    )
    return spans.groupBy("digest").agg(
        collect_list(struct("start", "end", "item.item_id")).alias("spans")
    )
