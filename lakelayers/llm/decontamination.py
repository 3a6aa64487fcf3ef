"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of every sliding window of words. A shared
window has the same minimum on both sides, so joining on fingerprints finds every span of at least one window. Each hit
is then extended word by word in both directions, which also rules out hash collisions.

If the benchmark is within the broadcast threshold, its fingerprints are broadcast and the corpus is never shuffled.
Larger benchmarks use the shuffle join in :mod:`lakelayers.llm.fingerprint_join`, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)

from lakelayers.llm.fingerprint_join import find_spans_by_digest, text_digest
from lakelayers.llm.rows import pack, unpack
from lakelayers.llm.tasks import map_texts, lengths_to_offsets, text_or_empty
from lakelayers.llm.winnowing import WinnowingConfig, split_words, winnow
from lakelayers.scratch import materialize

SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string())]
)
_MATCHES_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN_TYPE))])

# Sentinel IDs that separate texts. They differ so that a match cannot cross a text boundary.
_DOCUMENT_GAP, _ITEM_GAP = -1, -2
_HITS_PER_BATCH = 1 << 17


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingConfig = WinnowingConfig(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add ``n_words``, the ``spans`` shared with benchmark items, and ``n_hit``, the number of words in any span.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A span ``(start, end,
    item_id)`` is a maximal range of words covered by the item's windows, zero-based and end-exclusive. Spans are
    sorted. An item shorter than a window must match in full.

    Null and empty texts have no words and match nothing. Spans from duplicate items are deduplicated, and an item with
    a null ID produces spans with a null ``item_id``. Texts are scanned in full, regardless of length.
    """
    matched = _find_matches(
        documents,
        text,
        _prepare_benchmark_items(benchmark, item_id, item_text),
        settings,
    )
    spans = sort_array(array_distinct("spans"))
    return unpack(
        matched, n_words=col("n_words"), spans=spans, n_hit=_count_covered_words(spans)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingConfig = WinnowingConfig(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match. No columns are added."""
    matched = _find_matches(
        documents,
        text,
        _prepare_benchmark_items(benchmark, item_id, item_text),
        settings,
    )
    return unpack(matched.filter(F.size("spans") == 0))


class _Fingerprints:
    """Fingerprints of all items with the same window size, sorted by hash and stored with their context words."""

    def __init__(
        self,
        words: np.ndarray,
        item_starts: np.ndarray,
        item_mask: np.ndarray,
        ngram_size: int,
        window_size: int,
    ):
        self.gram = ngram_size
        self.window = window_size
        self.reach = window_size - ngram_size
        positions, hashes = self._winnow(words)
        items = np.searchsorted(item_starts, positions, "right") - 1
        positions, hashes, items = (
            values[item_mask[items]] for values in (positions, hashes, items)
        )
        contexts = self._contexts(words, positions)
        # Deduplicate contexts within each item, since repeated passages only need one entry.
        _, unique_indices = np.unique(
            np.column_stack([items.astype(np.int32), contexts]),
            axis=0,
            return_index=True,
        )
        order = unique_indices[np.argsort(hashes[unique_indices])]
        self.hashes = hashes[order]
        self.items = items[order]
        self.contexts = contexts[order]

    def spans(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Look up the fingerprints of ``words``, extend the hits, and yield arrays of ``(item, start, end)`` rows."""
        positions, hashes = self._winnow(words)
        lower_bounds = np.searchsorted(self.hashes, hashes, "left")
        hit_offsets = lengths_to_offsets(
            np.searchsorted(self.hashes, hashes, "right") - lower_bounds
        )
        for batch_start in range(0, hit_offsets[-1], _HITS_PER_BATCH):
            hits = np.arange(
                batch_start, min(batch_start + _HITS_PER_BATCH, hit_offsets[-1])
            )
            probes = np.searchsorted(hit_offsets, hits, "right") - 1
            yield self._extend(
                words,
                positions[probes],
                lower_bounds[probes] + hits - hit_offsets[probes],
            )

    def _extend(
        self, words: np.ndarray, positions: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Extend each hit within the windows that contain it. Matches beyond that range are covered by other hits."""
        is_match = self._contexts(words, positions) == self.contexts[entries]
        backward_lengths = np.logical_and.accumulate(
            is_match[:, : self.reach][:, ::-1], axis=1
        ).sum(axis=1)
        forward_lengths = np.logical_and.accumulate(
            is_match[:, self.reach :], axis=1
        ).sum(axis=1)
        spans = np.column_stack(
            [
                self.items[entries],
                positions - backward_lengths,
                positions + forward_lengths,
            ]
        )
        return spans[backward_lengths + forward_lengths >= self.window]

    def _winnow(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions, hashes = winnow(words, self.gram, self.window)
        is_word = words[positions] >= 0
        return positions[is_word], hashes[is_word]

    def _contexts(self, words: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return words[positions[:, None] + np.arange(-self.reach, self.window)]


class _BenchmarkIndex:
    """In-memory benchmark index. Words are encoded as vocabulary IDs, so comparisons are exact."""

    def __init__(self, items: pa.Table, settings: WinnowingConfig):
        self.item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self.margin = settings.window_words
        words, counts = split_words(items["text"].combine_chunks())
        self.vocabulary = words.unique()
        word_ids, starts = self._lay_out(words, counts, _ITEM_GAP)
        window_sizes = np.minimum(counts, settings.window_words)
        self.tables = [
            _Fingerprints(
                word_ids,
                starts,
                window_sizes == size,
                min(settings.gram_words, size),
                size,
            )
            for size in np.unique(window_sizes[window_sizes > 0]).tolist()
        ]

    def match(self, texts: pa.Array) -> pa.Array:
        words, counts = split_words(texts)
        word_ids, starts = self._lay_out(words, counts, _DOCUMENT_GAP)
        span_batches = [
            _merge_spans(spans)
            for table in self.tables
            for spans in table.spans(word_ids)
        ]
        merged = _merge_spans(
            np.concatenate([np.empty((0, 3), np.int64), *span_batches])
        )
        item, start, end = merged[np.argsort(merged[:, 1])].T
        base = starts[np.searchsorted(starts, start, "right") - 1]
        spans = pa.StructArray.from_arrays(
            [start - base, end - base, self.item_ids.take(item)], type=SPAN_TYPE
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(start, starts).astype(np.int32), spans
        )
        return pa.StructArray.from_arrays([counts, spans_per_text], type=_MATCHES_TYPE)

    def _lay_out(
        self, words: pa.Array, counts: np.ndarray, sentinel: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return padded word IDs and each text's start offset. ``sentinel`` separates texts and marks unknown words."""
        word_ids = pc.index_in(words, self.vocabulary).fill_null(sentinel).to_numpy()
        delimited = np.insert(word_ids, np.cumsum(counts), sentinel)
        return np.pad(
            delimited, self.margin, constant_values=sentinel
        ), self.margin + lengths_to_offsets(counts + 1)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ``(item, start, end)`` spans of the same item."""
    if not len(spans):
        return spans
    item, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    item_offset = item * (end.max() + 1)
    running_max_end = np.maximum.accumulate(end + item_offset)
    group_starts = np.flatnonzero(
        np.concatenate([[True], (start + item_offset)[1:] > running_max_end[:-1]])
    )
    return np.column_stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, item_id: str, text: str
) -> DataFrame:
    items = benchmark.select(
        col(item_id).cast("string").alias("item_id"), text_or_empty(text).alias("text")
    )
    size = octet_length(concat_ws(" ", "item_id", "text")).cast("bigint")
    return items.filter(col("text") != "").withColumn("bytes", size)


def _find_matches(
    documents: DataFrame, text: str, items: DataFrame, settings: WinnowingConfig
) -> DataFrame:
    """Return the packed documents with ``n_words`` and ``spans`` columns."""
    if (items.agg(F.sum("bytes")).first()[0] or 0) <= settings.broadcast_bytes:
        index = _BenchmarkIndex(items.select("item_id", "text").toArrow(), settings)
        broadcast_index = documents.sparkSession.sparkContext.broadcast(index)
        matches = map_texts(
            text, lambda texts: broadcast_index.value.match(texts), _MATCHES_TYPE
        )
        return pack(documents, found=matches).select("*", "found.*")

    # Materialize the spans so adaptive query execution can split partitions skewed by heavily duplicated texts.
    spans = materialize(find_spans_by_digest(documents, text, items, settings))
    n_words = map_texts(text, lambda texts: pa.array(split_words(texts)[1]), pa.int64())
    joined = pack(documents, digest=text_digest(text), n_words=n_words).join(
        spans, "digest", "left"
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reach")
        )

    zero = lit(0).cast("bigint")
    return aggregate(
        sorted_spans, struct(zero.alias("words"), zero.alias("reach")), add_span
    )["words"]
