"""Tokenization, n-gram hashing and winnowing fingerprints (Schleimer, Wilkerson and Aiken, SIGMOD 2003)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakelayers.llm.tasks import from_utf8_buffers, to_utf8_buffers

# Maps each byte to lowercase, or to 0 for a word separator. All bytes of non-ASCII characters count as word bytes.
_WORD_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower(), np.uint8
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WinnowingConfig:
    """``window_words`` is the minimum match length. The two byte limits affect performance only, not results.

    A benchmark of up to ``broadcast_bytes`` is broadcast. For a larger one, only a Bloom filter of at most
    ``filter_bytes`` is broadcast.
    """

    window_words: int = 10
    gram_words: int = 5
    broadcast_bytes: int = 16 << 20
    filter_bytes: int = 64 << 20

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                "A gram must have at least one word and fit into a window."
            )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of their lowercase words in order and the word count per text."""
    data, offsets = to_utf8_buffers(texts)
    lowercased = _WORD_BYTES[data]
    in_word = lowercased != 0
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    counts = np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))
    word_bytes = lowercased[in_word]
    return (
        from_utf8_buffers(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        ),
        counts,
    )


def hash_ngrams(word_ids: np.ndarray, gram_words: int) -> np.ndarray:
    """Hash each n-gram of ``gram_words`` consecutive word ids."""
    n_grams = len(word_ids) - gram_words + 1
    unsigned_ids = word_ids.astype(np.uint64)
    hashes = np.zeros(n_grams, np.uint64)
    for shift in range(gram_words):
        hashes += unsigned_ids[shift : shift + n_grams]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding_window_min(hashes: np.ndarray, grams_in_window: int) -> np.ndarray:
    """Return the minimum of each window of ``grams_in_window`` consecutive hashes."""
    n_windows = len(hashes) - grams_in_window + 1
    minima = hashes[:n_windows].copy()
    for shift in range(1, grams_in_window):
        np.minimum(minima, hashes[shift : shift + n_windows], out=minima)
    return minima


def winnow(
    word_ids: np.ndarray, gram_words: int, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams that have the minimum hash in at least one window."""
    hashes = hash_ngrams(word_ids, gram_words)
    grams_in_window = window_words - gram_words + 1
    minima = sliding_window_min(hashes, grams_in_window)
    is_fingerprint = np.zeros(len(hashes), bool)
    for shift in range(grams_in_window):
        span = slice(shift, shift + len(minima))
        is_fingerprint[span] |= hashes[span] == minima
    positions = np.flatnonzero(is_fingerprint)
    return positions, hashes[positions]
