"""Document fingerprints from Lempel-Ziv phrases (Raff and Nicholas, KDD 2017).

Text is parsed as in dictionary compression: each phrase is the shortest substring not yet in the dictionary. Texts that
compress well together share many phrases, regardless of language or format. The smallest phrase hashes form a
fixed-size signature (a bottom-k sketch) that is used to estimate this overlap.
"""

from __future__ import annotations

from collections.abc import KeysView, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    least,
    lit,
    sort_array,
    when,
)

from lakelayers.functions.columns import as_column
from lakelayers.llm.tasks import lengths_to_offsets, prepare_workers, text_or_empty

SIGNATURE_SIZE = 128

_HASH_BITS = 31
_CODE_POINT_BITS = 21
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lempel_ziv_phrases(text: str) -> KeysView[str]:
    """Return the LZ78 dictionary phrases over the code points of ``text``, in order of appearance."""
    phrases, phrase = {}, ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases[phrase] = None
            phrase = ""
    return phrases.keys()


def phrase_signature(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest distinct phrase hashes of the full text, in ascending order.

    Identical texts have identical signatures. Short texts have fewer hashes, and null or empty texts have none.
    """
    return phrase_signatures([text], size)[0]


def phrase_signatures(
    texts: Sequence[Column | str], size: int = SIGNATURE_SIZE
) -> Column:
    """Return an array with the :func:`phrase_signature` of each text column.

    Signatures are cached, so a text repeated in adjacent rows, as in a table of candidate pairs, is parsed only once.
    """
    prepare_workers(SparkSession.active())
    cache_size = 2 * len(texts)

    def compute_signatures(rows: pa.Array) -> pa.Array:
        get_signature = lru_cache(cache_size)(partial(_bottom_k_hashes, size=size))
        hash_arrays = [get_signature(text.as_py()) for text in rows.flatten()]
        offsets = lengths_to_offsets(list(map(len, hash_arrays))).astype(np.int32)
        signatures = pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, np.int32), *hash_arrays])
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(rows.value_lengths()).astype(np.int32), signatures
        )

    return arrow_udf(compute_signatures, "array<array<int>>")(
        array(*map(text_or_empty, texts))
    )


def jaccard_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their signatures.

    The smallest hashes of the union are a uniform sample of its phrases, so the standard error is at most
    ``0.5 / sqrt(size)``, and zero if there are no more than ``size`` phrases. Returns 1 if both signatures are empty,
    and null if either is null.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection_size = array_size(
        array_intersect(sample, array_intersect(left, right))
    )
    sample_size = least(array_size(array_union(left, right)), lit(size))
    return when(as_column(left) == as_column(right), 1.0).otherwise(
        intersection_size / sample_size
    )


def signature_to_string(signature: Column | str) -> Column:
    """Format a signature as dash-separated decimal hashes, for use in keys and exports."""
    return array_join(as_column(signature).cast("array<string>"), "-")


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values *= np.uint64(multiplier)
        values ^= values >> np.uint64(31)
    return values


def _bottom_k_hashes(text: str, size: int) -> np.ndarray:
    """Return the ``size`` smallest distinct phrase hashes.

    Each hash is derived from a sum over the phrase's (position, code point) pairs, so hashing can be vectorized.
    """
    offsets = lengths_to_offsets(
        np.fromiter(map(len, lempel_ziv_phrases(text)), np.int64)
    )
    starts = offsets[:-1]
    positions = np.arange(offsets[-1]) - starts.repeat(offsets[1:] - starts)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.int32, offsets[-1])
    hashes = _mix_bits(
        np.add.reduceat(
            _mix_bits(
                ((positions + 1 << _CODE_POINT_BITS) + code_points).view(np.uint64)
            ),
            starts,
        )
    )
    sorted_hashes = np.sort((hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int32))
    is_first_occurrence = np.ones(len(sorted_hashes), bool)
    is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first_occurrence][:size]
