"""Text tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words.

A byte-level tokenizer always starts a new token at the whitespace before a word and after a run of letters. Texts are
split into pieces at these boundaries, only pieces missing from the per-process cache are encoded, and the token ids are
concatenated. The result is identical to encoding each full text, which is the fallback for all other tokenizer types.
"""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lakelayers.llm.tasks import (
    from_utf8_buffers,
    lengths_to_offsets,
    iter_slices,
    to_utf8_buffers,
)

# Byte class flags. A visible byte starts a UTF-8 character that cannot be whitespace; letters and marks are ASCII.
_SPACE, _VISIBLE, _LETTER, _MARK = 1, 2, 4, 8
_BYTE_CLASSES = {
    _SPACE: b" \n",
    _VISIBLE: bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
    _LETTER: string.ascii_letters.encode(),
    _MARK: string.punctuation.encode(),
}
# A piece is cacheable if its byte and token counts are below these widths. The last element of each stores the length.
_KEY_WIDTH, _IDS_WIDTH = 16, 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECES_PER_STRING = 64
_BYTES_PER_CALL = 64 << 10


class TextEncoder:
    """Encodes Arrow arrays of non-null texts without adding special tokens, truncating or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, lengths = [np.empty(0, np.int32)], []
        for batch in iter_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.int32,
                )
            )
            lengths += map(len, encodings)
        return np.concatenate(ids), lengths_to_offsets(lengths)


class ByteLevelEncoder(TextEncoder):
    """Caches the token ids of short pieces in a fixed-size table (64 MB by default for a vocabulary of up to 65,536).

    The cache is direct-mapped by hash. Each slot stores the piece's full bytes, so collisions never cause false hits.
    """

    def __init__(self, definition: str, slot_bits: int = 21):
        super().__init__(definition)
        # The vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        # Added tokens must not be split, and the tokenizer treats each one as the end of the preceding text.
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        classes = {flag: set(members) for flag, members in _BYTE_CLASSES.items()}
        classes[_MARK] -= set(b"".join(added_tokens))
        classes[_VISIBLE] -= {token[0] for token in added_tokens}
        self._classes = bytes(
            sum(flag for flag in classes if byte in classes[flag])
            for byte in range(256)
        )

        self._slot_shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, _KEY_WIDTH // 8), np.uint64)
        self._ids = np.zeros(
            (1 << slot_bits, _IDS_WIDTH), np.min_scalar_type(len(self._token_bytes) - 1)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffers(texts)
        classes = self._classify(data)
        is_boundary = _match_byte_class_pairs(classes, _SPACE, _VISIBLE)
        is_boundary[1:] |= _match_byte_class_pairs(classes, _LETTER, _MARK)[:-1]
        # Ignore matches at a text's last byte, since the next byte belongs to a different text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = from_utf8_buffers(data, boundaries).dictionary_encode()
        piece_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            piece_ids.values.to_numpy(),
            piece_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _classify(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(self._classes) + bytes(2), np.uint8
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        keys = _build_cache_keys(pieces)
        mixed = keys[:, 0] * _HASH_MULTIPLIER
        slots = (
            (mixed ^ (mixed >> np.uint64(29)) ^ keys[:, 1]) * _HASH_MULTIPLIER
            >> self._slot_shift
        ).view(np.int64)
        cached_keys = self._keys.take(slots, axis=0)
        is_hit = (
            (cached_keys[:, 0] == keys[:, 0])
            & (cached_keys[:, 1] == keys[:, 1])
            & (keys[:, 1] != 0)
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached = self._ids.take(slots[hits], axis=0)
        ids, counts = self._encode_pieces(pieces.take(misses))
        self._remember(slots[misses], keys[misses], ids, counts)
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate([cached[:, -1], counts])).astype(
                np.int32
            ),
            np.concatenate(
                [
                    cached[
                        np.arange(_IDS_WIDTH, dtype=cached.dtype) < cached[:, -1:]
                    ].astype(np.int32),
                    ids,
                ]
            ),
        )
        inverse_indices = np.empty(len(pieces), np.int64)
        inverse_indices[np.concatenate([hits, misses])] = np.arange(len(pieces))
        return id_lists.take(inverse_indices)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        cacheable = np.flatnonzero((keys[:, 1] != 0) & (counts < _IDS_WIDTH))
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._keys[slots[to_insert]] = keys[to_insert]
        self._ids[slots[to_insert]] = _pad_with_lengths(
            ids, lengths_to_offsets(counts), _IDS_WIDTH
        )[to_insert]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count of each piece.

        Pieces that start a word can safely follow any other, so they are concatenated for encoding and then separated
        by byte offset.
        """
        data, offsets = to_utf8_buffers(pieces)
        is_string_start = ~_match_byte_class_pairs(
            self._classify(data), _SPACE, _VISIBLE
        )[offsets]
        is_string_start[:-1] |= np.diff(offsets) == 1
        is_string_start[::_PIECES_PER_STRING] = True
        ids, _ = super().encode(
            from_utf8_buffers(data, offsets[is_string_start]).cast(pa.large_string())
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in the same worker process."""
    return (
        ByteLevelEncoder
        if _splits_at_word_boundaries(json.loads(definition))
        else TextEncoder
    )(definition)


def _match_byte_class_pairs(classes: np.ndarray, first: int, second: int) -> np.ndarray:
    """Return a mask over all offsets, including the end, marking where the next two bytes match the given classes."""
    return (classes[:-1] & first != 0) & (classes[1:] & second != 0)


def _build_cache_keys(pieces: pa.Array) -> np.ndarray:
    """Pack each piece's bytes and length into two integers, both 0 if the piece is too long to cache."""
    return _pad_with_lengths(*to_utf8_buffers(pieces), _KEY_WIDTH).view(np.uint64)


def _pad_with_lengths(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Zero-pad each segment to ``width``, with its length as the last element. Oversized segments become all zeros."""
    lengths = np.diff(offsets)
    lengths = np.where(lengths < width, lengths, 0).astype(values.dtype)
    rows = np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, width)), width)[
        offsets[:-1]
    ]
    rows *= np.arange(width, dtype=values.dtype) < lengths[:, None]
    rows[:, -1] = lengths
    return rows


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(_is_plain_token(token) for token in definition["added_tokens"])
    )


def _is_plain_token(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return (
        all("!" <= character <= "~" for character in added_token["content"])
        and not is_context_sensitive
    )
