"""Vectorized tokenization and shingling. Each distinct word is processed once per batch."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stowline.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    to_numpy,
)

# An odd multiplier that makes a shingle's hash depend on the order of its words.
SHINGLE_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a vocabulary, and each text as a row of indices into it."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = pc.dictionary_encode(words)
    non_empty = to_numpy(pc.binary_length(words)) > 0
    offsets = lengths_to_offsets(non_empty)[list_offsets(word_lists)]
    return TokenizedTexts(
        encoded.dictionary, to_numpy(encoded.indices)[non_empty], offsets
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_numpy(strings.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``width``-word shingle, in text order, and per-text offsets.

    A text shorter than ``width`` produces one shingle, and a text with no words produces none.
    """
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(lengths + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = hash_strings(words.vocabulary)[
        words.codes
    ]
    window_hashes = padded_hashes[:-width].copy()
    for shift in range(1, width):
        window_hashes *= SHINGLE_HASH_MULTIPLIER
        window_hashes += padded_hashes[shift : shift - width]
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return window_hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each ASCII-lowercased text, and their offsets."""
    return distinct_per_row(*hash_shingles(split_words(pc.ascii_lower(texts)), width))
