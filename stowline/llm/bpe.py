"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Encoding needs no shuffle. Each task deduplicates the words in a chunk of text, concatenates their
symbols into one array, and merges in vectorized rounds: every word merges its lowest-ranked pair at
the same time, and the ranks of new pairs are found by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    flatten,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from stowline.llm.bpe_words import BYTE_ALPHABET, PreTokenizer, alphabet_to_bytes
from stowline.llm.documents import doc_id, map_documents
from stowline.llm.words import utf8_bytes

# Larger chunks have fewer distinct words per byte, so deduplication saves more work.
ENCODING_CHUNK_BYTES = 6 << 20
NO_MERGE = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without adding special tokens."""
    return map_documents(
        docs,
        lambda doc_ids, texts: (doc_ids, tokenizer.encode(texts)),
        "doc_id long, ids array<int>",
        ENCODING_CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, skipping null and unknown ids."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch[0], "text": tokenizer.decode(batch[1])}
            )

    input_df = encoded_df.select(doc_id().alias("doc_id"), F.col("ids"))
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Like ``encode``, but also return the ``decoded`` text to show where tokenization is lossy."""

    def encode_and_decode(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        token_ids = tokenizer.encode(texts)
        return doc_ids, token_ids, tokenizer.decode(token_ids)

    schema_ddl = "doc_id long, ids array<int>, decoded string"
    return map_documents(docs, encode_and_decode, schema_ddl, ENCODING_CHUNK_BYTES)


class Tokenizer:
    """A byte-level BPE tokenizer loaded from ``path``, with or without an end-of-word suffix."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        decoder = config["decoder"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(f"{path} is not plain byte-pair encoding")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"{path} has the unsupported decoder {decoder['type']}")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._splitter = PreTokenizer(config)
        self._merges = MergeTable(vocabulary, model["merges"])
        self._inner_ids = np.array(
            [vocabulary[char] for char in BYTE_ALPHABET], np.int32
        )
        self._final_ids = np.array(
            [vocabulary[char + suffix] for char in BYTE_ALPHABET], np.int32
        )

        # Without a decoder, decoding joins the raw token strings with spaces.
        self._separator = b"" if decoder else b" "
        to_bytes = alphabet_to_bytes if decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in vocabulary.items()
        }
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._added_ids = np.array(list(added_tokens), np.int32)
        id_to_bytes |= added_tokens
        self._spellings = pa.array(
            [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._splitter.split(texts)
        word_bytes, offsets = utf8_bytes(words.vocabulary)
        symbols = self._inner_ids[word_bytes]
        symbols[offsets[1:] - 1] = self._final_ids[word_bytes[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        tokens = np.concatenate([tokens, self._added_ids])
        offsets = np.concatenate(
            [offsets[:-1], offsets[-1] + np.arange(len(self._added_ids) + 1)]
        )
        lengths = np.diff(offsets)[words.codes]
        token_ids = tokens[concat_ranges(offsets[words.codes], lengths)]
        return to_list_array(token_ids, lengths_to_offsets(lengths)[words.offsets])

    def decode(self, sequences: pa.Array) -> pa.Array:
        token_ids = flatten(sequences)
        in_range = (token_ids >= 0) & (token_ids < len(self._spellings))
        token_bytes = self._spellings.take(
            token_ids[in_range].astype(np.int32)
        ).fill_null(b"")
        lists = to_list_array(
            token_bytes, lengths_to_offsets(in_range)[list_offsets(sequences)]
        )
        joined = pc.binary_join(lists, self._separator)
        if self._separator:
            return joined.view(pa.string())
        # A token may end partway through a multi-byte character, leaving invalid UTF-8.
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


class MergeTable:
    """A lookup table of BPE merges, stored as sorted pair keys and their ranks."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        left, right, self._merged = (
            np.array(merge_ids, np.int32).reshape(-1, 3).T.copy()
        )
        self._base = max(vocabulary.values()) + 1
        self._longest_token = max(map(len, vocabulary))
        ranks = np.arange(len(pairs), dtype=np.int32)
        creation_ranks = np.full(self._base, -1)
        np.maximum.at(creation_ranks, self._merged, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError("A merge ranks before a merge that makes one of its parts")
        keys = left.astype(np.int64) * self._base + right
        order = np.argsort(keys)
        # A sentinel larger than every pair key keeps binary search results in bounds.
        self._keys = np.append(keys[order], self._base**2)
        self._ranks = np.append(ranks[order], NO_MERGE).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols and return the tokens and offsets. Words must be non-empty."""
        tokens, symbols = symbols.copy(), symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        lengths = np.diff(offsets)
        # The rank of the pair formed by each symbol and the next one in the same word.
        ranks = self._rank(symbols, np.roll(symbols, -1))
        ranks[offsets[1:] - 1] = NO_MERGE
        while len(symbols):
            starts = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, starts[:-1])
            has_merge = min_ranks < NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            merge_mask = keep_mask & (ranks == np.repeat(min_ranks, lengths))
            if lengths.max() > 8 * self._longest_token:
                merge_mask |= self._lowest_nearby(ranks)
            merge_idx = self._without_overlaps(np.flatnonzero(merge_mask), ranks)
            tokens[positions[merge_idx]] = symbols[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            tokens[positions[merge_idx + 1]] = -1
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = -1

            lengths = np.add.reduceat(keep_mask, starts[:-1], dtype=np.int64)[has_merge]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
            self._rerank(symbols, ranks, word_ends=lengths_to_offsets(lengths)[1:] - 1)
        return tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._base + right
        key_idx = np.searchsorted(self._keys, keys)
        return np.where(self._keys[key_idx] == keys, self._ranks[key_idx], NO_MERGE)

    def _rerank(
        self, symbols: np.ndarray, ranks: np.ndarray, word_ends: np.ndarray
    ) -> None:
        """Update ``ranks`` in place, only for pairs containing a newly merged symbol (rank -1)."""
        is_stale = ranks < 0
        is_stale[:-1] |= is_stale[1:]
        is_stale[word_ends] = False
        ranks[word_ends] = NO_MERGE
        stale_idx = np.flatnonzero(is_stale)
        ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])

    def _lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of pairs with no lower-ranked pair within the maximum token length.

        No other merge can consume their symbols first, so they are safe to merge early. This keeps
        the number of rounds from growing with word length.
        """
        window_min, shift = ranks.copy(), 1
        while shift <= self._longest_token:
            window_min[shift:] = np.minimum(window_min[shift:], window_min[:-shift])
            window_min[:-shift] = np.minimum(window_min[:-shift], window_min[shift:])
            shift *= 2
        return (ranks == window_min) & (ranks < NO_MERGE)

    @staticmethod
    def _without_overlaps(indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Drop overlapping merges, keeping every other pair from the start of a same-symbol run."""
        run_starts = np.maximum.accumulate(
            np.where(np.diff(indices, prepend=-2) == 1, 0, indices)
        )
        return indices[
            ((indices - run_starts) & 1 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]
