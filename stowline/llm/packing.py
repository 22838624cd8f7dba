"""Pack tokenized documents into fixed-capacity training sequences with little padding.

Pieces of equal length are interchangeable, so a single bin-packing plan for the whole corpus is
computed from its length histogram. The size of the plan depends only on the capacity. Each piece
then gets a row number among the pieces of its length and joins to the plan to find its position.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    flatten,
    list_offsets,
    lengths_to_offsets,
    positions_in_rows,
    offsets_to_row_indices,
)
from stowline.llm.bpe import ENCODING_CHUNK_BYTES, Tokenizer
from stowline.llm.documents import map_documents, add_row_numbers
from stowline.operators.frames import literal_frame
from stowline.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a 0-based ``piece``, its ``start`` in the document, ``length``, and the
    token ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing
    only ``eos_token_id``. Duplicate rows and rows with a null id are processed like any other.
    """

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        encoded = tokenizer.encode(texts)
        offsets = list_offsets(encoded)
        tokens = np.insert(
            flatten(encoded).astype(TOKEN_ID_DTYPE), offsets[1:], eos_token_id
        )
        token_counts = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        rows = offsets_to_row_indices(piece_offsets)
        piece_idx = positions_in_rows(piece_offsets)
        lengths = np.minimum(token_counts[rows] - piece_idx * capacity, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths * TOKEN_ID_DTYPE.itemsize)),
            pa.py_buffer(tokens),
        ]
        token_bytes = pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)
        return doc_ids.take(rows), piece_idx, piece_idx * capacity, lengths, token_bytes

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_documents(docs, tokenize_batch, schema, ENCODING_CHUNK_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are passed through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    # Map out-of-range lengths to null so that the histogram stays bounded for any input.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = literal_frame(
        pieces.sparkSession,
        [placement._asdict() for placement in plan_sequences(histogram, capacity)],
        ", ".join(f"{name} long" for name in Placement._fields),
    ).withColumnRenamed("length", "planned_length")

    wrapped = pieces.select("doc_id", "piece", "length", F.struct("*").alias("given"))
    numbered = add_row_numbers(wrapped, "length", ["doc_id", "piece"], "number")
    join_condition = "length = planned_length AND number >= first_piece AND number < first_piece + pieces"
    return numbered.join(F.broadcast(plan), F.expr(join_condition)).selectExpr(
        "given.*",
        "first_sequence + (number - first_piece) DIV per_sequence AS sequence_id",
        "first_offset + (number - first_piece) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class Placement(NamedTuple):
    """A range of equal-length pieces assigned to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    size: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pair up pieces longer than ``capacity / 3``, then pack the rest by best-fit decreasing."""
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    plan.match_large([length for length in lengths if 3 * length > capacity])
    for length in lengths:
        plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._waiting = Counter(histogram)
        self._by_gap: list[_SequenceGroup] = []
        self._opened = 0

    def match_large(self, lengths: list[int]) -> None:
        """Pair each piece, longest first, with the longest that fits. No three fit together."""
        for i, length in enumerate(lengths):
            for other_length in lengths[i:]:
                if not self._waiting[length]:
                    break
                if length + other_length > self._capacity:
                    continue
                num_pairs = min(self._waiting[length], self._waiting[other_length])
                if num_pairs := num_pairs // 2 if other_length == length else num_pairs:
                    self._offer(
                        self._fill(
                            self._fill(self._open(num_pairs), length), other_length
                        )
                    )
            if self._waiting[length]:
                self._offer(self._fill(self._open(self._waiting[length]), length))

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length in the smallest gap that fits it."""
        while remaining := self._waiting[length]:
            best_fit_idx = bisect_left(self._by_gap, (length,))
            if best_fit_idx < len(self._by_gap):
                gap, first, size = self._by_gap.pop(best_fit_idx)
            else:
                gap, first, size = self._open(
                    -(-remaining // (self._capacity // length))
                )
            per_sequence = min(gap // length, remaining)
            num_used = min(size, remaining // per_sequence)
            self._offer(
                self._fill(_SequenceGroup(gap, first, num_used), length, per_sequence)
            )
            self._offer(_SequenceGroup(gap, first + num_used, size - num_used))

    def _open(self, count: int) -> _SequenceGroup:
        self._opened += count
        return _SequenceGroup(self._capacity, self._opened - count, count)

    def _fill(
        self, sequences: _SequenceGroup, length: int, per_sequence: int = 1
    ) -> _SequenceGroup:
        gap, first, size = sequences
        num_placed = self._histogram[length] - self._waiting[length]
        offset = self._capacity - gap
        self.placements.append(
            Placement(
                length, num_placed, size * per_sequence, first, per_sequence, offset
            )
        )
        self._waiting[length] -= size * per_sequence
        return _SequenceGroup(gap - per_sequence * length, first, size)

    def _offer(self, sequences: _SequenceGroup) -> None:
        if sequences.gap and sequences.size:
            insort(self._by_gap, sequences)
