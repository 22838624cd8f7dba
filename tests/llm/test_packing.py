"""Test sequence packing against a sequential reference, and check that tokens round-trip."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowline.llm import jobs, packing
from tests.llm.support import edge_case_rows
from tests.support.data import assert_same_rows, make_long_df, rows_of


def reference_packing(lengths, capacity):
    """Pair up large pieces, place the rest by best fit, and return the sorted sequence fills."""
    remaining = sorted(lengths, reverse=True)
    fills = []
    while remaining and 3 * remaining[0] > capacity:
        fills.append(remaining.pop(0))
        if candidates := [
            size for size in remaining if capacity / 3 < size <= capacity - fills[-1]
        ]:
            remaining.remove(candidates[0])
            fills[-1] += candidates[0]
    for length in remaining:
        if feasible_fills := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(feasible_fills))] += length
        else:
            fills.append(length)
    return sorted(fills)


def validate_and_get_fills(placements, capacity):
    """Assert that no sequence has gaps, overlaps or overflow, and return the sorted fills."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    fills = []
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        *expected_offsets, fill = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets and fill <= capacity
        fills.append(fill)
    return sorted(fills)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 24) | st.integers(1, 9), max_size=80))
def test_histogram_plan_matches_reference_packing(lengths):
    placements = []
    for step in packing.plan_sequences(Counter(lengths), 24):
        for sequence, position in (
            divmod(i, step.per_sequence) for i in range(step.pieces)
        ):
            offset = step.first_offset + position * step.length
            placements.append((step.first_sequence + sequence, offset, step.length))
    assert validate_and_get_fills(placements, 24) == reference_packing(lengths, 24)


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 2049)}
    plan = packing.plan_sequences(histogram, 2048)
    assert len(plan) < 20_000 and sum(step.pieces for step in plan) == sum(
        histogram.values()
    )


def test_edge_case_documents_round_trip_through_packing(
    odd_docs, tokenizer, library_tokenizer
):
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(odd_docs, tokenizer, 100, 7), 100
    )
    expected = []
    for doc_id, text in edge_case_rows():
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected += [
            (doc_id, ids[start : start + 100]) for start in range(0, len(ids), 100)
        ]
    actual = []
    for row in rows_of(packing.assemble_sequences(packed_df)):
        pieces = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual += zip(row.doc_ids, (piece.tolist() for piece in pieces))
    assert_same_rows(actual, expected)


def test_handles_skewed_lengths_and_preserves_extra_columns(spark):
    lengths = [3] * 3000 + [5, 7, 10] * 20
    rows = [(doc_id, 0, length, -1, doc_id) for doc_id, length in enumerate(lengths)]
    packed_df = packing.pack_pieces(
        make_long_df(spark, "doc_id piece length offset number", rows), 10
    )
    rows = rows_of(
        packed_df.select("sequence_id", "offset", "length", "doc_id", "number")
    )
    assert validate_and_get_fills([row[:3] for row in rows], 10) == reference_packing(
        lengths, 10
    )
    assert all(row.doc_id == row.number for row in rows)


def test_handles_empty_input_and_rejects_oversized_piece(spark, no_docs, tokenizer_dir):
    assert packing.pack_pieces(
        jobs.build_token_pieces(no_docs, tokenizer_dir), 2048
    ).isEmpty()
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_pieces(
            make_long_df(spark, "doc_id piece length", [(1, 0, 11)]), 10
        )


def test_job_matches_reference_packing_on_sample_data(spark, sample_dir, tokenizer_dir):
    packed_df = jobs.packed_pieces(spark, sample_dir)
    placements = rows_of(packed_df.select("sequence_id", "offset", "length"))
    assert validate_and_get_fills(placements, 2048) == reference_packing(
        [row.length for row in placements], 2048
    )
