"""Per-task Arrow kernels over blocks of the document-shingle incidence matrix. See ``jaccard``."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from stowline.llm.arrays import (
    flatten,
    list_offsets,
    lengths_to_offsets,
    positions_in_rows,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    splitmix64,
    to_list_array,
    to_numpy,
)
from stowline.llm.words import shingle_sets

PROFILE_COLUMNS = "doc_id long, size long, set_high long, set_low long"
PART_COLUMNS = """slab long, block long,
    shingles array<long>, bundles array<long>, counts array<int>, leaders array<long>"""
PRIVATE_COLUMNS = "slab long, docs array<long>, counts array<long>"
CELL_COLUMNS = """slab long, bundles array<long>,
    columns array<long>, frequencies array<long>, leaders array<long>, weights array<long>"""
ROW_COLUMNS = """doc_id long, size long, columns array<long>, weights array<long>,
    buckets array<struct<bucket: long, reach: long>>"""
# Sentinel block id for the row that lists the members of a chunk's bundles.
MEMBERS_BLOCK = -1
# Columns with more than SPARSE_ENTRIES entries in a tile use dense matrix multiplication,
# in batches of DENSE_COLUMNS.
SPARSE_ENTRIES, DENSE_COLUMNS = 24, 1024
# Number of tile rows whose overlaps are accumulated at once.
BAND_ROWS = 1024


def profile_sets(ids: pa.Array, texts: pa.Array, width: int) -> tuple:
    """Return the size and a 128-bit fingerprint of each document's shingle set."""
    shingles, offsets = shingle_sets(texts, width)
    hash_halves = (
        row_sums(values, offsets).view(np.int64)
        for values in (shingles, splitmix64(shingles))
    )
    return ids, np.diff(offsets), *hash_halves


def column_parts(
    ids: pa.Array, texts: pa.Array, width: int, share: Fraction, blocks: int
) -> tuple:
    """Partition a chunk of matrix rows into column blocks, with one entry per shingle.

    Only a prefix of each set is used: the lowest ``share`` of its shingles. An entry records how
    many of the chunk's documents contain the shingle, their minimum id (the *leader*), and the sum
    of their hashed ids (the *bundle*, omitted for a single document). A shingle therefore adds one
    entry per chunk to its block, however many documents contain it. A final row has an entry for
    each member of each bundle, with the member's set size as its count. The chunk id, stored in
    the ``slab`` column, is the chunk's minimum document id.
    """
    shingles, offsets = shingle_sets(texts, width)
    ids, sizes = to_numpy(ids), np.diff(offsets)
    prefix_lengths = -(-sizes * share.numerator // share.denominator)
    shingles = splitmix64(shingles[concat_ranges(offsets[:-1], prefix_lengths)])
    order = np.argsort(shingles)
    shingles = shingles[order]
    rows = offsets_to_row_indices(lengths_to_offsets(prefix_lengths))[order]

    runs = run_offsets(shingles)
    shingles = shingles[runs[:-1]]
    counts = np.diff(runs)
    leaders = np.minimum.reduceat(ids[rows], runs[:-1])
    bundles = np.where(counts > 1, row_sums(_hash_to_bundle(ids)[rows], runs), 0)
    shared_idx = np.flatnonzero(counts > 1)
    distinct_idx = shared_idx[np.unique(bundles[shared_idx], return_index=True)[1]]
    members = np.append(
        rows[concat_ranges(runs[distinct_idx], counts[distinct_idx])],
        np.arange(len(ids)),
    )
    member_bundles = np.append(
        np.repeat(bundles[distinct_idx], counts[distinct_idx]), _hash_to_bundle(ids)
    )

    block_ids = (shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    block_offsets = run_offsets(block_ids)
    offsets_with_members = np.append(block_offsets, len(shingles) + len(members))
    return (
        np.full(len(block_offsets), ids.min()),
        np.append(block_ids[block_offsets[:-1]].astype(np.int64), MEMBERS_BLOCK),
        to_list_array(shingles.view(np.int64), np.append(block_offsets, len(shingles))),
        to_list_array(np.append(bundles, member_bundles), offsets_with_members),
        to_list_array(np.append(counts, sizes[members]), offsets_with_members),
        to_list_array(np.append(leaders, ids[members]), offsets_with_members),
    )


def count_private(block: pa.Table) -> pa.Table:
    """Count the block's shingles that are unique to each document, grouped by chunk."""
    shingles = flatten(block["shingles"])
    order = np.argsort(shingles)
    runs = run_offsets(shingles[order])
    singleton_idx = order[runs[:-1][np.diff(runs) == 1]]
    singleton_idx = singleton_idx[flatten(block["counts"])[singleton_idx] == 1]
    chunk_ids = _get_entry_chunk_ids(block)[singleton_idx]
    doc_ids = flatten(block["leaders"])[singleton_idx]
    order, group_offsets = _sort_and_group(chunk_ids, doc_ids)
    first_idx = order[group_offsets[:-1]]
    return _group_by_chunk(
        chunk_ids[first_idx], docs=doc_ids[first_idx], counts=np.diff(group_offsets)
    )


def total_private(slab: pa.Table) -> pa.Table:
    """Sum the ``count_private`` results across all blocks for each document in one chunk."""
    doc_ids = flatten(slab["docs"])
    counts = flatten(slab["counts"])
    order, group_offsets = _sort_and_group(doc_ids)
    totals = row_sums(counts[order], group_offsets)
    return pa.table({"doc_id": doc_ids[order[group_offsets[:-1]]], "private": totals})


def merge_columns(block: pa.Table) -> pa.Table:
    """Drop the block's singleton columns and merge identical columns into one weighted column.

    A column is identified by the sum of its documents' hashed ids. Each chunk gets one cell for
    each of its bundles in a column, with the column's frequency and leader across all chunks.
    """
    shingles = flatten(block["shingles"])
    order = np.argsort(shingles)
    bundles, counts, leaders = (
        flatten(block[name])[order] for name in ("bundles", "counts", "leaders")
    )
    runs = run_offsets(shingles[order])
    bundles = np.where(counts > 1, bundles, _hash_to_bundle(leaders))
    columns = row_sums(bundles, runs)
    frequencies = row_sums(counts.astype(np.int64), runs)

    shared_idx = np.flatnonzero(frequencies[offsets_to_row_indices(runs)] > 1)
    run_idx = offsets_to_row_indices(runs)[shared_idx]
    bundles = bundles[shared_idx]
    chunk_ids = _get_entry_chunk_ids(block)[order[shared_idx]]
    order, cell_offsets = _sort_and_group(chunk_ids, columns[run_idx])
    first_idx = order[cell_offsets[:-1]]
    return _group_by_chunk(
        chunk_ids[first_idx],
        bundles=bundles[first_idx],
        columns=columns[run_idx[first_idx]],
        frequencies=frequencies[run_idx[first_idx]],
        leaders=np.minimum.reduceat(leaders, runs[:-1])[run_idx[first_idx]],
        weights=np.diff(cell_offsets),
    )


def reduce_rows(cells: pa.Table, members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a chunk's rows that could meet the threshold, bucketed by their rarest columns.

    With columns ordered rarest first, a column's ``reach`` is the row's total weight from that
    column onward. This is an upper bound on the overlap with any row that shares no rarer column.
    """
    bundles = flatten(cells["bundles"])
    columns = flatten(cells["columns"])
    order, group_offsets = _sort_and_group(bundles, columns)
    distinct_idx = order[group_offsets[:-1]]
    weights = row_sums(flatten(cells["weights"])[order], group_offsets)
    starts, ends = (
        np.searchsorted(bundles[distinct_idx], flatten(members["bundles"]), side)
        for side in ("left", "right")
    )
    cell_idx = concat_ranges(starts, ends - starts)
    doc_ids, sizes = (
        np.repeat(flatten(members[name]), ends - starts)
        for name in ("leaders", "counts")
    )
    order = np.lexsort(
        (
            columns[distinct_idx[cell_idx]],
            flatten(cells["frequencies"])[distinct_idx[cell_idx]],
            doc_ids,
        )
    )
    doc_ids = doc_ids[order]
    sizes = sizes[order].astype(np.int64)
    cell_idx = cell_idx[order]

    row_offsets = run_offsets(doc_ids)
    cum_weights = lengths_to_offsets(weights[cell_idx])
    reach = (
        np.repeat(cum_weights[row_offsets[1:]], np.diff(row_offsets)) - cum_weights[:-1]
    )
    leaders = flatten(cells["leaders"])[distinct_idx[cell_idx]]
    prefix_idx = np.flatnonzero(
        reach * threshold.denominator >= sizes * threshold.numerator
    )
    order, group_offsets = _sort_and_group(doc_ids[prefix_idx], leaders[prefix_idx])
    max_reach_idx = np.sort(prefix_idx[order[group_offsets[:-1]]])
    buckets = pa.StructArray.from_arrays(
        [leaders[max_reach_idx], reach[max_reach_idx]], ["bucket", "reach"]
    )
    bucket_offsets = np.searchsorted(max_reach_idx, row_offsets)
    matrix = {
        "doc_id": doc_ids[row_offsets[:-1]],
        "size": sizes[row_offsets[:-1]],
        "columns": to_list_array(columns[distinct_idx[cell_idx]], row_offsets),
        "weights": to_list_array(weights[cell_idx], row_offsets),
        "buckets": to_list_array(buckets, bucket_offsets),
    }
    return pa.table(matrix).filter(np.diff(bucket_offsets) > 0)


def _hash_to_bundle(ids: np.ndarray) -> np.ndarray:
    return splitmix64(ids).view(np.int64)


def _get_entry_chunk_ids(block: pa.Table) -> np.ndarray:
    return to_numpy(block["slab"])[
        offsets_to_row_indices(list_offsets(block["shingles"]))
    ]


def _sort_and_group(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a stable sort by ``keys`` and the group offsets in that order."""
    order = np.lexsort(keys[::-1])
    return order, run_offsets(*(key[order] for key in keys))


def _group_by_chunk(chunk_ids: np.ndarray, **arrays: np.ndarray) -> pa.Table:
    offsets = run_offsets(chunk_ids)
    list_columns = {
        name: to_list_array(values, offsets) for name, values in arrays.items()
    }
    return pa.table({"slab": chunk_ids[offsets[:-1]]} | list_columns)


def tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return every similar pair of rows in a tile, with its intersection and union sizes."""
    doc_ids, sizes, left, right, overlaps = _find_similar_row_pairs(tile, threshold)
    pairs = {"doc_id": doc_ids[left], "other_id": doc_ids[right]}
    return pa.table(
        pairs | {"shared": overlaps, "union": sizes[left] + sizes[right] - overlaps}
    )


def tile_forest(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a forest with at most one edge per row and the same components as the tile's links."""
    doc_ids, _, left, right, _ = _find_similar_row_pairs(tile, threshold)
    roots = np.arange(len(doc_ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    has_parent = roots != np.arange(len(doc_ids))
    return pa.table(
        {"doc_id": doc_ids[has_parent], "other_id": doc_ids[roots[has_parent]]}
    )


def _find_similar_row_pairs(tile: pa.Table, threshold: Fraction) -> tuple:
    """Multiply a tile by its transpose and keep the pairs whose overlap meets the threshold."""
    doc_ids, distinct_idx = np.unique(to_numpy(tile["doc_id"]), return_index=True)
    tile = tile.take(distinct_idx)
    sizes = to_numpy(tile["size"])
    columns = flatten(tile["columns"])
    order = np.argsort(columns, kind="stable")
    rows = offsets_to_row_indices(list_offsets(tile["columns"]))[order]
    weights = flatten(tile["weights"])[order]
    column_offsets = run_offsets(columns[order])
    numerator, denominator = threshold.as_integer_ratio()
    matches = []
    for band_start in range(0, len(doc_ids), BAND_ROWS):
        band = range(band_start, min(band_start + BAND_ROWS, len(doc_ids)))
        overlaps = np.triu(
            _compute_overlaps(rows, weights, column_offsets, band, len(doc_ids)),
            band_start + 1,
        )
        left, right = np.nonzero(
            (numerator + denominator) * overlaps
            >= numerator * (sizes[band, None] + sizes)
        )
        matches.append(
            (left + band_start, right, overlaps[left, right].astype(np.int64))
        )
    return doc_ids, sizes, *map(np.concatenate, zip(*matches))


def _compute_overlaps(
    rows: np.ndarray,
    weights: np.ndarray,
    column_offsets: np.ndarray,
    band: range,
    num_rows: int,
) -> np.ndarray:
    """Compute each ``band`` row's overlap with every later row, given entries sorted by column."""
    overlaps = np.zeros((len(band), num_rows))
    column_sizes = np.diff(column_offsets)
    entry_column_sizes = np.repeat(column_sizes, column_sizes)
    entries_below = entry_column_sizes - positions_in_rows(column_offsets) - 1
    in_band = (rows >= band.start) & (rows < band.stop)
    sparse_idx = np.flatnonzero(in_band & (entry_column_sizes <= SPARSE_ENTRIES))
    for step in range(1, SPARSE_ENTRIES):
        sparse_idx = sparse_idx[entries_below[sparse_idx] >= step]
        np.add.at(
            overlaps,
            (rows[sparse_idx] - band.start, rows[sparse_idx + step]),
            weights[sparse_idx],
        )

    dense_columns = np.flatnonzero(column_sizes > SPARSE_ENTRIES)
    for start in range(0, len(dense_columns), DENSE_COLUMNS):
        batch = dense_columns[start : start + DENSE_COLUMNS]
        incidence = np.zeros((num_rows, len(batch)))
        batch_rows = rows[concat_ranges(column_offsets[batch], column_sizes[batch])]
        incidence[
            batch_rows, offsets_to_row_indices(lengths_to_offsets(column_sizes[batch]))
        ] = 1
        overlaps += (
            incidence[band.start : band.stop] * weights[column_offsets[batch]]
        ) @ incidence.T
    return overlaps
