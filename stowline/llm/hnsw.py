"""A hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are assumed to be in random order. Each layer holds a prefix of them, so node 0 is the entry
point. All neighbour lists are stored in one flat array, padded with -1. Queries are searched in
vectorized batches, and nodes are inserted in batches that are small relative to the current graph.
"""

from __future__ import annotations

import numpy as np

from stowline.llm.arrays import positions_in_rows, offsets_to_row_indices, run_offsets

# Maximum number of queries or new nodes to process in one batch.
INSERT_BATCH_SIZE = 256
# Number of open (unexpanded) nodes that a search expands per step before re-ranking its beam.
STRIDE = 4


class HNSWGraph:
    """An HNSW graph with ``degree`` neighbours per node, or twice as many in the base layer."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        self.vectors, self.degree = vectors, degree
        self._points = _downcast_if_lossless(vectors)
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((-(-shapes[-1][0] // degree), degree))
        ends = np.cumsum([num_nodes * max_degree for num_nodes, max_degree in shapes])
        self.neighbours = (
            np.full(ends[-1], -1, np.int32) if neighbours is None else neighbours
        )
        parts = np.split(self.neighbours, ends[:-1])
        self.layers = [part.reshape(shape) for part, shape in zip(parts, shapes)]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HNSWGraph:
        graph, start = cls(vectors, degree), 1
        while start < len(vectors):
            layer_end = min(len(layer) for layer in graph.layers if len(layer) > start)
            end = min(start + min(start // 8 + 1, INSERT_BATCH_SIZE), layer_end)
            graph._insert(np.arange(start, end), beam)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per query, sorted, with squared distances."""
        beam = min(beam, len(self.vectors))
        points = _downcast_if_lossless(queries)
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._walk(layer, points, entry_points, 1)
        # Seed the beam with the first nodes so a poorly connected graph still gives enough results.
        seeds = np.arange(beam, dtype=np.int32)
        entry_points = np.hstack(
            [entry_points, np.where(seeds == entry_points, -1, seeds)]
        )
        nodes = self._walk(self.layers[0], points, entry_points, beam)
        sq_distances = ((self.vectors[nodes] - queries[:, None]) ** 2).sum(axis=2)
        sq_distances[nodes < 0] = np.inf
        order = np.arange(len(queries))[:, None], np.argsort(sq_distances)
        return nodes[order], sq_distances[order]

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        candidates = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = nodes[0] < len(layer)
            candidates = self._walk(
                layer, self._points[nodes], candidates, beam if in_layer else 1
            )
            if in_layer:
                selected = self._diverse(nodes, candidates, self.degree)
                layer[nodes, : selected.shape[1]] = selected
                self._link_back(layer, nodes, selected)

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a beam search on one layer, expanding the nearest open nodes until none remain."""
        nodes = np.full((len(queries), beam), -1, np.int32)
        stride = min(STRIDE, beam)
        distances = np.full(nodes.shape, np.inf, np.result_type(queries, self._points))
        is_open = np.zeros(nodes.shape, bool)
        # Per query and node: the node's 1-based position in the last frontier containing it, or 0
        # if unvisited. Each query's first slot is reserved for the padding node -1.
        visited = np.zeros(len(queries) * (len(layer) + 1), np.uint16)
        visited[:: len(layer) + 1] = 1
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            slots = frontier + (active * (len(layer) + 1) + 1)[:, None]
            is_new = visited.take(slots) == 0
            visited[slots] = positions = np.arange(
                1, frontier.shape[1] + 1, dtype=np.uint16
            )
            is_new &= visited.take(slots) == positions
            diffs = self._points.take(frontier[is_new], axis=0).astype(
                distances.dtype, copy=False
            )
            diffs -= np.repeat(queries[active], is_new.sum(axis=1), axis=0)
            new_distances = np.full(frontier.shape, np.inf, distances.dtype)
            new_distances[is_new] = np.einsum("ij,ij->i", diffs, diffs)

            all_distances = np.hstack([distances[active], new_distances])
            top_k = np.argpartition(all_distances, beam - 1)[:, :beam]
            top_k += all_distances.shape[1] * np.arange(len(active))[:, None]
            distances[active] = all_distances.take(top_k)
            nodes[active] = np.hstack(
                [nodes[active], np.where(is_new, frontier, -1)]
            ).take(top_k)
            is_open[active] = np.hstack([is_open[active], new_distances < np.inf]).take(
                top_k
            )

            active = active[is_open[active].any(axis=1)]
            open_distances = np.where(is_open[active], distances[active], np.inf)
            nearest = (
                active[:, None],
                np.argpartition(open_distances, stride - 1)[:, :stride],
            )
            frontier = np.where(is_open[nearest][:, :, None], layer[nodes[nearest]], -1)
            frontier = frontier.reshape(len(active), stride * layer.shape[1])
            is_open[nearest] = False
        return np.take_along_axis(nodes, np.argsort(distances, kind="stable"), axis=1)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's neighbours from its candidates using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first. Any
        remaining slots are filled with the nearest pruned candidates.
        """
        rows = np.arange(len(nodes))[:, None]
        diffs = self._points[candidates] - self._points[nodes, None]
        sq_distances = np.where(
            candidates < 0, np.inf, np.einsum("ijk,ijk->ij", diffs, diffs)
        )
        order = rows, np.argsort(sq_distances, kind="stable")
        candidates = candidates[order]
        diffs = diffs[order]
        sq_distances = sq_distances[order]
        occludes = 2 * (diffs @ diffs.transpose(0, 2, 1)) > sq_distances[:, :, None]
        is_pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= occludes[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return candidates[
            rows, np.argsort(is_pruned, kind="stable")[:, :max_neighbours]
        ]

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges to the new nodes, and prune neighbour lists that overflow."""
        max_degree = layer.shape[1]
        sources = np.repeat(nodes, (selected >= 0).sum(axis=1))
        targets = selected[selected >= 0]
        order = np.argsort(targets, kind="stable")
        offsets = run_offsets(targets[order])
        targets = targets[order][offsets[:-1]]
        rows = offsets_to_row_indices(offsets)
        old_degrees = (layer[targets] >= 0).sum(axis=1)
        new_degrees = old_degrees + np.diff(offsets)
        adjacency = np.full(
            (len(targets), new_degrees.max(initial=max_degree)), -1, np.int32
        )
        adjacency[:, :max_degree] = layer[targets]
        adjacency[rows, old_degrees[rows] + positions_in_rows(offsets)] = sources[order]
        layer[targets] = adjacency[:, :max_degree]
        overflowing = np.argsort(new_degrees, kind="stable")[
            (new_degrees <= max_degree).sum() :
        ]
        for start in range(0, len(overflowing), INSERT_BATCH_SIZE):
            batch = overflowing[start : start + INSERT_BATCH_SIZE]
            candidates = adjacency[batch, : new_degrees[batch].max()]
            layer[targets[batch]] = self._diverse(
                targets[batch], candidates, max_degree
            )


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Cast to float32 if the cast is lossless and squaring cannot overflow or underflow."""
    magnitudes = np.abs(vectors[vectors != 0])
    if magnitudes.min(initial=1) < 1e-12 or magnitudes.max(initial=1) > 1e12:
        return vectors
    vectors_f32 = vectors.astype(np.float32)
    return vectors_f32 if np.array_equal(vectors_f32, vectors) else vectors
