"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

The index is a table with one row per shard, so it can be saved, reloaded and searched again.
Queries are replicated to every shard in blocks, and the per-shard results are merged.

All functions read ``vec_id`` and ``embedding``. A row is skipped if its id is null, or if its
vector is null, all zeros, or has a null or non-finite component. Vectors are compared only with
others of the same dimension. Duplicate ids are resolved by keeping the vector that sorts first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    flatten,
    lengths_to_offsets,
    positions_in_rows,
    concat_ranges,
    run_offsets,
    splitmix64,
    to_list_array,
    to_numpy,
)
from stowline.llm.hnsw import INSERT_BATCH_SIZE, HNSWGraph
from stowline.operators.frames import lookup_join, top_n_per_group
from stowline.scratch import materialize

INDEX_COLUMNS = """dimension int, shard long, degree int, vectors array<double>,
    neighbours array<int>, copies array<long>, ids array<long>"""
SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    df: DataFrame, shard_rows: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build an index, hash-partitioning rows by id into shards of about ``shard_rows`` rows.

    Each shard stores flat arrays: the node ``vectors``, their ``neighbours`` layer by layer, and
    the ``ids`` of each node's ``copies``. Identical vectors are deduplicated into one node so that
    they cannot saturate the graph's neighbour lists.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.take(np.argsort(splitmix64(to_numpy(shard["vec_id"]))))
        ids = to_numpy(shard["vec_id"])
        vectors = flatten(shard["vector"]).reshape(len(shard), -1)
        _, unique_idx, inverse_idx = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        first_occurrence = unique_idx[inverse_idx.ravel()]
        nodes, id_counts = np.unique(first_occurrence, return_counts=True)
        graph = HNSWGraph.build(vectors[nodes], degree, beam)
        flat_arrays = {
            "vectors": graph.vectors.ravel(),
            "neighbours": graph.neighbours,
            "copies": id_counts,
            "ids": ids[np.lexsort((ids, first_occurrence))],
        }
        key_columns = {"dimension": shard["dimension"][:1], "shard": shard["part"][:1]}
        list_columns = {
            name: to_list_array(values, [0, len(values)])
            for name, values in flat_arrays.items()
        }
        return pa.table(
            key_columns | {"degree": pa.array([degree], pa.int32())} | list_columns
        )

    shards, _ = _partition_vectors(df, shard_rows)
    return materialize(
        shards.groupBy("dimension", "part").applyInArrow(build_shard, INDEX_COLUMNS)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties
    are broken by the smaller id. A wider ``beam`` improves recall.
    """
    search_fn = partial(HNSWGraph.search, beam=max(beam, k + 1))
    return _search_shards(index, queries, k, block_rows, search_fn)


def search_brute_force(
    index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 8192
) -> DataFrame:
    """Like ``search``, but compare each query with every vector. Used to measure recall."""
    return _search_shards(index, queries, k, block_rows, _brute_force_knn)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``results``, or 1 if there are none."""
    hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    matched = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return matched.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _partition_vectors(
    df: DataFrame, partition_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return valid vectors with a partition id (``part``), and the ``parts`` count per dimension."""
    vectors = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).filter(
        """vec_id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    )
    vectors = top_n_per_group(vectors, ["vec_id"], ["vector"], 1)
    vectors = materialize(
        vectors.select("vec_id", "vector", F.size("vector").alias("dimension"))
    )
    num_partitions = F.ceil(F.count("*") / partition_rows).alias("parts")
    partition_counts = materialize(vectors.groupBy("dimension").agg(num_partitions))
    partition_id = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return (
        lookup_join(vectors, partition_counts, "dimension")
        .withColumn("part", partition_id)
        .drop("parts"),
        partition_counts,
    )


def _search_shards(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int, search_fn: Callable
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return SEARCH_RESULT_SCHEMA.empty_table()
        query_vectors = flatten(block["vector"]).reshape(len(block), -1)
        vectors = flatten(shard["vectors"]).reshape(-1, query_vectors.shape[1])
        graph = HNSWGraph(
            vectors, shard["degree"][0].as_py(), flatten(shard["neighbours"])
        )
        query_ids, results = to_numpy(block["vec_id"]), []
        for start in range(0, len(query_vectors), INSERT_BATCH_SIZE):
            batch = slice(start, start + INSERT_BATCH_SIZE)
            results.append(
                _select_top_k_ids(
                    shard, query_ids[batch], *search_fn(graph, query_vectors[batch]), k
                )
            )
        return pa.concat_tables(results)

    blocks, block_counts = _partition_vectors(queries, block_rows)
    shard_counts = index.groupBy("dimension").agg((F.max("shard") + 1).alias("parts"))
    shards = _replicate_per_partition(index, block_counts, "part")
    blocks = _replicate_per_partition(blocks, materialize(shard_counts), "shard")
    key_columns = ["dimension", "shard", "part"]
    cogrouped = shards.groupBy(*key_columns).cogroup(blocks.groupBy(*key_columns))
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    merged = top_n_per_group(shard_results, ["query_id"], ["score", "vec_id"], k)
    return merged.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _replicate_per_partition(
    df: DataFrame, partition_counts: DataFrame, output_col: str
) -> DataFrame:
    """Replicate each row per partition of its dimension, with the partition id in ``output_col``."""
    joined = lookup_join(df, partition_counts, "dimension", "inner")
    return joined.withColumn(
        output_col, F.expr("explode(sequence(0, parts - 1))")
    ).drop("parts")


def _brute_force_knn(
    graph: HNSWGraph, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = np.stack(
        [((graph.vectors - query) ** 2).sum(axis=1) for query in queries]
    )
    nodes = np.argsort(sq_distances)
    return nodes, np.take_along_axis(sq_distances, nodes, axis=1)


def _select_top_k_ids(
    shard: pa.Table,
    query_ids: np.ndarray,
    nodes: np.ndarray,
    sq_distances: np.ndarray,
    k: int,
) -> pa.Table:
    """Expand each query's nodes (nearest first) to the shard's top ``k`` ids, excluding its own."""
    distances = np.sqrt(sq_distances)
    id_counts = flatten(shard["copies"])
    distance_cutoff = distances[:, min(k, nodes.shape[1] - 1), None]
    rows, cols = np.nonzero((distances <= distance_cutoff) & (nodes >= 0))
    nodes = nodes[rows, cols]
    capped_counts = np.minimum(id_counts[nodes], k + 1)
    ids = flatten(shard["ids"])[
        concat_ranges(lengths_to_offsets(id_counts)[nodes], capped_counts)
    ]
    pair_query_ids = np.repeat(query_ids[rows], capped_counts)
    scores = np.repeat(distances[rows, cols], capped_counts)
    order = np.lexsort((ids, scores, pair_query_ids))
    order = order[ids[order] != pair_query_ids[order]]
    top_k_idx = order[positions_in_rows(run_offsets(pair_query_ids[order])) < k]
    return pa.table(
        [pair_query_ids[top_k_idx], ids[top_k_idx], scores[top_k_idx]],
        SEARCH_RESULT_SCHEMA,
    )
