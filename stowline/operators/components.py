"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join
from stowline.operators.kernels import label_components
from stowline.scratch import materialize
from stowline.session import get_group_row_limit


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of ``edges`` (two long columns) to its ``component``'s minimum node ID.

    Each iteration merges every node into its lowest-hash neighbour. This shrinks any graph,
    including long paths, by a constant factor, and needs only a per-node minimum, so high-degree
    nodes add no extra cost. Once the remaining graph fits in a single task, it is labelled there.
    Nodes without an edge to another node are omitted.
    """
    edges = materialize(edges.toDF("a", "b").filter(F.col("a") != F.col("b")))
    parent_maps = []
    while True:
        parent_maps.append(
            materialize(_min_hash_neighbours(edges, seed=len(parent_maps)))
        )
        edges = materialize(_contract_edges(edges, parent_maps[-1]))
        if edges.count() <= get_group_row_limit(edges.sparkSession):
            break
    roots = edges.repartition(1).mapInArrow(label_components, "node long, parent long")
    for parent_map in reversed(parent_maps):
        resolved = lookup_join(parent_map, roots.toDF("parent", "root"), "parent")
        roots = materialize(
            resolved.select("node", F.coalesce("root", "parent").alias("parent"))
        )
    component_ids = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, "parent").drop("parent")


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID of ``node_col`` as ``output_col``. Isolated nodes use their own ID."""
    labelled = lookup_join(df, components.toDF(node_col, output_col), node_col)
    return labelled.withColumn(output_col, F.coalesce(output_col, node_col))


def build_star_edges(
    df: DataFrame, group_keys: Sequence[str], node_col: str
) -> DataFrame:
    """Connect the nodes of each multi-row group with one edge per row to its minimum node."""
    hubs = df.groupBy(*group_keys).agg(
        F.min(node_col).alias("b"), F.count("*").alias("_nodes")
    )
    joined = lookup_join(df, hubs.filter("_nodes > 1"), group_keys, "inner")
    return joined.select(F.col(node_col).alias("a"), "b")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priority_a, priority_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    min_endpoint = F.least(
        F.struct(priority_a.alias("priority"), F.col("a").alias("node")),
        F.struct(priority_b.alias("priority"), F.col("b").alias("node")),
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("parent"))


def _contract_edges(edges: DataFrame, parent_map: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges.

    Most edges of a high-degree node become duplicates once the first endpoint is relabelled, so
    they are deduplicated before the second join.
    """

    def relabel(df: DataFrame, endpoint: str) -> DataFrame:
        df = lookup_join(df, parent_map.toDF(endpoint, "parent"), endpoint)
        return df.withColumn(endpoint, F.col("parent")).drop("parent")

    contracted = relabel(relabel(edges, "a").distinct(), "b").filter("a != b")
    return contracted.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
