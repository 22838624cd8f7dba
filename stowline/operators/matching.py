"""Greedy bipartite matching in arrival order, where each request needs two exclusive keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.components import connected_components, with_component
from stowline.operators.frames import lookup_join, union_all
from stowline.operators.kernels import match_in_order
from stowline.operators.ordered import SLICE_COLUMN, OrderedGroups
from stowline.scratch import materialize
from stowline.session import get_group_row_limit


def greedy_matching(
    requests: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]
) -> DataFrame:
    """Return the ``seq`` of each request that shares neither key with an earlier *accepted* one.

    A request that is the earliest for both keys is accepted immediately and conflicting requests
    are dropped, which resolves most requests and nearly every hot key. The rest form dependency
    chains, in which each decision depends on the previous one. These are processed sequentially,
    one bounded slice of each chain per iteration.
    """
    for side, keys in (("left", left_keys), ("right", right_keys)):
        min_seqs = requests.groupBy(*keys).agg(F.min("seq").alias(side))
        requests = lookup_join(requests, min_seqs, keys)
    edges = materialize(requests.select("seq", "left", "right"))
    accepted_dfs = [edges.filter("seq = left AND seq = right")]
    pending = _remove_conflicting_edges(edges, accepted_dfs[0])
    num_remaining = edges.count()
    if num_remaining > get_group_row_limit(edges.sparkSession):
        pending = materialize(pending)
        num_remaining = pending.count()
    if num_remaining > get_group_row_limit(edges.sparkSession):
        pending = materialize(_with_chain_id(pending))
    while num_remaining > get_group_row_limit(edges.sparkSession):
        chains = OrderedGroups.plan(pending, ["chain"], ["seq"], num_remaining)
        first_slices = (
            chains.label(pending).filter(F.col(SLICE_COLUMN) == 0).repartition("chain")
        )
        accepted_dfs.append(materialize(_walk(first_slices)))
        pending = materialize(_remove_conflicting_edges(pending, accepted_dfs[-1]))
        num_remaining = pending.count()
    if num_remaining:
        accepted_dfs.append(_walk(pending.repartition(1)))
    return materialize(union_all(df.select("seq") for df in accepted_dfs))


def _remove_conflicting_edges(edges: DataFrame, accepted: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = lookup_join(edges, accepted.select(side), side, "left_anti")
    return edges


def _with_chain_id(edges: DataFrame) -> DataFrame:
    """Add each edge's connected component ID as ``chain``.

    Left and right endpoint IDs may collide. That merges two chains, which is harmless.
    """
    components = connected_components(edges.select("left", "right"))
    return with_component(edges, "left", components, "chain")


def _walk(edges: DataFrame) -> DataFrame:
    sorted_df = edges.sortWithinPartitions("seq").select("seq", "left", "right")
    return sorted_df.mapInArrow(match_in_order, sorted_df.schema)
