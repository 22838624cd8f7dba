"""Find sets that contain at least half of another set. Sets are rows ``(set_id, element)``.

Identical sets are deduplicated first, and candidates are joined only on signatures: shared subsets
of their rare elements. The sets containing a signature are checked in batches, which avoids an
all-pairs comparison within large groups of similar sets. All results are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators import search
from stowline.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from stowline.operators.frames import lookup_join, union_all
from stowline.operators.pairs import tiled_join
from stowline.operators.subsets import SIGNATURE_COLUMNS, SubsetIndex
from stowline.scratch import materialize, materialize_all


def find_half_overlap_matches(
    members: DataFrame, max_matches: int, query_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``(set_id, others)``: the lowest ids of other sets containing at least half of a set.

    Each list has at most ``max_matches`` ids. ``query_ids`` restricts both the result and the
    computation to the given distinct ``set_id`` values. A set without matches has an empty list or
    no row.
    """
    if query_ids is not None:
        query_elements = (
            lookup_join(members, query_ids, "set_id", "left_semi")
            .select("element")
            .distinct()
        )
        members = materialize(
            lookup_join(members, query_elements, "element", "left_semi")
        )
    index = SubsetIndex.of(members, equals_kept=max_matches + 1)
    (queries, candidates), duplicates = index.meetings(), index.followers
    if query_ids is not None:
        duplicates = duplicates.join(query_ids, "set_id", "left_semi")
        search_ids = query_ids.union(duplicates.select("leader").distinct())
        queries = lookup_join(queries, search_ids, "set_id", "left_semi")
    matches = search.OverlapSearch(
        queries, candidates, SIGNATURE_COLUMNS, index.proven, max_matches + 1
    ).lowest_matches()
    matches = union_all(
        [
            matches,
            lookup_join(
                duplicates, matches.toDF("leader", "others"), "leader", "inner"
            ),
        ]
    )
    if query_ids is not None:
        matches = matches.join(query_ids, "set_id", "left_semi")
    other_ids = F.slice(F.array_remove("others", F.col("set_id")), 1, max_matches)
    matches = matches.select("set_id", other_ids.alias("others"))
    spark = members.sparkSession
    return matches if matches.sparkSession is spark else materialize(matches, spark)


def half_overlap_groups(members: DataFrame) -> DataFrame:
    """Return ``(set_id, group_id)``, the connected components of the overlap graph.

    Two sets are connected if each contains at least half of the other.
    """
    index = SubsetIndex.of(members, equals_kept=1)
    larger, smaller = index.meetings(larger_holders=False)
    # Sets that share a signature of at least half their size match without verification.
    certain_edges = build_star_edges(
        smaller.filter("is_certain"), SIGNATURE_COLUMNS, "other_id"
    )
    edges = certain_edges.union(index.followers)

    larger, smaller = (df.filter("NOT is_certain") for df in (larger, smaller))
    signature_counts = (
        union_all([larger, smaller])
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(F.count("set_id").alias("crowd"), F.count("other_id").alias("others"))
    )
    # In random order, a few sets connect a large component early, so its other pairs are skipped.
    larger = lookup_join(
        larger, signature_counts.filter("others > 0"), SIGNATURE_COLUMNS, "inner"
    )
    larger = larger.withColumn("depth", F.pmod(F.xxhash64("set_id"), F.col("crowd")))
    larger, smaller = materialize_all(
        larger.drop("crowd", "others", "is_certain"), smaller
    )
    max_depth = larger.agg(F.max("depth")).first()[0] or 0
    start = 0
    stop = search.FIRST_DEPTH
    components = None
    while start <= max_depth:
        batch = larger.filter(F.col("depth").between(start, stop - 1))
        candidates = _find_cross_group_matches(smaller, batch, components)
        candidates = candidates.filter("other_size <= set_size AND reach >= needed")
        verified_edges = index.proven(
            candidates.select("set_id", "other_id", "needed").distinct()
        )
        edges = components = materialize(
            connected_components(edges.union(verified_edges.drop("needed")))
        )
        start, stop = stop, stop * search.DEPTH_GROWTH
    return with_component(
        members.select("set_id").distinct(), "set_id", components, "group_id"
    )


def _find_cross_group_matches(
    other_sets: DataFrame, batch: DataFrame, components: DataFrame | None
) -> DataFrame:
    """Join ``batch`` to ``other_sets`` on signature, skipping pairs in the same component.

    The first batch has no components yet and few sets per signature, so a lookup join suffices.
    """
    if components is None:
        return lookup_join(other_sets, batch, SIGNATURE_COLUMNS, "inner").filter(
            "set_id != other_id"
        )
    other_sets = with_component(other_sets, "other_id", components, "other_group")
    batch = materialize(with_component(batch, "set_id", components, "group"))
    batch_groups = batch.select(*SIGNATURE_COLUMNS, "group").distinct()
    cross_group = tiled_join(other_sets, batch_groups, SIGNATURE_COLUMNS).filter(
        "group != other_group"
    )
    return tiled_join(materialize(cross_group), batch, [*SIGNATURE_COLUMNS, "group"])
