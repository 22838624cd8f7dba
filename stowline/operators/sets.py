"""Equality, containment and similarity joins on sets stored as rows ``(set_id, element)``.

Sets are never collected into arrays, and no join pairs up all sets containing a frequent element.
Identical sets are first deduplicated to one representative (``leader``), and candidates are joined
only on their rarest elements (the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). Where
even those are frequent, a per-set bitmap prunes most pairs during the join, before they are
shuffled (the bitmap filter of Sandes, Teodoro and Melo, 2020). All results are exact.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all
from stowline.operators.ordered import count_before, with_grouped_running_aggregates
from stowline.operators.pairs import tiled_join
from stowline.scratch import materialize


def to_set_members(df: DataFrame, set_id_column: str, element_column: str) -> DataFrame:
    return df.select(
        F.col(set_id_column).alias("set_id"), F.col(element_column).alias("element")
    )


def group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each ``set_id`` with its ``set_size``, ``bitmap``, ``leader`` and ``equals``.

    ``leader`` is the lowest id among identical sets and ``equals`` is their count, both including
    the set itself. Sets are grouped by a sum of element hashes and then verified against their
    leader; a hash collision triggers a retry with a new seed. Each element sets one of the 64 bits
    in ``bitmap``.
    """
    bitmap = F.expr("bit_or(shiftleft(1L, pmod(hash(element), 64)))")
    for seed in count():
        digest = F.sum(F.xxhash64(F.lit(seed), "element").cast("decimal(20,0)"))
        sets = members.groupBy("set_id").agg(
            F.count("*").alias("set_size"),
            digest.alias("digest"),
            bitmap.alias("bitmap"),
        )
        groups = sets.groupBy("set_size", "digest").agg(
            F.min("set_id").alias("leader"), F.count("*").alias("equals")
        )
        sets = materialize(
            lookup_join(sets, groups, ["set_size", "digest"]).drop("digest")
        )
        duplicate_members = lookup_join(
            members, sets.filter("set_id != leader"), "set_id", "inner"
        )
        leader_members = members.withColumnRenamed("set_id", "leader")
        if duplicate_members.join(
            leader_members, ["leader", "element"], "left_anti"
        ).isEmpty():
            return sets


def with_shared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``shared``, the intersection size, to distinct pairs ``(set_id, other_id)``.

    Each pair is expanded to the elements of ``set_id``, which are then looked up in ``other_id``.
    """
    members = members.select("set_id", "element")
    pair_elements = lookup_join(members, pairs, "set_id", "inner")
    shared_elements = pair_elements.join(
        members.toDF("other_id", "element"), ["other_id", "element"], "left_semi"
    )
    return shared_elements.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))


def with_frequency(members: DataFrame, reference_members: DataFrame) -> DataFrame:
    """Add each element's ``frequency`` in ``reference_members``, dropping elements absent there."""
    frequencies = reference_members.groupBy("element").agg(
        F.count("*").alias("frequency")
    )
    return lookup_join(members, frequencies, "element", "inner")


def with_frequency_rank(members: DataFrame) -> DataFrame:
    """Add ``commoner``, the element's zero-based rank within its set by descending frequency.

    Among any ``n`` elements that a set shares, one has a ``commoner`` of at least ``n - 1``.
    """
    members = members.withColumn("_rarity", -F.col("frequency"))
    ranked = with_grouped_running_aggregates(
        members, ["set_id"], ["_rarity", "element"], commoner=count_before()
    )
    return ranked.drop("_rarity")


def _as_other_side(members: DataFrame) -> DataFrame:
    other_members = members.select("element", "set_id", "set_size", "bitmap")
    return other_members.toDF("element", "other_id", "other_size", "other_bitmap")


def _representative_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    leaders = sets.filter("set_id = leader").select("set_id", "set_size", "bitmap")
    leader_members = lookup_join(members, leaders, "set_id", "inner")
    return with_frequency(leader_members, leader_members).filter("frequency > 1")


def find_contained_sets(members: DataFrame) -> DataFrame:
    """Return sets contained in another, with ``set_size``, ``containers`` and ``lowest_container``."""
    sets = group_identical_sets(members)
    shared_members = materialize(_representative_members(members, sets))
    rarest_elements = (
        shared_members.groupBy("set_id", "set_size", "bitmap")
        .agg(
            F.min(F.struct("frequency", "element")).alias("rarest"),
            F.count("*").alias("found"),
        )
        .filter("found = set_size")
        .select("set_id", "set_size", "bitmap", "rarest.element")
    )
    may_contain = "other_size > set_size AND (bitmap & other_bitmap) = bitmap"
    candidates = tiled_join(
        rarest_elements, _as_other_side(shared_members), ["element"]
    ).filter(may_contain)
    pairs = with_shared(
        candidates.select("set_id", "set_size", "other_id"), shared_members
    )
    identical_counts = sets.select(F.col("set_id").alias("other_id"), "equals")
    superset_stats = (
        lookup_join(pairs.filter("shared = set_size"), identical_counts, "other_id")
        .groupBy(F.col("set_id").alias("leader"))
        .agg(F.sum("equals").alias("larger"), F.min("other_id").alias("lowest_larger"))
    )
    first_duplicates = (
        sets.filter("set_id != leader")
        .groupBy("leader")
        .agg(F.min("set_id").alias("next"))
    )
    lowest_identical_id = F.when(
        F.col("set_id") == F.col("leader"), F.col("next")
    ).otherwise(F.col("leader"))
    return (
        lookup_join(
            sets,
            superset_stats.join(first_duplicates, "leader", "full"),
            "leader",
            "inner",
        )
        .withColumn("containers", F.col("equals") - 1 + F.zeroifnull("larger"))
        .withColumn("lowest_container", F.least(lowest_identical_id, "lowest_larger"))
        .select("set_id", "set_size", "containers", "lowest_container")
    )


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``set_id < other_id`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``shared`` is the size of their intersection.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1")
    sets = group_identical_sets(members)
    ranked = materialize(with_frequency_rank(_representative_members(members, sets)))
    size = F.col("set_size")
    other_size = F.col("other_size")
    shared = F.col("shared")

    def filter_to_prefix(min_overlap_ratio: float) -> DataFrame:
        """Keep each set's prefix, with a tolerance so rounding cannot drop a pair at the threshold."""
        return ranked.filter(
            F.col("commoner") + 1 >= size * min_overlap_ratio * (1 - 1e-12)
        )

    # The smaller set of a similar pair must share a greater fraction of its elements.
    smaller_prefix = filter_to_prefix(2 * threshold / (1 + threshold)).drop(
        "frequency", "commoner"
    )
    # Each bit set in only one bitmap implies at least one element found in only one set.
    min_unshared = F.bit_count(F.col("bitmap").bitwiseXOR(F.col("other_bitmap")))
    candidates = (
        tiled_join(
            smaller_prefix, _as_other_side(filter_to_prefix(threshold)), ["element"]
        )
        .filter(
            (size < other_size)
            | ((size == other_size) & (F.col("set_id") < F.col("other_id")))
        )
        .filter(size / other_size >= threshold)
        .filter(
            (size + other_size - min_unshared) / (size + other_size + min_unshared)
            >= threshold
        )
        .select("set_id", "set_size", "other_id", "other_size")
        .distinct()
    )
    similar_pairs = (
        with_shared(candidates, ranked)
        .withColumn("similarity", shared / (size + other_size - shared))
        .filter(F.col("similarity") >= threshold)
        .select("set_id", "other_id", "shared", "similarity")
    )
    duplicated_leaders = sets.filter("set_id = leader AND equals > 1")
    identical_pairs = duplicated_leaders.select("set_id", "leader", size, F.lit(1.0))
    leader_pairs = union_all(
        df.toDF("leader", "other_leader", "shared", "similarity")
        for df in (similar_pairs, identical_pairs)
    )
    return _expand_to_identical_sets(
        materialize(leader_pairs), sets.select("leader", "set_id")
    )


def _expand_to_identical_sets(
    leader_pairs: DataFrame, leader_mapping: DataFrame
) -> DataFrame:
    left_expanded = materialize(tiled_join(leader_pairs, leader_mapping, ["leader"]))
    pairs = tiled_join(
        left_expanded, leader_mapping.toDF("other_leader", "other_id"), ["other_leader"]
    )
    return pairs.filter("leader != other_leader OR set_id < other_id").select(
        F.least("set_id", "other_id").alias("set_id"),
        F.greatest("set_id", "other_id").alias("other_id"),
        "shared",
        "similarity",
    )
