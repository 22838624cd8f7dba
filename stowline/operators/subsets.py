"""Subset signatures that match a set to all sets containing half of it, with few false positives.

Two sets with ``h`` elements in common share their ``k`` rarest common elements, which lie in the
prefix of each set that excludes its ``h - k`` most frequent elements. Each set therefore enumerates
the ``k``-subsets of that prefix, with ``k`` as large as both set sizes allow (Deng, Tao and Li,
SIGMOD 2018). When ``k`` equals ``h``, a shared subset guarantees the overlap. Only *wide* sets use
single-element signatures, and they are never collected into an array.
"""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.operators import search
from stowline.operators.frames import lookup_join, union_all, top_n_per_group
from stowline.operators.sets import with_frequency, with_shared
from stowline.scratch import materialize, materialize_all
from stowline.session import (
    run_concurrently,
    get_shuffle_partitions,
    session_with_min_partitions,
)

# Maximum set size -> subset length, chosen so that a set enumerates at most 1,140 subsets.
SUBSET_LENGTHS = {12: 4, 20: 3, 48: 2}
SUBSET_COLUMNS = [f"element_{index}" for index in range(max(SUBSET_LENGTHS.values()))]
SIGNATURE_COLUMNS = [*SUBSET_COLUMNS, "pool"]
# Up to this size, every half of a set is one of its enumerated subsets.
MAX_SMALL_SET_SIZE = 2 * len(SUBSET_COLUMNS)
MIN_WIDE_SET_SIZE = max(SUBSET_LENGTHS) + 1
HALF_SIZE_EXPR = "(set_size + 1) DIV 2"
# Each task enumerates and sorts the subsets of about this many members, regardless of input size.
MEMBERS_PER_TASK = 200_000


@dataclass(frozen=True)
class SubsetIndex:
    """An index for overlap joins on sets stored as ``(set_id, element)`` rows.

    ``listed`` contains the non-wide sets, with their ``elements`` sorted rarest first.
    ``followers`` maps each duplicate set larger than ``MAX_SMALL_SET_SIZE`` to its ``leader``, the
    identical set with the lowest id. ``rare`` contains the members that wide sets probe with. If
    ``is_crowded`` is false, there are few enough sets larger than ``MAX_SMALL_SET_SIZE`` to search
    in one pass, so deduplication and prefix filtering are skipped.
    """

    members: DataFrame
    listed: DataFrame
    followers: DataFrame
    rare: DataFrame
    sizes: list[int]
    is_crowded: bool

    @classmethod
    def of(cls, members: DataFrame, equals_kept: int) -> SubsetIndex:
        """Build the index from ``members``.

        Among identical sets larger than ``MAX_SMALL_SET_SIZE``, only the ``equals_kept`` lowest ids
        need to be indexed. Large inputs use a separate session with enough shuffle partitions.
        """
        session = session_with_min_partitions(
            members.sparkSession, members.count() // MEMBERS_PER_TASK
        )
        sizes = members.groupBy("set_id").agg(F.count("*").alias("set_size"))
        members = materialize(
            lookup_join(with_frequency(members, members), sizes, "set_id"), session
        )
        size = F.col("set_size")
        histogram = members.groupBy(F.least(size, F.lit(MIN_WIDE_SET_SIZE))).agg(
            F.round(F.sum(1 / size))
        )
        size_counts, listed = run_concurrently(
            members.sparkSession,
            [
                lambda: dict(histogram.collect()),
                lambda: _collect_sets(members.filter(size < MIN_WIDE_SET_SIZE)),
            ],
        )
        followers = listed.select("set_id", "leader").limit(0)
        rare = members.filter(size >= MIN_WIDE_SET_SIZE)
        is_crowded = (
            sum(size_counts[n] for n in size_counts if n > MAX_SMALL_SET_SIZE)
            > search.FIRST_DEPTH
        )
        if is_crowded:
            with_leaders, rare = materialize_all(
                _with_representatives(
                    listed.filter(size > MAX_SMALL_SET_SIZE), equals_kept
                ),
                _select_rarest_half(rare),
            )
            followers = with_leaders.filter("set_id != leader").select(
                "set_id", "leader"
            )
            retained_sets = with_leaders.filter("set_id <= last_kept").drop("last_kept")
            listed = listed.filter(size <= MAX_SMALL_SET_SIZE).unionByName(
                retained_sets
            )
        return cls(members, listed, followers, rare, sorted(size_counts), is_crowded)

    def meetings(self, larger_holders: bool = True) -> tuple[DataFrame, DataFrame]:
        """Return the probe signatures of the leaders and the index signatures of the indexed sets.

        Probe rows have ``set_id``, ``set_size`` and ``needed``. Index rows have ``other_id``,
        ``other_size`` and ``reach``, an upper bound on the overlap with any set for which the
        signature consists of the rarest common elements.
        """
        probe_prefixes = defaultdict(int)
        index_prefixes = defaultdict(int)
        for size, other_size in product(self.sizes, repeat=2):
            min_overlap = (size + 1) // 2
            if min_overlap <= other_size and (larger_holders or other_size <= size):
                preferred_length = min(min_overlap, _max_subset_length(size))
                length = min(preferred_length, _max_subset_length(other_size))
                pool = _SubsetPool(
                    length, length == preferred_length, length == min_overlap
                )
                probe_prefixes[size, pool] = size - min_overlap + length
                index_prefixes[other_size, pool] = max(
                    index_prefixes[other_size, pool], other_size - min_overlap + length
                )
        leaders = self.listed.filter("set_id = leader")
        probe_df = self._signatures(leaders, self.rare, probe_prefixes).drop(
            "holds_seekers", "reach"
        )
        index_df = self._signatures(
            self.listed,
            self.members.filter(f"set_size >= {MIN_WIDE_SET_SIZE}"),
            index_prefixes,
        )
        return (
            probe_df.withColumn("needed", F.expr(HALF_SIZE_EXPR)),
            index_df.withColumnsRenamed(
                {"set_id": "other_id", "set_size": "other_size"}
            ),
        )

    def proven(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct candidate ``pairs`` to those sharing at least ``needed`` elements."""
        # Matches on sets of one or two elements are always exact and need no verification.
        members, listed = (
            df.filter("set_size > 2") for df in (self.members, self.listed)
        )
        if not self.is_crowded:
            return with_shared(pairs, members).filter("shared >= needed").drop("shared")
        arrays = listed.select("set_id", "elements")
        pairs = lookup_join(
            lookup_join(pairs, arrays, "set_id"),
            arrays.toDF("other_id", "held"),
            "other_id",
        )
        overlap = F.array_size(F.array_intersect("elements", "held"))
        pairs = pairs.select("set_id", "other_id", "needed", overlap.alias("shared"))
        if MIN_WIDE_SET_SIZE in self.sizes:
            pairs = materialize(pairs.filter("shared IS NULL OR shared >= needed"))
            unverified_pairs = pairs.filter("shared IS NULL").drop("shared")
            pairs = union_all([pairs, with_shared(unverified_pairs, members)])
        return pairs.filter("shared >= needed").drop("shared")

    @staticmethod
    def _signatures(
        listed: DataFrame, wide_members: DataFrame, prefix_lengths: dict
    ) -> DataFrame:
        """Enumerate the subsets of each set's prefix, given ``prefix_lengths`` by size and pool."""
        pool_specs = [[] for _ in range(MIN_WIDE_SET_SIZE + 1)]
        for (size, pool), prefix_length in prefix_lengths.items():
            pool_spec = {
                "pool": pool.number,
                "prefix": 1 if size == MIN_WIDE_SET_SIZE else prefix_length,
            }
            pool_specs[size].append(pool_spec | pool._asdict())
        pool_schema = "pool int, prefix int, length int, holds_seekers boolean, is_certain boolean"
        pool_specs = F.from_json(
            F.lit(json.dumps(pool_specs)), f"array<array<struct<{pool_schema}>>>"
        )
        sets = union_all(
            [listed, wide_members.withColumn("elements", F.array("element"))]
        )
        df = sets.select(
            "*", F.inline(pool_specs[F.least("set_size", F.lit(MIN_WIDE_SET_SIZE))])
        )
        # Pick elements at increasing positions. Short subsets are padded with their last element.
        df = df.withColumn("place", F.lit(-1))
        for index, name in enumerate(SUBSET_COLUMNS):
            next_positions = f"sequence(place + 1, prefix - length + {index})"
            position = F.explode(
                F.expr(f"if(length > {index}, {next_positions}, array(place))")
            )
            df = df.withColumn("place", position).withColumn(
                name, F.expr("elements[place]")
            )
        df = df.withColumn("reach", F.expr("set_size - (place + 1 - length)"))
        return df.select(
            *SIGNATURE_COLUMNS,
            "is_certain",
            "set_id",
            "set_size",
            "holds_seekers",
            "reach",
        )


class _SubsetPool(NamedTuple):
    """A group of sets that are joined on subsets of the same ``length``.

    ``holds_seekers`` is true unless the length was reduced to match larger sets on the index side.
    """

    length: int
    holds_seekers: bool
    is_certain: bool

    @property
    def number(self) -> int:
        return 4 * self.length + 2 * self.holds_seekers + self.is_certain


def _max_subset_length(size: int) -> int:
    return max(
        (length for max_size, length in SUBSET_LENGTHS.items() if size <= max_size),
        default=1,
    )


def _collect_sets(members: DataFrame) -> DataFrame:
    """Collect each set's elements into an array, rarest first.

    Subset enumeration multiplies the rows, so the sets are repartitioned regardless of byte size.
    """
    repartitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "set_id"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "element")))[
        "element"
    ]
    sets = repartitioned.groupBy("set_id", "set_size").agg(
        rarest_first.alias("elements")
    )
    return materialize(sets).withColumn("leader", F.col("set_id"))


def _with_representatives(sets: DataFrame, max_per_group: int) -> DataFrame:
    lowest_ids = top_n_per_group(sets, ["elements"], ["set_id"], max_per_group).groupBy(
        "elements"
    )
    groups = lowest_ids.agg(
        F.min("set_id").alias("leader"), F.max("set_id").alias("last_kept")
    )
    return lookup_join(sets.drop("leader"), groups, "elements")


def _select_rarest_half(members: DataFrame) -> DataFrame:
    """Keep each set's lowest frequency buckets, just enough to cover more than half of the set."""
    members = members.withColumn("class", F.floor(4 * F.log2("frequency")))
    running_count = F.sum("count").over(Window.partitionBy("set_id").orderBy("class"))
    buckets = (
        members.groupBy("set_id", "class").count().withColumn("so_far", running_count)
    )
    is_rare = f"so_far - count <= set_size - {HALF_SIZE_EXPR}"
    return lookup_join(members, buckets, ["set_id", "class"], "left_semi", is_rare)
