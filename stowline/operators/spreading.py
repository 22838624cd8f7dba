"""Assign copies of items to bins, with at most one copy of an item per bin."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all
from stowline.operators.ordered import (
    count_before,
    with_grouped_running_aggregates,
    sum_before,
)
from stowline.operators.packing import with_remaining_capacity
from stowline.scratch import materialize, materialize_all

# Copies target this top fraction of their eligible bins by free capacity, where rejections are rare.
TOP_CAPACITY_FRACTION = 0.25
POOL_ITEM_KEY = ["pool", "item_id"]


def distribute_copies(
    copies: DataFrame, bins: DataFrame, occupied: DataFrame
) -> DataFrame:
    """Return the ``copies (item_id, copy_id, size)`` that can be placed, each with its ``bin_id``.

    ``bins`` has ``bin_id`` and ``room``; ``occupied`` lists the existing ``(item_id, bin_id)``
    placements. No bin exceeds its capacity, and a copy stays unassigned only if every bin ends up
    either containing its item or lacking the capacity for it.

    In each pass, every pending copy is proposed to one eligible bin, and each bin accepts
    proposals, smallest first, up to its capacity.
    """
    copies, bins = (df.withColumn("pool", F.lit(0)) for df in (copies, bins))
    assignments = []
    for seed in count():
        proposals = with_capacity_check(
            pick_eligible_bins(copies, bins, occupied, seed)
        )
        assignments.append(
            proposals.filter("fits").select("item_id", "copy_id", "size", "bin_id")
        )
        copies = proposals.filter("NOT fits").select(*copies.columns)
        if copies.isEmpty():
            return union_all(assignments)
        occupied = occupied.unionByName(assignments[-1].select("item_id", "bin_id"))
        bins, occupied = materialize_all(
            with_remaining_capacity(bins, assignments[-1]),
            lookup_join(
                occupied, copies.select("item_id").distinct(), "item_id", "left_semi"
            ),
        )


def with_capacity_check(proposals: DataFrame) -> DataFrame:
    """Add ``fits``: whether each proposal fits its bin's ``room`` after the smaller proposals."""
    cumulative = with_grouped_running_aggregates(
        proposals, ["bin_id"], ["size", "item_id"], ahead=sum_before("size")
    )
    return materialize(
        cumulative.withColumn("fits", F.expr("ahead + size <= room")).drop("ahead")
    )


def pick_eligible_bins(
    copies: DataFrame, bins: DataFrame, occupied: DataFrame, seed: int
) -> DataFrame:
    """Pick a ``bin_id`` in each copy's ``pool`` that has enough ``room`` and no copy of its item.

    Copies of the same item get distinct bins within a pool, and copies left without a bin are
    dropped. Bins are selected by rank to avoid a cross join of copies and bins.
    """
    items = copies.groupBy(*POOL_ITEM_KEY, "size").agg(F.count("*").alias("copies"))
    ranked_bins, items = _rank_bins_by_capacity(bins, items)
    excluded_bins = lookup_join(occupied, items, "item_id", "inner")
    excluded_bins = lookup_join(
        excluded_bins, ranked_bins, ["pool", "bin_id"], "inner", "rank < fitting"
    )

    # Index each item's copies from 0, and likewise the bins that have capacity but already hold it.
    entries = _union_with_copy_flag(
        copies.select(*POOL_ITEM_KEY, F.col("copy_id").alias("id")),
        excluded_bins.select(*POOL_ITEM_KEY, F.col("rank").alias("id")),
    )
    entries = with_grouped_running_aggregates(
        entries, [*POOL_ITEM_KEY, "is_copy"], ["id"], index=count_before()
    )
    excluded_bins = entries.filter("NOT is_copy").withColumn(
        "open_before", F.col("id") - F.col("index")
    )
    items = items.join(
        excluded_bins.groupBy(*POOL_ITEM_KEY).count(), POOL_ITEM_KEY, "left"
    )
    items = items.withColumn("open", F.col("fitting") - F.zeroifnull("count"))
    candidate_count = F.least(
        "open", F.greatest("copies", F.ceil(F.col("open") * TOP_CAPACITY_FRACTION))
    )
    eligible_index = (
        F.pmod(F.xxhash64(F.lit(seed), "item_id"), candidate_count) + F.col("index")
    ) % candidate_count
    proposals = lookup_join(entries.filter("is_copy"), items, POOL_ITEM_KEY).filter(
        "index < open"
    )
    proposals = proposals.select(
        *POOL_ITEM_KEY, "id", "size", eligible_index.alias("open_before")
    )

    # The rank of the n-th eligible bin is n plus the number of excluded bins before it.
    combined = _union_with_copy_flag(
        proposals, excluded_bins.select(*POOL_ITEM_KEY, "id", "open_before")
    )
    excluded_before = sum_before((~F.col("is_copy")).cast("long"))
    combined = with_grouped_running_aggregates(
        combined,
        POOL_ITEM_KEY,
        ["open_before", "is_copy", "id"],
        skipped=excluded_before,
    )
    selected_ranks = combined.filter("is_copy").selectExpr(
        *POOL_ITEM_KEY, "id AS copy_id", "size", "open_before + skipped AS rank"
    )
    return lookup_join(selected_ranks, ranked_bins, ["pool", "rank"], "inner").drop(
        "rank"
    )


def _union_with_copy_flag(copies: DataFrame, excluded_bins: DataFrame) -> DataFrame:
    return union_all(
        [
            copies.withColumn("is_copy", F.lit(True)),
            excluded_bins.withColumn("is_copy", F.lit(False)),
        ]
    )


def _rank_bins_by_capacity(
    bins: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rank the bins of each pool by descending capacity and count those that fit each item.

    Returns the bins with a zero-based ``rank`` and the items with their ``fitting`` bin count.
    """
    combined = union_all(
        [
            bins.selectExpr(
                "pool", "-room AS point", "false AS is_item", "bin_id AS id"
            ),
            items.selectExpr(
                "pool", "-size point", "true AS is_item", "item_id AS id", "copies"
            ),
        ]
    )
    bins_before = sum_before((~F.col("is_item")).cast("long"))
    combined = materialize(
        with_grouped_running_aggregates(
            combined, ["pool"], ["point", "is_item", "id"], roomier=bins_before
        )
    )
    return (
        combined.filter("NOT is_item").selectExpr(
            "pool", "id bin_id", "-point room", "roomier rank"
        ),
        combined.filter("is_item").selectExpr(
            "pool", "id AS item_id", "-point AS size", "copies", "roomier AS fitting"
        ),
    )
