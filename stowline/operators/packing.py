"""Pack items into the cheapest bins with enough capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import union_all
from stowline.operators.kernels import fill_in_order
from stowline.operators.ordered import (
    as_single_group,
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
    sum_before,
)
from stowline.scratch import AppendableScratchTable, materialize, materialize_all
from stowline.session import get_group_row_limit

# Offsets into the cumulative capacity of all bins can overflow a 64-bit integer.
POSITION_TYPE = "decimal(26,0)"


def pack_into_cheapest_bins(items: DataFrame, bins: DataFrame) -> DataFrame:
    """Return ``(item_id, bin_id)`` for ``items (item_id, size)`` and ``bins (bin_id, room, price)``.

    No bin exceeds its capacity. In the result, no assigned item fits the remaining capacity of a
    cheaper bin, and no unassigned item fits the remaining capacity of any bin.

    Each pass uses two running sums to align the items, smallest first, with the bins, cheapest
    first. At most one item per bin overflows, and no earlier bin has capacity for an assigned item,
    so every assignment is final. The pass repeats on the overflow as long as it halves the number
    of pending items. That stops once they are larger than most of the bins they span, and the
    remainder is then assigned sequentially with next-fit.
    """
    cheapest_bin_id = bins.agg(F.min(F.struct("price", "bin_id"))["bin_id"]).scalar()
    assignments = [
        items.filter("size = 0")
        .select("item_id", cheapest_bin_id.alias("bin_id"))
        .dropna()
    ]
    items = items.filter("size > 0")
    bins = bins.filter("room > 0")
    input_count = items.count()
    while True:
        placements = materialize(_lay_along(items, bins))
        assignments.append(placements.filter("fits").select("item_id", "bin_id"))
        items = placements.filter("NOT fits").select("item_id", "size")
        pending_count, min_size = items.agg(F.count("*"), F.min("size")).first()
        if not pending_count:
            return union_all(assignments)
        bins = materialize(
            with_remaining_capacity(bins, placements.filter("fits")).filter(
                F.col("room") >= min_size
            )
        )
        if 2 * pending_count > input_count:
            return union_all([*assignments, _assign_next_fit(items, bins)])
        input_count = pending_count


def with_remaining_capacity(bins: DataFrame, assignments: DataFrame) -> DataFrame:
    """Subtract the total ``size`` of each bin's ``assignments`` from its ``room``."""
    usage = assignments.groupBy("bin_id").agg(F.sum("size").alias("_used"))
    remaining = F.col("room") - F.zeroifnull("_used")
    return (
        bins.join(usage, "bin_id", "left").withColumn("room", remaining).drop("_used")
    )


def _assign_next_fit(items: DataFrame, bins: DataFrame) -> DataFrame:
    """Assign each item, smallest first, to the cheapest bin with enough remaining capacity.

    A bin that is too small for one item is too small for all later ones, so no backtracking is
    needed. Each iteration reads a bounded batch of items and of bins, and exhausts one of the two.
    """
    batch_size = get_group_row_limit(items.sparkSession)
    items, bins = materialize_all(
        with_running_aggregates(items, ["size", "item_id"], rank=count_before()),
        with_running_aggregates(bins, ["price", "bin_id"], rank=count_before()).select(
            "bin_id", "room", "rank"
        ),
    )
    item_count = items.count()
    bin_count = bins.count()
    assignments = AppendableScratchTable()
    next_item = 0
    next_bin = 0
    rank = F.col("rank")
    capacity = F.col("room")
    while True:
        bin_batch = bins.filter(
            rank.between(next_bin, next_bin + batch_size - 1)
        ).withColumn("room", capacity)
        batch = union_all(
            [
                items.filter(rank.between(next_item, next_item + batch_size - 1)),
                bin_batch,
            ]
        )
        output_schema = batch.select("item_id", "bin_id", "rank", "room").schema
        sorted_batch = batch.repartition(1).sortWithinPartitions("rank")
        batch_assignments = assignments.add(
            sorted_batch.mapInArrow(fill_in_order, output_schema)
        )
        last_bin_expr = F.max_by(
            F.struct("rank", "room"), F.struct(rank, -F.col("room"))
        )
        assigned_count, last_bin = batch_assignments.agg(
            F.count("*"), last_bin_expr
        ).first()
        next_item += assigned_count
        if assigned_count == batch_size:
            next_bin = last_bin.rank
            capacity = F.when(rank == next_bin, last_bin.room).otherwise(F.col("room"))
        else:
            next_bin += batch_size
        if next_item >= item_count or next_bin >= bin_count:
            return assignments.read().select("item_id", "bin_id")


def _lay_along(items: DataFrame, bins: DataFrame) -> DataFrame:
    """Return the bin each item starts in, and whether it ``fits`` after that bin's earlier items."""
    bins = with_running_aggregates(
        bins, ["price", "bin_id"], start=sum_before(F.col("room").cast(POSITION_TYPE))
    )
    bins = materialize(
        bins.select("bin_id", "room", "start", F.lit(False).alias("is_item"))
    )
    combined, groups = as_single_group(
        union_all([_with_start_position(items, bins), bins]), ["start", "is_item"]
    )
    combined = groups.scan_stored(
        combined, laid=sum_before(F.col("size").cast(POSITION_TYPE))
    )
    bin_start = F.when(~F.col("is_item"), F.struct("start", "bin_id", "room", "laid"))
    placements = groups.scan(combined, bin=max_before(bin_start)).filter("is_item")
    fits = F.col("laid") + F.col("size") - F.col("bin.laid") <= F.col("bin.room")
    return placements.select("item_id", "size", "bin.bin_id", fits.alias("fits"))


def _with_start_position(items: DataFrame, bins: DataFrame) -> DataFrame:
    """Add each item's ``start`` offset into the cumulative bin capacity.

    This is the end of the previous item or the start of the first large enough bin, whichever is
    later. Items too large for every bin are dropped.
    """
    bin_offsets = bins.groupBy(F.col("room").alias("size")).agg(
        F.min("start").alias("offer")
    )
    combined = union_all([items, bin_offsets]).withColumn(
        "is_offer", F.col("offer").isNotNull()
    )
    combined, groups = as_single_group(combined, ["size", "is_offer", "item_id"])
    item_size = F.when(~F.col("is_offer"), F.col("size").cast(POSITION_TYPE))
    combined = groups.scan_stored(
        combined, laid=sum_before(item_size), earliest=min_after("offer")
    )
    skipped_capacity = F.col("earliest") - F.col("laid")
    placeable = combined.filter("NOT is_offer AND earliest IS NOT NULL")
    placeable = groups.scan(placeable, skipped_before=max_before(skipped_capacity))
    start = F.col("laid") + F.greatest(skipped_capacity, "skipped_before")
    return placeable.select(
        "item_id", "size", start.alias("start"), F.lit(True).alias("is_item")
    )
