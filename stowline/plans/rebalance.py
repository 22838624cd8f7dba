"""Move copies from nearly full disks to disks with spare capacity.

The plan never relies on space freed by a move, so moves can be applied in any order, or partially.

- Low data movement: a disk offloads either a run of copies that are each smaller than its excess,
  or the smallest single copy that covers the excess, whichever moves less data. A copy that takes
  up most of its disk is not moved, since that would only shift the problem to another disk.
- Low cost and co-location: the copies leaving a disk are first assigned as one batch to the
  cheapest disk that fits them all, so that their files keep sharing as many disks as before.
- Completeness: if the batch move is not allowed or not sufficient, the disk selects again from its
  copies that have an eligible target, until it reaches its target fill level or none can be moved.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import compute_usage_per_disk
from stowline.model import Inventory
from stowline.operators.frames import lookup_join, union_all, top_n_per_group
from stowline.operators.ordered import (
    with_grouped_running_aggregates,
    with_running_aggregates,
    sum_before,
)
from stowline.operators.packing import pack_into_cheapest_bins, with_remaining_capacity
from stowline.operators.spreading import with_capacity_check, pick_eligible_bins
from stowline.scratch import materialize, materialize_all

# In a plan, item_id is the file, copy_id is the source disk and bin_id is the target disk.
COPY_KEY = ["item_id", "copy_id"]
MOVE_COLUMNS = [*COPY_KEY, "size", "bin_id"]


@dataclass(frozen=True)
class RebalancePolicy:
    """Fill thresholds and cost limit for rebalancing.

    A disk filled beyond ``full`` offloads copies until it reaches ``target``, skipping any copy
    that alone would take it below ``floor``. Other disks accept copies up to ``target``, provided
    their unit cost is at most ``price_ratio`` times that of the source disk.
    """

    full: float = 0.9
    target: float = 0.8
    floor: float = 0.5
    price_ratio: float = 2.0

    def __post_init__(self) -> None:
        if not 0 <= self.floor <= self.target <= self.full <= 1:
            raise ValueError(
                "Fill levels must satisfy 0 <= floor <= target <= full <= 1"
            )


def plan_rebalance(
    inventory: Inventory, policy: RebalancePolicy = RebalancePolicy()
) -> DataFrame:
    """Return each move with its ``cost_change`` and both disks' fill before and after all moves."""
    used = F.col("used_space")
    capacity = F.col("capacity")
    disks = inventory.disks.join(
        compute_usage_per_disk(inventory), "disk_id", "left"
    ).fillna(0)
    disks = materialize(
        disks.select(
            "disk_id", "unit_cost", used, (used + F.col("free_space")).alias("capacity")
        )
    )
    target_disks = disks.select(
        "disk_id", F.floor(capacity * policy.target) - used, "unit_cost"
    )
    target_disks = target_disks.toDF("bin_id", "room", "price").filter("room > 0")
    source_disks = disks.filter(used > capacity * policy.full).select(
        F.col("disk_id").alias("copy_id"),
        (used - F.floor(capacity * policy.target)).alias("excess"),
        F.floor(used - capacity * policy.floor).alias("size_limit"),
        F.floor(F.col("unit_cost") * policy.price_ratio).alias("price_limit"),
    )
    occupied = inventory.placements.selectExpr(
        "file_id AS item_id", "disk_id AS bin_id"
    )
    sizes = inventory.files.selectExpr("file_id AS item_id", "file_size AS size")
    copies = lookup_join(
        lookup_join(occupied.toDF(*COPY_KEY), source_disks, "copy_id", "inner"),
        sizes,
        "item_id",
    )
    copies = materialize(copies.filter("size BETWEEN 1 AND size_limit"))

    moves = [_plan_bulk_moves(_select_copies_to_move(copies), target_disks, occupied)]
    moves += _plan_individual_moves(copies, target_disks, occupied, moves[0])
    column_names = "file_id", "from_disk_id", "file_size", "target_disk_id"
    return _with_move_metrics(union_all(moves).toDF(*column_names), disks)


def _select_copies_to_move(copies: DataFrame) -> DataFrame:
    """Select per disk the run of copies or the single copy that covers its excess with less data."""
    size = F.col("size")
    is_small = size < F.col("excess")
    preceding_size = sum_before(F.when(is_small, size))
    copies = copies.withColumn("smaller", -size)
    copies = with_grouped_running_aggregates(
        copies, ["copy_id"], ["smaller", "item_id"], shed=preceding_size
    )
    in_run = is_small & F.expr("shed < excess AND shed + size <= size_limit")
    options = copies.groupBy("copy_id").agg(
        F.zeroifnull(F.sum(F.when(in_run, size))).alias("run"),
        F.min(F.when(~is_small, F.struct("size", "item_id"))).alias("single"),
    )
    use_run = F.expr("single IS NULL OR run BETWEEN excess AND single.size")
    is_selected = F.when(use_run, in_run).otherwise(
        F.col("item_id") == F.col("single.item_id")
    )
    return materialize(lookup_join(copies, options, "copy_id").filter(is_selected))


def _plan_bulk_moves(
    copies: DataFrame, target_disks: DataFrame, occupied: DataFrame
) -> DataFrame:
    """Bin-pack each disk's copies as a single batch, and keep only the allowed moves."""
    batches = copies.groupBy("copy_id").agg(F.sum("size")).toDF("item_id", "size")
    assignments = lookup_join(
        pack_into_cheapest_bins(batches, target_disks), target_disks, "bin_id"
    )
    assignments = assignments.selectExpr("item_id AS copy_id", "bin_id", "price")
    allowed = lookup_join(
        copies, assignments, "copy_id", "inner", "price <= price_limit"
    )
    allowed = allowed.join(occupied, ["item_id", "bin_id"], "left_anti")
    return materialize(_deduplicate_by_target(allowed).select(*MOVE_COLUMNS))


def _plan_individual_moves(
    copies: DataFrame, target_disks: DataFrame, occupied: DataFrame, moved: DataFrame
) -> list[DataFrame]:
    """Plan the moves still needed after ``moved``, using only copies with a candidate target."""
    pools_by_price, pools_by_limit = _build_price_pools(target_disks, copies)
    moves_per_pass = []
    for seed in count():
        all_occupied = occupied.union(moved.select("item_id", "bin_id"))
        occupied, target_disks, copies = materialize_all(
            lookup_join(
                all_occupied,
                copies.select("item_id").distinct(),
                "item_id",
                "left_semi",
            ),
            with_remaining_capacity(target_disks, moved),
            _remaining_movable_copies(copies, moved),
        )
        pooled_copies = lookup_join(copies, pools_by_limit, "price_limit", "inner")
        candidates = pick_eligible_bins(
            pooled_copies,
            lookup_join(target_disks, pools_by_price, "price"),
            occupied,
            seed,
        )
        candidates = top_n_per_group(candidates, COPY_KEY, ["pool"], 1)
        candidates = materialize(
            candidates.select(*COPY_KEY, "bin_id", "room").join(copies, COPY_KEY)
        )
        if candidates.isEmpty():
            return moves_per_pass
        moved = (
            with_capacity_check(
                _deduplicate_by_target(_select_copies_to_move(candidates))
            )
            .filter("fits")
            .select(*MOVE_COLUMNS)
        )
        moves_per_pass.append(moved)


def _remaining_movable_copies(copies: DataFrame, moved: DataFrame) -> DataFrame:
    moved_sizes = moved.groupBy("copy_id").agg(F.sum("size").alias("shed"))
    remaining = lookup_join(
        copies.join(moved, COPY_KEY, "left_anti"), moved_sizes, "copy_id"
    )
    updated_cols = {
        name: F.col(name) - F.zeroifnull("shed") for name in ("excess", "size_limit")
    }
    return (
        remaining.withColumns(updated_cols)
        .drop("shed")
        .filter("excess > 0 AND size <= size_limit")
    )


def _deduplicate_by_target(moves: DataFrame) -> DataFrame:
    return top_n_per_group(moves, ["item_id", "bin_id"], ["copy_id"], 1).drop("rank")


def _build_price_pools(target_disks: DataFrame, copies: DataFrame) -> list[DataFrame]:
    """Map each ``price`` to its pools, and each ``price_limit`` to pools covering prices up to it.

    Prices are numbered in ascending order. As in a Fenwick tree, pool ``n`` ends before price ``n``
    and its length is the lowest set bit of ``n``, so each price or limit maps to logarithmically
    many pools. Among a limit's pools, the lowest-numbered is the cheapest.
    """
    axis = union_all(
        [
            target_disks.selectExpr("price", "0 AS is_limit").distinct(),
            copies.selectExpr("price_limit AS price", "1 AS is_limit").distinct(),
        ]
    )
    axis = materialize(
        with_running_aggregates(
            axis, ["price", "is_limit"], n=sum_before(1 - F.col("is_limit"))
        )
    )
    bits = F.explode(F.sequence(F.lit(0), F.lit(axis.count().bit_length())))
    pools = axis.withColumn("bit", bits).filter("bit_get(n, bit) = is_limit")
    pools = pools.withColumn("pool", F.expr("shiftleft(shiftright(n, bit) | 1, bit)"))
    return [
        pools.filter("is_limit = 0").select("price", "pool"),
        pools.filter("is_limit = 1").selectExpr("price AS price_limit", "pool"),
    ]


def _with_move_metrics(moves: DataFrame, disks: DataFrame) -> DataFrame:
    usage_deltas = moves.selectExpr(
        "stack(2, from_disk_id, -file_size, target_disk_id, file_size)"
    )
    usage_deltas = (
        usage_deltas.toDF("disk_id", "flow")
        .groupBy("disk_id")
        .agg(F.sum("flow").alias("flow"))
    )
    fill_levels = disks.join(usage_deltas, "disk_id").selectExpr(
        "disk_id",
        "unit_cost",
        "used_space / capacity",
        "(used_space + flow) / capacity",
    )
    for prefix in ("from", "target"):
        column_names = [
            f"{prefix}_{name}"
            for name in ("disk_id", "cost", "fill_before", "fill_after")
        ]
        moves = lookup_join(moves, fill_levels.toDF(*column_names), column_names[0])
    return moves.selectExpr(
        "file_id",
        "from_disk_id",
        "target_disk_id",
        "file_size",
        "(target_cost - from_cost) * file_size AS cost_change",
        "from_fill_before",
        "from_fill_after",
        "target_fill_before",
        "target_fill_after",
    )
