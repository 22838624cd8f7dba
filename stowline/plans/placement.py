"""Find target disks for files that are unplaced, under-replicated or on disks being retired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import join_copy_sizes, find_unplaced_files
from stowline.model import Inventory
from stowline.operators.frames import lookup_join
from stowline.operators.packing import pack_into_cheapest_bins
from stowline.operators.spreading import distribute_copies
from stowline.scratch import materialize

COPY_KEY = ["file_id", "from_disk_id"]


def assign_unplaced_files(inventory: Inventory) -> DataFrame:
    """Assign each unplaced file to a disk, such that no cheaper disk has space left for it.

    The target is null only if the file fits on no disk after all assignments.
    """
    files = materialize(find_unplaced_files(inventory).select("file_id", "file_size"))
    bins = inventory.disks.selectExpr(
        "disk_id AS bin_id", "free_space AS room", "unit_cost AS price"
    )
    targets = lookup_join(
        pack_into_cheapest_bins(files.toDF("item_id", "size"), bins), bins, "bin_id"
    )
    return files.join(
        targets.withColumnRenamed("item_id", "file_id"), "file_id", "left"
    ).select(
        "file_id",
        "file_size",
        F.col("bin_id").alias("target_disk_id"),
        (F.col("price") * F.col("file_size")).alias("storage_cost"),
    )


def find_target_disks(
    source_copies: DataFrame, free_space: DataFrame, placements: DataFrame
) -> DataFrame:
    """Return ``(file_id, from_disk_id, target_disk_id)`` for each source copy that can be placed.

    ``free_space`` has the columns ``(disk_id, room)``. A disk is never assigned the same file
    twice, or a file that it already stores.
    """
    copies = source_copies.select(*COPY_KEY, "file_size").toDF(
        "item_id", "copy_id", "size"
    )
    occupied = placements.selectExpr("file_id AS item_id", "disk_id AS bin_id")
    placed = distribute_copies(copies, free_space.toDF("bin_id", "room"), occupied)
    return placed.select("item_id", "copy_id", "bin_id").toDF(
        *COPY_KEY, "target_disk_id"
    )


def plan_disk_evacuation(inventory: Inventory, disk_ids: DataFrame) -> DataFrame:
    """Assign every copy on the given disks to a remaining disk, or null if none can take it."""
    retiring_disks = disk_ids.distinct()
    source_copies = lookup_join(
        inventory.placements, retiring_disks, "disk_id", "left_semi"
    )
    source_copies = join_copy_sizes(inventory.replace(placements=source_copies))
    source_copies = materialize(
        source_copies.selectExpr("file_id", "disk_id AS from_disk_id", "file_size")
    )
    free_space = inventory.disks.join(retiring_disks, "disk_id", "left_anti").select(
        "disk_id", "free_space"
    )
    targets = find_target_disks(source_copies, free_space, inventory.placements)
    return source_copies.join(targets, COPY_KEY, "left")


def plan_second_copies(inventory: Inventory) -> DataFrame:
    """Assign a second disk to every file that has only one copy, or null if none can take it."""
    copy_counts = inventory.placements.groupBy("file_id").agg(
        F.count("*").alias("copies"), F.min("disk_id").alias("from_disk_id")
    )
    unreplicated = copy_counts.filter("copies = 1").join(inventory.files, "file_id")
    unreplicated = materialize(
        unreplicated.select("file_id", "from_disk_id", "file_size")
    )
    free_space = inventory.disks.select("disk_id", "free_space")
    targets = find_target_disks(
        unreplicated,
        free_space,
        unreplicated.withColumnRenamed("from_disk_id", "disk_id"),
    )
    return unreplicated.join(targets, COPY_KEY, "left")
