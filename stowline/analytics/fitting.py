"""Queries that match files to disks with enough free space.

A file fits a disk if its size is at most the disk's free space. Files are tested independently,
including those already on the disk. The number of fitting pairs is O(disks * files), so only
``fitting_pairs`` enumerates them. Pass ``disk_ids`` to restrict a query to specific disks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import filter_to_disks, ram_per_disk, find_unplaced_files
from stowline.model import Inventory
from stowline.operators.frames import explode_with_rank, lookup_join, union_all
from stowline.operators.pairs import tiled_join
from stowline.operators.thresholds import bottom_k_up_to_limits, aggregate_up_to_limits


def highest_fitting_files(
    inventory: Inventory, disk_ids: DataFrame | None = None, count: int = 5
) -> DataFrame:
    """Return ``(disk_id, file_ids)`` with the highest file ids that fit each disk, descending."""
    inventory = filter_to_disks(inventory, disk_ids)
    limits = inventory.disks.select("free_space")
    top_files = bottom_k_up_to_limits(
        inventory.files, "file_size", -F.col("file_id"), limits, count
    )
    top_files = top_files.select(
        "free_space", F.transform("scores", F.negative).alias("file_ids")
    )
    return lookup_join(inventory.disks, top_files, "free_space").select(
        "disk_id", "file_ids"
    )


def lowest_files_fitting_ram(
    inventory: Inventory, disk_ids: DataFrame | None = None, count: int = 5
) -> DataFrame:
    """Return ``(disk_id, file_ids)`` with the lowest ids that fit both free space and total RAM.

    Disks without RAM modules are omitted, since not even an empty file fits their RAM.
    """
    inventory = filter_to_disks(inventory, disk_ids)
    disks = inventory.disks.join(ram_per_disk(inventory), "disk_id")
    disks = disks.select("disk_id", F.least("free_space", "total_ram").alias("limit"))
    limits = disks.select("limit")
    top_files = bottom_k_up_to_limits(
        inventory.files, "file_size", F.col("file_id"), limits, count
    )
    return lookup_join(disks, top_files, "limit").select(
        "disk_id", F.col("scores").alias("file_ids")
    )


def _join_fitting_file_counts(inventory: Inventory) -> DataFrame:
    limits = inventory.disks.select("free_space")
    totals = aggregate_up_to_limits(inventory.files, "file_size", "file_id", limits)
    return lookup_join(inventory.disks, totals, "free_space")


def rank_most_available_disks(inventory: Inventory, count: int = 5) -> DataFrame:
    """Return the top disks by fitting file count, then speed, excluding disks that no file fits."""
    sort_key = F.struct(
        (-F.col("item_count")).alias("fewer"),
        (-F.col("speed")).alias("slower"),
        "disk_id",
    )
    top_disks = (
        _join_fitting_file_counts(inventory)
        .filter("item_count > 0")
        .select(sort_key.alias("standing"))
        .orderBy("standing")
        .limit(count)
        .agg(F.sort_array(F.collect_list("standing")).alias("standings"))
    )
    return explode_with_rank(top_disks, [], "standings", "disk").selectExpr(
        "rank", "disk.disk_id", "-disk.fewer AS file_count", "-disk.slower AS speed"
    )


def summarize_fitting_pairs(inventory: Inventory) -> DataFrame:
    """Return the count and min/max id of the matching files per disk and disks per file."""
    files = inventory.files.withColumn("negated", -F.col("file_size"))
    disks = inventory.disks.withColumn("negated", -F.col("free_space"))
    fitting_disk_stats = aggregate_up_to_limits(
        disks, "negated", "disk_id", files.select("negated")
    )
    stats_by_side = {
        "disk": _join_fitting_file_counts(inventory),
        "file": lookup_join(files, fitting_disk_stats, "negated"),
    }
    return union_all(
        df.select(
            F.lit(side).alias("side"),
            F.col(f"{side}_id").alias("own_id"),
            F.col("item_count").alias("partner_count"),
            F.col("lowest_id").alias("lowest_partner_id"),
            F.col("highest_id").alias("highest_partner_id"),
        )
        for side, df in stats_by_side.items()
    )


def find_cheapest_disks_for_unplaced(inventory: Inventory, count: int = 5) -> DataFrame:
    """Return the cheapest disks with enough space for each unplaced file, fastest first on ties."""
    files = find_unplaced_files(inventory).withColumn("negated", -F.col("file_size"))
    disks = inventory.disks.withColumn("negated", -F.col("free_space"))
    top_disks = bottom_k_up_to_limits(
        disks, "negated", disk_sort_key(), files.select("negated"), count
    )
    candidates = explode_with_rank(
        lookup_join(files, top_disks, "negated"), files.columns, "scores", "disk"
    )
    cost = F.col("disk.unit_cost") * F.col("file_size")
    return candidates.select(
        "file_id", "rank", "disk.disk_id", cost.alias("storage_cost")
    )


def disk_sort_key() -> Column:
    """Return a key that sorts disks by lowest unit cost, then highest speed, then lowest id."""
    return F.struct("unit_cost", (-F.col("speed")).alias("slower"), "disk_id")


def fitting_pairs(inventory: Inventory) -> DataFrame:
    """Return every fitting pair, intended for SQL queries that filter to specific disks or files.

    Sizes are bucketed by bit length and each disk joins only the buckets up to its own, so nearly
    every candidate pair passes the size filter.
    """
    files = inventory.files.select(
        "file_id", "file_size", _size_bucket("file_size").alias("class")
    )
    buckets = F.explode(F.sequence(F.lit(1), _size_bucket("free_space")))
    disks = inventory.disks.select("disk_id", "free_space", buckets.alias("class"))
    pairs = tiled_join(disks, files, ["class"]).filter("file_size <= free_space")
    return pairs.select("disk_id", "file_id")


def _size_bucket(size_col: str) -> Column:
    return F.length(F.bin(size_col))
