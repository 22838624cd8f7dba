"""Per-disk file and RAM metrics.

Functions that accept ``disk_ids``, a single-column DataFrame, return results for those ids, whether
or not they exist, and aggregate only the matching rows. By default they cover every disk. An id of
the wrong type, such as a non-numeric string, yields a sentinel value instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.keys import lookup_with_defaults, parse_distinct_keys
from stowline.model import Inventory
from stowline.operators.frames import lookup_join, union_all
from stowline.operators.thresholds import aggregate_up_to_limits

# The total RAM reported for a disk that has no modules or does not exist.
NO_RAM = -1
# Sentinel returned by a numeric query when its key has the wrong type.
TYPE_MISMATCH = -1


def filter_to_disks(inventory: Inventory, disk_ids: DataFrame | None) -> Inventory:
    """Filter the inventory's disks, placements and attachments to ``disk_ids``, if given."""
    if disk_ids is None:
        return inventory
    disk_ids = parse_distinct_keys(disk_ids, "disk_id")

    def filter_table(table: DataFrame) -> DataFrame:
        has_disk_id = "disk_id" in table.columns
        return (
            lookup_join(table, disk_ids, "disk_id", "left_semi")
            if has_disk_id
            else table
        )

    return inventory.map_tables(filter_table)


def count_copies_per_file(placements: DataFrame) -> DataFrame:
    return placements.groupBy("file_id").agg(F.count("*").alias("copies"))


def join_copy_sizes(inventory: Inventory) -> DataFrame:
    """Join each placement with its file's type and size."""
    return lookup_join(inventory.placements, inventory.files, "file_id", "inner")


def compute_usage_per_disk(inventory: Inventory) -> DataFrame:
    """Compute ``file_count`` and ``used_space`` for each non-empty disk."""
    copies = join_copy_sizes(inventory).groupBy("disk_id")
    return copies.agg(
        F.count("*").alias("file_count"), F.sum("file_size").alias("used_space")
    )


def ram_per_disk(inventory: Inventory) -> DataFrame:
    """Compute ``total_ram`` per disk with modules. A shared module counts in full on each disk."""
    modules = lookup_join(inventory.attachments, inventory.rams, "ram_id", "inner")
    return modules.groupBy("disk_id").agg(F.sum("ram_size").alias("total_ram"))


def enrich_attachments(inventory: Inventory) -> DataFrame:
    """Add ``ram_size``, the RAM and disk companies, and a company mismatch flag to attachments."""
    rams = inventory.rams.withColumnRenamed("company", "ram_company")
    disks = inventory.disks.select("disk_id", F.col("company").alias("disk_company"))
    modules = lookup_join(inventory.attachments, rams, "ram_id", "inner")
    modules = lookup_join(modules, disks, "disk_id", "inner")
    return modules.withColumn(
        "is_foreign", F.col("ram_company") != F.col("disk_company")
    )


def compute_memory_per_disk(inventory: Inventory) -> DataFrame:
    """Compute ``module_count``, ``attached_ram`` and ``foreign_modules`` per disk with modules."""
    return (
        enrich_attachments(inventory)
        .groupBy("disk_id")
        .agg(
            F.count("*").alias("module_count"),
            F.sum("ram_size").alias("attached_ram"),
            F.count_if("is_foreign").alias("foreign_modules"),
        )
    )


def _fill_missing_disks(
    inventory: Inventory, metrics: DataFrame, default: float
) -> DataFrame:
    disks = inventory.disks.select("disk_id")
    return disks.join(metrics, "disk_id", "left").fillna(default, metrics.columns[1:])


def average_file_size(
    inventory: Inventory, disk_ids: DataFrame | None = None
) -> DataFrame:
    """Compute mean file size per disk: 0 if empty or unknown, -1 for an id of the wrong type."""
    copies = join_copy_sizes(filter_to_disks(inventory, disk_ids))
    avg_sizes = copies.groupBy("disk_id").agg(F.avg("file_size").alias("avg_size"))
    if disk_ids is None:
        return _fill_missing_disks(inventory, avg_sizes, 0.0)
    return lookup_with_defaults(disk_ids, avg_sizes, unknown=0, mistyped=TYPE_MISMATCH)


def total_ram(
    inventory: Inventory, disk_ids: DataFrame | None = None, missing: int = NO_RAM
) -> DataFrame:
    """Return each disk's total attached RAM, or ``missing`` if it has none or is unknown."""
    totals = ram_per_disk(filter_to_disks(inventory, disk_ids))
    if disk_ids is None:
        return _fill_missing_disks(inventory, totals, missing)
    return lookup_with_defaults(
        disk_ids, totals, unknown=missing, mistyped=TYPE_MISMATCH
    )


def company_exclusive(
    inventory: Inventory, disk_ids: DataFrame | None = None
) -> DataFrame:
    """Check whether all RAM modules on each disk come from the same company as the disk.

    The result is true for a disk with no modules and false for an unknown disk.
    """
    inventory = filter_to_disks(inventory, disk_ids)
    exclusivity = inventory.disks.join(
        compute_memory_per_disk(inventory), "disk_id", "left"
    ).select("disk_id", (F.zeroifnull("foreign_modules") == 0).alias("is_exclusive"))
    return (
        exclusivity
        if disk_ids is None
        else lookup_with_defaults(disk_ids, exclusivity, False, False)
    )


def find_conflicting_disks(placements: DataFrame) -> DataFrame:
    """Return the disks that share at least one file with another disk."""
    replicated_files = count_copies_per_file(placements).filter("copies > 1")
    return (
        lookup_join(placements, replicated_files, "file_id", "left_semi")
        .select("disk_id")
        .distinct()
    )


def disk_report(inventory: Inventory) -> DataFrame:
    """Report each disk's usage, cost, RAM, exclusivity, conflicts and fitting file counts."""
    conflicting = find_conflicting_disks(inventory.placements).withColumn(
        "conflicts", F.lit(True)
    )
    ram = F.coalesce("attached_ram", F.lit(NO_RAM))
    disks = inventory.disks.join(compute_memory_per_disk(inventory), "disk_id", "left")
    disks = disks.withColumn("ram_limit", F.least("free_space", ram))
    limits = disks.select(F.explode(F.array("free_space", "ram_limit")).alias("limit"))
    fitting_counts = aggregate_up_to_limits(
        inventory.files, "file_size", "file_id", limits
    )
    fitting_counts = fitting_counts.select("limit", "item_count")
    disks = disks.join(compute_usage_per_disk(inventory), "disk_id", "left")
    disks = disks.join(conflicting, "disk_id", "left").fillna(
        0, ["file_count", "used_space"]
    )
    disks = lookup_join(
        disks, fitting_counts.toDF("free_space", "fitting_files"), "free_space"
    )
    disks = lookup_join(
        disks, fitting_counts.toDF("ram_limit", "fitting_files_with_ram"), "ram_limit"
    )
    used_space = F.col("used_space")
    return disks.select(
        "disk_id",
        "company",
        "free_space",
        "file_count",
        "used_space",
        F.zeroifnull(F.try_divide(used_space, "file_count")).alias("avg_size"),
        F.try_divide(used_space, used_space.cast("double") + F.col("free_space")).alias(
            "fill_ratio"
        ),
        (used_space * F.col("unit_cost")).alias("storage_cost"),
        ram.alias("total_ram"),
        (F.zeroifnull("foreign_modules") == 0).alias("is_exclusive"),
        F.col("conflicts").isNotNull().alias("is_conflicting"),
        "fitting_files",
        "fitting_files_with_ram",
    )


def idle_assets(inventory: Inventory) -> DataFrame:
    """Return unplaced files, empty disks, and RAM modules not attached to any non-empty disk."""
    used_disks = inventory.placements.select("disk_id").distinct()
    attachments = lookup_join(
        inventory.attachments, used_disks.withColumn("in_use", F.lit(True)), "disk_id"
    )
    ram_usage = attachments.groupBy("ram_id").agg(F.count("in_use").alias("busy_disks"))
    rams = inventory.rams.join(ram_usage, "ram_id", "left")
    idle_rams = rams.filter(F.zeroifnull("busy_disks") == 0)
    ram_reason = F.when(F.col("busy_disks").isNull(), "unattached").otherwise(
        "only_empty_disks"
    )
    empty_disks = inventory.disks.join(used_disks, "disk_id", "left_anti")
    idle_dfs = [
        find_unplaced_files(inventory).select(
            F.lit("file"), "file_id", F.lit("unplaced"), "file_size"
        ),
        empty_disks.select(F.lit("disk"), "disk_id", F.lit("empty"), "free_space"),
        idle_rams.select(F.lit("ram"), "ram_id", ram_reason, "ram_size"),
    ]
    return union_all(
        df.toDF("asset", "asset_id", "reason", "idle_size") for df in idle_dfs
    )


def find_unplaced_files(inventory: Inventory) -> DataFrame:
    placed_ids = inventory.placements.select("file_id").distinct()
    return inventory.files.join(placed_ids, "file_id", "left_anti")
