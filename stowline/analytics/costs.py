"""Storage cost aggregations. The cost of a copy is its file size times its disk's unit cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import TYPE_MISMATCH
from stowline.analytics.fitting import disk_sort_key
from stowline.functions.keys import lookup_with_defaults, parse_distinct_keys
from stowline.model import TEXT, Inventory
from stowline.operators.frames import lookup_join


def _join_copy_prices(inventory: Inventory) -> DataFrame:
    return lookup_join(inventory.placements, inventory.disks, "disk_id", "inner")


def compute_bill_per_type(inventory: Inventory) -> DataFrame:
    """Compute ``copy_count`` and ``total_cost`` per stored file type, or 0 if it has no copies."""
    per_file = _join_copy_prices(inventory).groupBy("file_id")
    per_file = per_file.agg(
        F.count("*").alias("copies"), F.sum("unit_cost").alias("price")
    )
    return (
        inventory.files.join(per_file, "file_id", "left")
        .groupBy("file_type")
        .agg(
            F.sum("copies").alias("copy_count"),
            F.sum(F.col("price") * F.col("file_size")).alias("total_cost"),
        )
        .fillna(0)
    )


def cost_by_type(
    inventory: Inventory, file_types: DataFrame | None = None
) -> DataFrame:
    """Compute ``total_cost`` per stored file type, optionally filtering to ``file_types`` first.

    The cost is 0 for an unknown type and -1 for a non-string key.
    """
    if file_types is None:
        return compute_bill_per_type(inventory).drop("copy_count")
    requested_types = parse_distinct_keys(file_types, "file_type", TEXT)
    files = lookup_join(inventory.files, requested_types, "file_type", "left_semi")
    copies = lookup_join(inventory.placements, files, "file_id", "inner")
    copies = _join_copy_prices(inventory.replace(placements=copies)).groupBy(
        "file_type"
    )
    costs = copies.agg(
        F.sum(F.col("unit_cost") * F.col("file_size")).alias("total_cost")
    )
    return lookup_with_defaults(file_types, costs, unknown=0, mistyped=TYPE_MISMATCH)


def cost_rollup(inventory: Inventory) -> DataFrame:
    """Aggregate costs by company and type, by company, by type and overall.

    Copies are pre-aggregated to one row per file and company, plus one row per file. This makes the
    distinct file count additive and avoids expanding every copy across the four grains.
    """
    per_file = (
        _join_copy_prices(inventory)
        .groupingSets([["file_id", "company"], ["file_id"]], "file_id", "company")
        .agg(F.count("*").alias("copies"), F.sum("unit_cost").alias("price"))
        .join(inventory.files, "file_id")
    )
    has_company = F.col("company").isNotNull()
    has_type = F.col("file_type").isNotNull()
    grain = (
        F.when(has_company & has_type, "company_and_type")
        .when(has_company, "company")
        .when(has_type, "type")
        .otherwise("total")
    )
    grouped = per_file.groupingSets(
        [["company", "file_type"], ["company"]], "company", "file_type"
    )
    return grouped.agg(
        F.sum("copies").alias("copy_count"),
        F.count("*").alias("file_count"),
        F.sum(F.col("copies") * F.col("file_size")).alias("total_size"),
        F.sum(F.col("price") * F.col("file_size")).alias("total_cost"),
    ).select(grain.alias("grain"), "*")


def find_surplus_copies(inventory: Inventory) -> DataFrame:
    """Return all but each file's cheapest copy, with the space and cost saved by removing them."""
    copies = _join_copy_prices(inventory)
    cheapest_disk_id = F.min(disk_sort_key())["disk_id"]
    retained_copies = (
        copies.groupBy("file_id")
        .agg(cheapest_disk_id.alias("kept_disk_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .join(inventory.files, "file_id")
    )
    surplus = lookup_join(copies, retained_copies, "file_id", "inner").filter(
        "disk_id != kept_disk_id"
    )
    return surplus.select(
        "file_id",
        "disk_id",
        "kept_disk_id",
        F.col("file_size").alias("freed_space"),
        (F.col("file_size") * F.col("unit_cost")).alias("saving"),
    )
