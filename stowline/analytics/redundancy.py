"""Analyze file replication, data loss exposure and redundancy between disks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import enrich_attachments, count_copies_per_file
from stowline.model import Inventory
from stowline.operators.components import (
    connected_components,
    build_star_edges,
    with_component,
)
from stowline.operators.frames import lookup_join, union_all
from stowline.operators.sets import (
    to_set_members,
    find_contained_sets,
    group_identical_sets,
    find_similar_sets,
)
from stowline.scratch import materialize


def compute_replication_profile(inventory: Inventory) -> DataFrame:
    """Compute file count, size and share of the file type, grouped by file type and copy count."""
    files = inventory.files.join(
        count_copies_per_file(inventory.placements), "file_id", "left"
    )
    profile = (
        files.fillna(0, ["copies"])
        .groupBy("file_type", "copies")
        .agg(F.count("*").alias("file_count"), F.sum("file_size").alias("logical_size"))
    )
    type_counts = inventory.files.groupBy("file_type").agg(
        F.count("*").alias("of_type")
    )
    return lookup_join(profile, type_counts, "file_type").select(
        *profile.columns,
        (F.col("logical_size") * F.col("copies")).alias("stored_size"),
        (F.col("file_count") / F.col("of_type")).alias("share_of_type"),
    )


def disk_loss_exposure(inventory: Inventory) -> DataFrame:
    """For each disk, summarize the files lost or left with one copy if only that disk failed."""
    at_risk = _find_under_replicated_files(inventory).withColumn(
        "disk_id", F.explode("holders")
    )
    is_lost = F.col("copies") == 1
    largest_first = F.struct((-F.col("file_size")).alias("smaller"), "file_id")
    exposure = at_risk.groupBy("disk_id").agg(
        F.count_if(is_lost).alias("files_lost"),
        F.sum(F.when(is_lost, F.col("file_size"))).alias("size_lost"),
        F.count_if(~is_lost).alias("files_left_single"),
        F.min(F.when(is_lost, largest_first))["file_id"].alias("largest_lost_file_id"),
    )
    disks = inventory.disks.select("disk_id").join(exposure, "disk_id", "left")
    return disks.fillna(0, ["files_lost", "size_lost", "files_left_single"])


def disk_pair_loss_exposure(inventory: Inventory) -> DataFrame:
    """Return the disk pairs whose joint failure loses more than their individual failures combined.

    Each such pair holds both copies of some file, so there are never more pairs than files.
    ``files_lost`` and ``size_lost`` include files whose only copy is on either disk.
    """
    pair_key = F.array_min("holders").alias("disk_id"), F.array_max("holders").alias(
        "other_disk_id"
    )
    agg_exprs = F.count("*").alias("files_lost"), F.sum("file_size").alias("size_lost")
    losses = materialize(
        _find_under_replicated_files(inventory).groupBy(*pair_key).agg(*agg_exprs)
    )
    single_disk_losses = losses.filter("disk_id = other_disk_id")
    pairs = losses.filter("disk_id != other_disk_id")
    for join_key, alias in (("disk_id", "one"), ("other_disk_id", "other")):
        disk_loss = F.struct("files_lost", "size_lost").alias(alias)
        pairs = lookup_join(
            pairs, single_disk_losses.select(join_key, disk_loss), join_key
        )
    return pairs.selectExpr(
        "disk_id",
        "other_disk_id",
        "files_lost AS files_lost_jointly",
        "size_lost AS size_lost_jointly",
        "files_lost + zeroifnull(one.files_lost) + zeroifnull(other.files_lost) AS files_lost",
        "size_lost + zeroifnull(one.size_lost) + zeroifnull(other.size_lost) AS size_lost",
    )


def _find_under_replicated_files(inventory: Inventory) -> DataFrame:
    """Return the files with one or two ``copies``, with their disk ids in ``holders``."""
    # With at most two copies, the min and max cover every disk that holds the file.
    disk_ids = F.array_distinct(F.array(F.min("disk_id"), F.max("disk_id")))
    return (
        inventory.placements.groupBy("file_id")
        .agg(F.count("*").alias("copies"), disk_ids.alias("holders"))
        .filter("copies <= 2")
        .join(inventory.files, "file_id")
    )


def company_loss_exposure(inventory: Inventory) -> DataFrame:
    """For each company, summarize the files and RAM lost if all of its hardware were recalled."""
    file_companies = lookup_join(
        inventory.placements, inventory.disks, "disk_id", "inner"
    )
    file_companies = file_companies.select("file_id", "company").distinct()
    lost_files = _filter_single_company(file_companies, "file_id").join(
        inventory.files, "file_id"
    )
    ram_suppliers = enrich_attachments(inventory).select(
        "disk_id", "disk_company", F.col("ram_company").alias("company")
    )
    sole_suppliers = _filter_single_company(
        ram_suppliers.distinct(), "disk_id", "disk_company"
    )
    one = F.lit(1)
    metric_dfs = [
        inventory.disks.select("company", one.alias("disk_count")),
        inventory.rams.select("company", one.alias("ram_count")),
        file_companies.select("company", one.alias("files_touched")),
        lost_files.select(
            "company", one.alias("files_lost"), F.col("file_size").alias("size_lost")
        ),
        sole_suppliers.filter("company != disk_company").select(
            "company", one.alias("disks_left_without_ram")
        ),
    ]
    metrics = union_all(metric_dfs)
    agg_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in metrics.columns[1:]]
    return metrics.groupBy("company").agg(*agg_exprs)


def _filter_single_company(pairs: DataFrame, *key: str) -> DataFrame:
    companies = pairs.groupBy(*key).agg(
        F.count("*").alias("n"), F.min("company").alias("company")
    )
    return companies.filter("n = 1")


def find_mirror_groups(placements: DataFrame) -> DataFrame:
    """Group the disks that hold identical sets of files. The group id is the lowest disk id."""
    mirrors = group_identical_sets(
        to_set_members(placements, "disk_id", "file_id")
    ).filter("equals > 1")
    return mirrors.selectExpr(
        "set_id AS disk_id",
        "leader AS group_id",
        "equals AS group_size",
        "set_size AS file_count",
    )


def find_covered_disks(placements: DataFrame) -> DataFrame:
    """Return the disks whose files are a subset of another disk's files."""
    covered = find_contained_sets(to_set_members(placements, "disk_id", "file_id"))
    return covered.toDF("disk_id", "file_count", "cover_count", "lowest_cover_id")


def find_similar_disks(placements: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the disk pairs whose file sets have a Jaccard similarity of at least ``threshold``."""
    pairs = find_similar_sets(
        to_set_members(placements, "disk_id", "file_id"), threshold
    )
    return pairs.toDF("disk_id", "other_disk_id", "shared_files", "similarity")


def find_dependency_groups(inventory: Inventory) -> DataFrame:
    """Group disks into connected components, linked by shared files or RAM modules."""
    edges = [
        build_star_edges(inventory.placements, ["file_id"], "disk_id"),
        build_star_edges(inventory.attachments, ["ram_id"], "disk_id"),
    ]
    components = connected_components(union_all(edges))
    min_disk_per_file = inventory.placements.groupBy("file_id").agg(
        F.min("disk_id").alias("disk_id")
    )
    disks = inventory.disks.select("disk_id")
    disks = with_component(disks, "disk_id", components, "group_id")
    groups = (
        disks.join(min_disk_per_file.groupBy("disk_id").count(), "disk_id", "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_disks"),
            F.zeroifnull(F.sum("count")).alias("group_files"),
        )
    )
    return lookup_join(disks, groups, "group_id")
