"""Fleet-wide reporting jobs: usage, cost, closeness, redundancy and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.analytics import (
    closeness,
    costs,
    disks,
    estimates,
    fitting,
    lateness,
    redundancy,
    vendors,
)
from stowline.jobs.common import (
    load_change_log,
    load_inventory,
    publish_table,
    load_read_log,
)


def disk_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each disk's usage, cost, RAM, exclusivity, conflicts and capacity for more files."""
    return publish_table(
        disks.disk_report(load_inventory(spark, data_dir)), "disk_report", out_dir
    )


def ram_per_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the attached RAM for each disk that has at least one RAM module."""
    return disks.ram_per_disk(load_inventory(spark, data_dir))


def idle_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unplaced files, empty disks, and RAM modules not attached to any non-empty disk."""
    return disks.idle_assets(load_inventory(spark, data_dir))


def company_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List attachments whose disk and RAM company names differ only in spelling."""
    return vendors.find_spelling_variants(load_inventory(spark, data_dir))


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up storage cost by company and file type, with subtotals and a grand total."""
    return costs.cost_rollup(load_inventory(spark, data_dir))


def surplus_copy_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all replicas except each file's cheapest, with their space usage and cost."""
    return costs.find_surplus_copies(load_inventory(spark, data_dir))


def fitting_pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that fit on each disk, and the disks that each file fits on."""
    return fitting.summarize_fitting_pairs(load_inventory(spark, data_dir))


def cheapest_disks_for_unplaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five cheapest disks with enough free space for each unplaced file."""
    return fitting.find_cheapest_disks_for_unplaced(load_inventory(spark, data_dir))


def colocated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pair of files stored on the same disk."""
    return closeness.colocated_files(load_inventory(spark, data_dir))


def shared_disk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the disks that each pair of files has in common."""
    inventory = load_inventory(spark, data_dir)
    return closeness.shared_disk_counts(
        inventory, closeness.estimate_pair_partitions(inventory)
    )


def file_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of co-located files, check whether the second is close to the first."""
    inventory = load_inventory(spark, data_dir)
    return closeness.file_closeness(
        inventory, closeness.estimate_pair_partitions(inventory)
    )


def close_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located files by mutual closeness."""
    return closeness.find_close_file_groups(load_inventory(spark, data_dir).placements)


def replication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count and space usage by file type and replication factor."""
    return redundancy.compute_replication_profile(load_inventory(spark, data_dir))


def disk_loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data that would be lost or left with a single replica if each disk failed."""
    return redundancy.disk_loss_exposure(load_inventory(spark, data_dir))


def disk_pair_loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List disk pairs that hold a file's only two replicas, with the data lost if both fail."""
    return redundancy.disk_pair_loss_exposure(load_inventory(spark, data_dir))


def company_loss_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of a recall of each company's disks and RAM modules."""
    return redundancy.company_loss_exposure(load_inventory(spark, data_dir))


def mirror_disk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of disks that hold exactly the same files."""
    return redundancy.find_mirror_groups(load_inventory(spark, data_dir).placements)


def covered_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the disks whose files are a subset of another disk's files."""
    return redundancy.find_covered_disks(load_inventory(spark, data_dir).placements)


def similar_disk_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disk pairs that share at least half of their files, such as out-of-sync mirrors."""
    return redundancy.find_similar_disks(load_inventory(spark, data_dir).placements)


def disk_dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fleet into independently serviceable groups that share no file or RAM module."""
    return redundancy.find_dependency_groups(load_inventory(spark, data_dir))


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change and read requests that watermarks of up to a week would drop as late."""
    changes = load_change_log(spark, data_dir)
    reads = load_read_log(spark, data_dir)
    return lateness.watermark_losses(
        {"change_requests": changes, "read_requests": reads}
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of file size for each file type."""
    return estimates.estimate_size_quantiles(load_inventory(spark, data_dir).files)


def approx_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct file count in placement requests, per day and trailing week."""
    return estimates.estimate_distinct_files_placed(load_change_log(spark, data_dir))


def approx_busiest_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: disks that receive at least one in 1,000 change requests."""
    return estimates.find_frequent_disks(load_change_log(spark, data_dir))


def approx_fitting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many files would fit in each disk's free space."""
    return estimates.estimate_fitting_counts(load_inventory(spark, data_dir))
