"""Jobs that run the standard inventory queries, either for every key or per read request."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.analytics import closeness, costs, disks, fitting, questions
from stowline.functions.rules import is_kind
from stowline.jobs.common import load_inventory, load_read_log
from stowline.model import DISKS, FILES, RAMS
from stowline.operators.frames import explode_with_rank


def _add_unknown_keys(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    answer: Callable[..., DataFrame],
    unknown: object,
) -> DataFrame:
    """Return results for all stored keys, with ``unknown`` for requested keys that do not exist."""
    inventory = load_inventory(spark, data_dir)
    results = answer(inventory)
    key = results.columns[0]
    known_keys = (
        inventory.disks if key == "disk_id" else inventory.files.select(key).distinct()
    )
    requested = (
        load_read_log(spark, data_dir)
        .filter(is_kind(kind))
        .select(questions.READ_KINDS[kind])
    )
    unknown_keys = (
        requested.toDF(key).dropna().distinct().join(known_keys, key, "left_anti")
    )
    return results.union(unknown_keys.select(key, F.lit(unknown)))


def get_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record for each file lookup, or an empty record for an unknown ID."""
    inventory = load_inventory(spark, data_dir)
    return questions.answer_lookups(inventory, FILES, load_read_log(spark, data_dir))


def get_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record for each disk lookup, or an empty record for an unknown ID."""
    inventory = load_inventory(spark, data_dir)
    return questions.answer_lookups(inventory, DISKS, load_read_log(spark, data_dir))


def get_rams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record for each RAM module lookup, or an empty record for an unknown ID."""
    inventory = load_inventory(spark, data_dir)
    return questions.answer_lookups(inventory, RAMS, load_read_log(spark, data_dir))


def avg_file_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean file size for each stored or requested disk; 0 if empty or unknown."""
    return _add_unknown_keys(
        spark, data_dir, "avg_file_size", disks.average_file_size, 0.0
    )


def disk_total_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total RAM attached to each stored or requested disk; -1 if none or unknown."""
    return _add_unknown_keys(
        spark, data_dir, "disk_total_ram", disks.total_ram, disks.NO_RAM
    )


def company_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored or requested disk uses only RAM from its own company."""
    return _add_unknown_keys(
        spark, data_dir, "company_exclusive", disks.company_exclusive, False
    )


def cost_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage cost of each stored or requested file type."""
    return _add_unknown_keys(spark, data_dir, "cost_by_type", costs.cost_by_type, 0)


def files_fitting_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each disk, list the five highest IDs of files that fit in its free space."""
    file_lists = fitting.highest_fitting_files(load_inventory(spark, data_dir))
    return explode_with_rank(file_lists, ["disk_id"], "file_ids", "file_id")


def files_fitting_disk_and_ram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each disk, list the five lowest IDs of files that fit in both its free space and RAM."""
    file_lists = fitting.lowest_files_fitting_ram(load_inventory(spark, data_dir))
    return explode_with_rank(file_lists, ["disk_id"], "file_ids", "file_id")


def conflicting_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the disks that share a file with another disk, ordered by ID."""
    return disks.find_conflicting_disks(
        load_inventory(spark, data_dir).placements
    ).orderBy("disk_id")


def most_available_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five disks by the number of files that would individually fit on them."""
    return fitting.rank_most_available_disks(load_inventory(spark, data_dir))


def close_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file, list the ten lowest IDs of files stored on at least half of its disks."""
    file_lists = closeness.close_files(load_inventory(spark, data_dir))
    return explode_with_rank(file_lists, ["file_id"], "file_ids", "other_file_id")


def answer_value_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each request for a mean file size, total RAM, cost or exclusivity."""
    return questions.answer_values(
        load_inventory(spark, data_dir), load_read_log(spark, data_dir)
    )


def answer_list_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each request for fitting files or close files with an ordered list of IDs."""
    return questions.answer_lists(
        load_inventory(spark, data_dir), load_read_log(spark, data_dir)
    )
