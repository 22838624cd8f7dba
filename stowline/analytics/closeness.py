"""Which files are stored together.

A file is *close* to another if it is on at least half of that file's disks, so the relation is not
symmetric. Every other file is close to an unplaced file, which is itself close to no placed file.

The first four functions list pairs, and their results grow with the square of a disk's files. The
close lists and groups are not built from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.disks import count_copies_per_file, find_unplaced_files
from stowline.functions.keys import parse_distinct_keys
from stowline.model import Inventory
from stowline.operators.frames import lookup_join, union_all
from stowline.operators.overlap import half_overlap_groups, find_half_overlap_matches
from stowline.operators.pairs import tiled_join
from stowline.operators.sets import to_set_members
from stowline.session import get_shuffle_partitions

# A task makes or counts about this many pairs, however many there are in all.
PAIRS_PER_TASK = 1_500_000


def colocated_files(inventory: Inventory) -> DataFrame:
    """Each ordered pair of different files, once for every disk that holds both."""
    others = inventory.placements.withColumnRenamed("file_id", "other_file_id")
    pairs = tiled_join(inventory.placements, others, ["disk_id"])
    return pairs.filter("file_id != other_file_id").select(
        "file_id", "other_file_id", "disk_id"
    )


def shared_disk_counts(inventory: Inventory, tasks: int | None = None) -> DataFrame:
    copies = inventory.placements.withColumn("total_disks", F.lit(0))
    return _count_shared_disks(copies, tasks).drop("total_disks")


def shared_vs_total_disks(inventory: Inventory, tasks: int | None = None) -> DataFrame:
    """``shared_disk_counts`` with ``total_disks``, the number of disks that hold the first file."""
    totals = count_copies_per_file(inventory.placements).toDF("file_id", "total_disks")
    return _count_shared_disks(
        lookup_join(inventory.placements, totals, "file_id"), tasks
    )


def estimate_pair_partitions(inventory: Inventory) -> int:
    """How many ``tasks`` it takes to count shared disks in bounded memory. This runs a job.

    Pairs far outnumber the placements, so the session's shuffle partitions are often too few.
    """
    crowds = inventory.placements.groupBy("disk_id").count()
    pairs = crowds.agg(F.expr("sum(count * (count - 1) DIV 2)")).first()[0] or 0
    return max(get_shuffle_partitions(crowds.sparkSession), pairs // PAIRS_PER_TASK)


def _count_shared_disks(copies: DataFrame, tasks: int | None) -> DataFrame:
    """Each pair is shuffled and counted in one order only, and then mirrored."""
    tasks = tasks or get_shuffle_partitions(copies.sparkSession)
    others = copies.selectExpr(
        "disk_id", "file_id AS other_file_id", "total_disks AS other_total"
    )
    pairs = tiled_join(copies, others, ["disk_id"], partitions=tasks)
    pairs = pairs.filter("file_id < other_file_id").repartition(
        tasks, "file_id", "other_file_id"
    )
    counted = pairs.groupBy(
        "file_id", "other_file_id", "total_disks", "other_total"
    ).count()
    return counted.selectExpr("""stack(2, file_id, other_file_id, count, total_disks,
                    other_file_id, file_id, count, other_total)
        AS (file_id, other_file_id, shared_disks, total_disks)""")


def file_closeness(inventory: Inventory, tasks: int | None = None) -> DataFrame:
    """``shared_vs_total_disks`` with ``is_close``.

    An unplaced file has one row, whose null ``other_file_id`` stands for all other files.
    """
    unplaced = find_unplaced_files(inventory).select("file_id")
    pairs = union_all([shared_vs_total_disks(inventory, tasks), unplaced])
    pairs = pairs.fillna(0, ["shared_disks", "total_disks"])
    return pairs.withColumn(
        "is_close", 2 * F.col("shared_disks") >= F.col("total_disks")
    )


def close_files(
    inventory: Inventory, file_ids: DataFrame | None = None, count: int = 10
) -> DataFrame:
    """``(file_id, file_ids)``: the lowest ids of the files close to each file, or to those given.

    An unknown or mistyped id has no row, and a file that nothing is close to may have none.
    """
    own, asked = inventory, None
    if file_ids is not None:
        ids = parse_distinct_keys(file_ids, "file_id")
        own = inventory.map_tables(
            lambda table: lookup_join(table, ids, "file_id", "left_semi")
        )
        asked = ids.toDF("set_id")
    placed = find_half_overlap_matches(
        to_set_members(inventory.placements, "file_id", "disk_id"), count, asked
    )
    first_files = inventory.files.select("file_id").orderBy("file_id").limit(count + 1)
    first_ids = first_files.agg(F.sort_array(F.collect_list("file_id"))).scalar()
    anyone = F.slice(F.array_remove(first_ids, F.col("file_id")), 1, count)
    return placed.toDF("file_id", "file_ids").union(
        find_unplaced_files(own).select("file_id", anyone)
    )


def find_close_file_groups(placements: DataFrame) -> DataFrame:
    """Group the placed files by chains of mutual closeness. A group goes by its lowest file id."""
    groups = half_overlap_groups(to_set_members(placements, "file_id", "disk_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(groups.withColumnRenamed("set_id", "file_id"), sizes, "group_id")
