"""Choose the disks to read for a full backup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.cover import minimal_set_cover
from stowline.operators.frames import flag_matches
from stowline.operators.sets import to_set_members


def select_backup_disks(placements: DataFrame) -> DataFrame:
    """Flag as ``chosen`` a set of disks that covers every placed file with no redundant disk."""
    chosen = minimal_set_cover(to_set_members(placements, "disk_id", "file_id")).toDF(
        "disk_id"
    )
    disks = placements.groupBy("disk_id").agg(F.count("*").alias("file_count"))
    return flag_matches(disks, chosen, ["disk_id"], "chosen")
