"""Schedule maintenance in waves of disks that go offline together."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stowline.model import Inventory
from stowline.operators.colouring import greedy_colouring
from stowline.operators.sets import to_set_members


def maintenance_waves(inventory: Inventory) -> DataFrame:
    """Assign each disk a ``wave``, starting at 1, so that every replicated file stays available.

    No disk could move to an earlier wave on its own. Files with one copy impose no constraint.
    """
    later_waves = greedy_colouring(
        to_set_members(inventory.placements, "file_id", "disk_id")
    )
    disks = inventory.disks.select("disk_id")
    return disks.join(later_waves.toDF("disk_id", "wave"), "disk_id", "left").fillna(
        1, "wave"
    )
