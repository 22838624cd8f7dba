"""Forecast when each disk will be full from the linear trend in requested space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.rules import is_kind
from stowline.functions.times import utc_day
from stowline.model import Inventory
from stowline.operators.frames import lookup_join
from stowline.scratch import materialize


def forecast_days_to_full(inventory: Inventory, change_log: DataFrame) -> DataFrame:
    """Return each disk's ``daily_growth`` and ``days_to_full`` (null if the disk is not growing).

    Growth is the least-squares slope of the cumulative requested size, counting each file once per
    disk, over a shared date range that starts the day before the first request. A unit increase on
    day ``j`` of ``n`` adds ``6 j (n - j) / (n³ - n)`` to that slope, so no date spine is needed.
    """
    first_requests = (
        change_log.filter(is_kind("place_file") & F.col("requested_at").isNotNull())
        .groupBy("file_id", "disk_id")
        .agg(F.unix_date(utc_day(F.min("requested_at"))).alias("day"))
    )
    daily_demand = materialize(
        lookup_join(first_requests, inventory.files, "file_id", "inner")
        .groupBy("disk_id", "day")
        .agg(F.sum("file_size").alias("size"))
        .join(inventory.disks, "disk_id", "left_semi")
    )
    first_day, last_day = daily_demand.agg(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()
    num_days = last_day - first_day + 2
    day_index = (F.col("day") - first_day + 1).cast("double")
    slope = F.sum(F.col("size") * day_index * (num_days - day_index)) * (
        6 / (num_days**3 - num_days)
    )
    growth = daily_demand.groupBy("disk_id").agg(slope.alias("daily_growth"))
    return inventory.disks.join(growth, "disk_id", "left").select(
        "disk_id",
        F.zeroifnull("daily_growth").alias("daily_growth"),
        F.try_divide("free_space", "daily_growth").alias("days_to_full"),
    )
