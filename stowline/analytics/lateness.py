"""Event-time lateness analysis, to estimate the data lost by bounding state with a watermark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.times import to_micros
from stowline.operators.frames import union_all
from stowline.operators.ordered import max_before, with_grouped_running_aggregates

WATERMARKS = (
    timedelta(0),
    timedelta(minutes=1),
    timedelta(minutes=10),
    timedelta(hours=1),
    timedelta(hours=6),
    timedelta(days=1),
    timedelta(days=3),
    timedelta(days=7),
)


def watermark_losses(
    logs: Mapping[str, DataFrame], watermarks: Sequence[timedelta] = WATERMARKS
) -> DataFrame:
    """Count the late calls for each log and watermark.

    A call is late if its event time trails that of a call with a lower ``seq`` by more than the
    watermark. The count is an upper bound on what a stream reading the log in ``seq`` order would
    drop. Redelivered calls are deduplicated and calls without a timestamp are ignored. A log with
    no timestamped calls produces no rows.
    """
    calls = union_all(
        log.select(
            F.lit(name).alias("log_name"),
            "seq",
            F.unix_micros("requested_at").alias("at"),
        )
        for name, log in logs.items()
    )
    calls = with_grouped_running_aggregates(
        calls.dropna().distinct(), ["log_name"], ["seq"], newest=max_before("at")
    )
    lag = F.col("newest") - F.col("at")
    late_counts = [
        F.struct(
            F.lit(watermark // timedelta(seconds=1))
            .cast("long")
            .alias("watermark_seconds"),
            F.count_if(lag > to_micros(watermark)).alias("late_calls"),
        )
        for watermark in watermarks
    ]
    per_log = calls.groupBy("log_name").agg(
        F.count("*").alias("timed_calls"), F.array(*late_counts).alias("losses")
    )
    report = per_log.select("log_name", "timed_calls", F.inline("losses"))
    return report.withColumn("late_share", F.col("late_calls") / F.col("timed_calls"))
