"""End-of-day storage usage and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.analytics.time_travel import to_signed_events
from stowline.changes.replay import History
from stowline.functions.times import utc_day
from stowline.operators.frames import union_all
from stowline.operators.ordered import (
    OrderedGroups,
    count_at_most,
    preceding_rows_window,
    sum_before,
)
from stowline.scratch import materialize

BILLING_METRICS = (
    "file_count",
    "unplaced_files",
    "copy_count",
    "stored_size",
    "total_cost",
)


def compute_daily_bill(history: History, log: DataFrame) -> DataFrame:
    """Compute ``BILLING_METRICS`` per file type at the end of each UTC day in ``log``.

    Types with no files at the end of a day are omitted for that day. A day's cutoff is just before
    the lowest seq of any later day, so late and undated requests are billed by log position and
    never reopen a closed day. Deltas are aggregated by type and day before the running sum, so
    each window partition has at most one row per day.
    """
    days = log.groupBy(utc_day("requested_at").alias("bill_day")).agg(
        F.min("seq").alias("first")
    )
    cutoff_seq = F.min("first").over(
        preceding_rows_window([], ["bill_day"], descending=True)
    )
    day_index = F.row_number().over(Window.orderBy("bill_day")) - 1
    days = materialize(
        days.dropna().withColumns({"day": day_index, "closes": cutoff_seq})
    )
    day_count = days.count()
    cutoffs = days.agg(F.sort_array(F.collect_list("closes")))

    deltas = _compute_metric_deltas(history).withColumn("closes", cutoffs.scalar())
    deltas = count_at_most(deltas, F.col("closes"), F.col("seq"), day_count, "day")
    daily_deltas = deltas.groupBy("file_type", "day").agg(
        *(F.sum(name).alias(name) for name in BILLING_METRICS)
    )
    type_window = Window.partitionBy("file_type").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {name: F.zeroifnull(F.sum(name).over(type_window)) for name in BILLING_METRICS}
        | {"until": F.lead("day", default=day_count).over(type_window) - 1}
    )
    bills = running_totals.filter("file_count > 0").withColumn(
        "day", F.explode(F.sequence("day", "until"))
    )
    return bills.join(days, "day").select("bill_day", "file_type", *BILLING_METRICS)


def _compute_metric_deltas(history: History) -> DataFrame:
    """Return the per-type metric deltas for each insert and delete of a file or copy."""
    copy_events = to_signed_events(history.copies)
    file_metric_exprs = "sign AS file_count", "sign AS unplaced_files"
    copy_metric_exprs = (
        "sign AS copy_count",
        "sign * file_size AS stored_size",
        "sign * file_size * unit_cost AS total_cost",
    )
    return union_all(
        [
            to_signed_events(history.files).selectExpr(
                "file_type", "seq", *file_metric_exprs
            ),
            copy_events.selectExpr("file_type", "seq", *copy_metric_exprs),
            _compute_unplaced_deltas(copy_events),
        ]
    )


def _compute_unplaced_deltas(copy_events: DataFrame) -> DataFrame:
    by_file = OrderedGroups.plan(copy_events, ["file_id"], ["seq", "disk_id"])
    running_counts = by_file.scan_stored(copy_events, held=sum_before("sign"))
    delta_expr = "int(held + sign = 0) - int(held = 0) AS unplaced_files"
    return running_counts.selectExpr("file_type", "seq", delta_expr).filter(
        "unplaced_files != 0"
    )
