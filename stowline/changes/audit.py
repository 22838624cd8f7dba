"""Audit reports on the effects of a change log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.changes.calls import select_requests
from stowline.changes.lifetimes import filter_current_versions, build_record_versions
from stowline.changes.links import ACCOUNT_KEY, REMOVAL_KINDS
from stowline.changes.replay import History
from stowline.functions.rules import any_column_differs, is_kind
from stowline.functions.times import utc_day
from stowline.model import (
    CHANGE_KINDS,
    FILES,
    INVENTORY_TABLES,
    PLACEMENTS,
    RECORD_COLUMNS,
    Change,
    Inventory,
    TableSpec,
)
from stowline.operators.frames import lookup_join, union_all
from stowline.operators.ordered import OrderedGroups, count_before


def build_file_version_history(files: DataFrame, log: DataFrame) -> DataFrame:
    """Build each file's version history from ``add_file`` and ``delete_file``, numbered from 1."""
    timeline = OrderedGroups.plan(log, FILES.key, ["seq"])
    requests = select_requests(log, ["add_file", "delete_file"], "kind", *FILES.columns)
    versions = build_record_versions(files, FILES, requests, timeline)
    numbered = timeline.scan(
        versions.withColumn("seq", F.col("from_seq")), earlier=count_before()
    )
    version_no = (F.col("earlier") + 1).alias("version_no")
    return numbered.select("file_id", version_no, *FILES.values, "from_seq", "to_seq")


def build_copy_history(history: History) -> DataFrame:
    """Return each placement's validity interval and the request kind it was ``ended_by``, if any."""
    removals = select_requests(history.calls, [*REMOVAL_KINDS, "delete_disk"], "kind")
    causes = removals.selectExpr("seq AS to_seq", "kind AS ended_by")
    intervals = history.copies.select(
        *PLACEMENTS.key, "file_size", "from_seq", "to_seq"
    )
    return union_all(
        [
            lookup_join(intervals.filter("to_seq IS NOT NULL"), causes, "to_seq"),
            filter_current_versions(intervals),
        ]
    )


def compute_net_changes(
    inventory: Inventory, changes: Mapping[str, Change]
) -> DataFrame:
    """Return the net inserts, updates and deletes needed to sync a replica of ``inventory``."""
    change_feeds = [
        _compute_table_net_changes(inventory.table(spec), spec, changes[spec.name])
        for spec in INVENTORY_TABLES
    ]
    return union_all(change_feeds).select("change_type", "table_name", *RECORD_COLUMNS)


def _compute_table_net_changes(
    table: DataFrame, spec: TableSpec, change: Change
) -> DataFrame:
    key = list(spec.key)
    before = table.join(change.removed, change.removed.columns, "left_semi")
    joined = change.added.withColumn("_stays", F.lit(True)).join(
        before.select(*key, F.struct(*spec.columns).alias("before")), key, "full"
    )
    is_deleted = F.col("_stays").isNull()
    change_type = (
        F.when(is_deleted, "delete")
        .when(F.col("before").isNull(), "insert")
        .when(any_column_differs(spec.values, "before"), "update")
    )
    value_cols = [
        F.when(is_deleted, F.col("before")[column])
        .otherwise(F.col(column))
        .alias(column)
        for column in spec.values
    ]
    return joined.select(
        change_type.alias("change_type"),
        F.lit(spec.name).alias("table_name"),
        *key,
        *value_cols,
    ).filter("change_type IS NOT NULL")


def audit_disk_space(history: History) -> DataFrame:
    """Reconcile each disk's final free space with its files. Any shortfall is ``leaked_space``."""
    size = F.col("file_size")
    usage = history.copies.groupBy(*ACCOUNT_KEY).agg(
        F.sum(F.when(F.col("from_seq").isNull(), size)).alias("first_used"),
        F.sum(F.when(F.col("to_seq").isNull(), size)).alias("used_space"),
    )
    disks = lookup_join(history.final_disks(), usage, ACCOUNT_KEY).fillna(
        0, ["first_used", "used_space"]
    )
    capacity = F.col("opening") + F.col("first_used")
    return disks.select(
        "disk_id",
        capacity.alias("capacity"),
        "free_space",
        "used_space",
        (capacity - F.col("free_space") - F.col("used_space")).alias("leaked_space"),
        F.col("lowest").alias("lowest_free_space"),
    )


def summarize_daily_outcomes(history: History) -> DataFrame:
    """Count requests per UTC day, kind and status, with each status's share of its day and kind."""
    kind = F.when(is_kind(*CHANGE_KINDS), F.col("kind")).otherwise("unknown")
    outcomes = history.outcomes(request_day=utc_day("requested_at"))
    grouped = outcomes.groupBy("request_day", kind.alias("kind"), "status")
    counts = grouped.agg(F.count("*").alias("request_count"))
    total = F.sum("request_count").over(Window.partitionBy("request_day", "kind"))
    return counts.withColumn("share", F.col("request_count") / total)


def summarize_removals_per_disk(
    before: Inventory, removed: DataFrame, new_balances: DataFrame
) -> DataFrame:
    """Summarize the copies removed from each disk and the space refunded to it.

    ``removed`` holds the distinct files or copies that were deleted, and ``new_balances`` the
    updated free space of the refunded disks.
    """
    sizes = lookup_join(
        removed, before.files.select("file_id", "file_size"), "file_id", "inner"
    )
    copies = lookup_join(before.placements, sizes, removed.columns).groupBy("disk_id")
    copies = copies.agg(
        F.count("*").alias("held"),
        F.count("file_size").alias("files_removed"),
        F.sum("file_size").alias("freed"),
    )
    disks = before.disks.selectExpr("disk_id", "free_space AS opening")
    disks = disks.join(new_balances, "disk_id", "left").join(copies, "disk_id", "left")
    disks = disks.withColumn("free_space", F.coalesce("free_space", "opening"))
    return disks.fillna(0).selectExpr(
        "disk_id",
        "files_removed",
        "held - files_removed AS files_left",
        "free_space - opening AS refunded",
        "freed - (free_space - opening) AS lost_space",
        "free_space",
    )
