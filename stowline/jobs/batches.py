"""Jobs that apply one kind of change request to a store, initialized from the snapshot if new.

Each job atomically commits only its changes and request outcomes, then builds its report from the
committed data. Jobs that share a store see earlier jobs' changes and never apply a request twice.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.analytics.questions import answer_reads
from stowline.changes import batches
from stowline.changes.audit import summarize_removals_per_disk
from stowline.changes.keyed import upsert_rows
from stowline.jobs.common import (
    load_change_log,
    load_inventory,
    get_output_store,
    load_read_log,
    get_target_store,
)
from stowline.model import (
    ATTACHMENTS,
    DISKS,
    LINK_TABLES,
    OK,
    USERS,
    Inventory,
    TableSpec,
)
from stowline.operators.frames import lookup_join
from stowline.scratch import materialize, materialize_all
from stowline.sources.inventory_store import Operation
from stowline.sources.keyed_table import KeyedTable
from stowline.sources.parquet import read_table
from stowline.sources.store import Snapshot


class _AppliedBatch(NamedTuple):
    before: Inventory
    saved: Snapshot
    outcomes: DataFrame


def _apply_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    kind: str,
    operation: Operation,
) -> _AppliedBatch:
    store = get_target_store(spark, data_dir, out_dir)
    store.create_over(data_dir)
    before = store.inventory()
    outcomes = store.apply(operation, load_change_log(spark, data_dir, kind))
    return _AppliedBatch(before, store.snapshot(), outcomes)


def _summarize_removals(batch: _AppliedBatch) -> DataFrame:
    placement_change, disk_change = map(
        batch.saved.last_change, ("placements", "disks")
    )
    return summarize_removals_per_disk(
        batch.before, placement_change.removed, disk_change.added
    )


def _join_stored_rows(outcomes: DataFrame, stored: DataFrame) -> DataFrame:
    key = stored.columns[0]
    return lookup_join(outcomes.select("seq", key, "status"), stored, key)


def _add_removed_link_counts(
    batch: _AppliedBatch, key: str, link_specs: tuple[TableSpec, ...]
) -> DataFrame:
    outcomes = batch.outcomes
    for spec in link_specs:
        removed_count = F.zeroifnull(F.when(F.col("status") == OK, F.col("count")))
        outcomes = lookup_join(
            outcomes, batch.before.table(spec).groupBy(key).count(), key
        )
        outcomes = outcomes.withColumn(f"{spec.name}_removed", removed_count).drop(
            "count"
        )
    return outcomes


def add_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert files and return each request's status and the final values stored for its ID."""
    _, snapshot, outcomes = _apply_batch(
        spark, data_dir, out_dir, "add_file", batches.add_files
    )
    stored = snapshot.read("data_files").toDF("file_id", "stored_type", "stored_size")
    return _join_stored_rows(outcomes, stored)


def add_disks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert disks and return each request's status and the final values stored for its ID."""
    _, snapshot, outcomes = _apply_batch(
        spark, data_dir, out_dir, "add_disk", batches.add_disks
    )
    stored = snapshot.read("disks").toDF(
        "disk_id", *(f"stored_{name}" for name in DISKS.values)
    )
    return _join_stored_rows(outcomes, stored)


def add_rams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert RAM modules and return each request's status and the final values for its ID."""
    _, snapshot, outcomes = _apply_batch(
        spark, data_dir, out_dir, "add_ram", batches.add_rams
    )
    stored = snapshot.read("rams").toDF("ram_id", "stored_company", "stored_size")
    return _join_stored_rows(outcomes, stored)


def add_disks_and_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each disk and file pair atomically and return each request's status."""
    batch = _apply_batch(
        spark, data_dir, out_dir, "add_disk_and_file", batches.add_disks_and_files
    )
    return batch.outcomes.select("seq", "file_id", "disk_id", "status")


def delete_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete files and all their replicas, and report removals and reclaimed space per disk."""
    batch = _apply_batch(spark, data_dir, out_dir, "delete_file", batches.delete_files)
    return _summarize_removals(batch).drop("lost_space")


def delete_disks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete disks and return each request's status and cascade-deleted link counts."""
    batch = _apply_batch(spark, data_dir, out_dir, "delete_disk", batches.delete_disks)
    return _add_removed_link_counts(batch, "disk_id", LINK_TABLES)


def delete_rams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete RAM modules and return each request's status and cascade-deleted attachment count."""
    batch = _apply_batch(spark, data_dir, out_dir, "delete_ram", batches.delete_rams)
    return _add_removed_link_counts(batch, "ram_id", (ATTACHMENTS,))


def place_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Place files on disks if they fit, and return each request's status and remaining space."""
    return _apply_batch(
        spark, data_dir, out_dir, "place_file", batches.place_files
    ).outcomes


def unplace_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove files from all their disks, and report reclaimed and leaked space per disk."""
    batch = _apply_batch(
        spark, data_dir, out_dir, "unplace_file", batches.unplace_files
    )
    return _summarize_removals(batch).drop("files_left")


def unplace_single_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove only the specified replicas, and report removals and reclaimed space per disk."""
    batch = _apply_batch(
        spark, data_dir, out_dir, "unplace_file", batches.unplace_single_copies
    )
    return _summarize_removals(batch).drop("lost_space")


def attach_rams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attach RAM modules to disks and return each request's status."""
    batch = _apply_batch(spark, data_dir, out_dir, "attach_ram", batches.attach_rams)
    return batch.outcomes.drop("reason")


def detach_rams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detach RAM modules from the specified disks and return each request's status."""
    return _apply_batch(
        spark, data_dir, out_dir, "detach_ram", batches.detach_rams
    ).outcomes


def upsert_disks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid record for each disk and quarantine invalid records."""
    disks = load_inventory(spark, data_dir).disks
    upsert_result = upsert_rows(
        disks, DISKS, load_change_log(spark, data_dir, "add_disk")
    )
    merged = materialize(upsert_result.rows)
    tables = {
        DISKS.name: merged.select(*DISKS.columns),
        "quarantine": upsert_result.rejected,
    }
    get_output_store(spark, out_dir).publish(tables)
    return merged


def change_then_ask(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all eleven change kinds in sequence to one store, then answer every read request."""
    store = get_target_store(spark, data_dir, out_dir)
    store.create(load_inventory(spark, data_dir))
    for kind, operation in batches.OPERATIONS.items():
        store.apply(operation, load_change_log(spark, data_dir, kind))
    # Ten query kinds read these tables, so materialize them to merge their deltas only once.
    tables = store.inventory().tables()
    inventory = Inventory.of(**dict(zip(tables, materialize_all(*tables.values()))))
    return answer_reads(inventory, load_read_log(spark, data_dir))


def _apply_user_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> KeyedTable:
    users = KeyedTable(get_output_store(spark, out_dir), USERS)
    users.create(read_table(spark, data_dir, USERS.name))
    users.apply_log(
        read_table(spark, data_dir, "user_requests"), "add_user", "delete_user"
    )
    return users


def replay_user_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the log of user inserts, deletes and dry runs, and return the final users table."""
    return _apply_user_requests(spark, data_dir, out_dir).read()


def user_request_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the status and affected row count of every user insert, delete and dry run."""
    outcomes = _apply_user_requests(spark, data_dir, out_dir).outcomes()
    return outcomes.select("seq", "kind", "user_id", "status", "rows_affected")
