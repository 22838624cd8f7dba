"""Jobs that process the full change log, with all request kinds interleaved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.analytics import billing, past_lists, time_travel
from stowline.changes import audit
from stowline.changes.replay import History, replay
from stowline.functions.rules import is_kind
from stowline.jobs.common import (
    all_rows,
    load_change_log,
    load_inventory,
    get_inventory_store,
    get_output_store,
    publish_table,
    load_read_log,
    get_target_store,
)
from stowline.model import ATTACHMENTS, RAMS, Change, TableSpec, kinds_referencing
from stowline.operators.frames import empty_frame
from stowline.scratch import materialize, scratch_scope
from stowline.sources.inventory_store import (
    LOG_OUTCOMES_TABLE,
    InventoryStore,
    stage_log,
)


def _load_history(
    spark: SparkSession,
    data_dir: str,
    without: Sequence[TableSpec] = (),
    priced: bool = False,
) -> History:
    """Replay the change log, excluding the tables in ``without`` and requests that reference them.

    Files and disks never depend on RAM modules or attachments, so those are safe to exclude.
    """
    inventory = load_inventory(spark, data_dir)
    log = load_change_log(spark, data_dir)
    for spec in without:
        inventory = inventory.replace(**{spec.name: empty_frame(spark, spec.schema)})
        log = log.filter(~is_kind(*kinds_referencing(spec)))
    return replay(inventory, log, priced=priced)


def replay_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log to the store at ``out_dir``, initialized from the snapshot if new."""
    store = get_target_store(spark, data_dir, out_dir)
    store.create(load_inventory(spark, data_dir))
    store.apply_log(load_change_log(spark, data_dir))
    return store.read(LOG_OUTCOMES_TABLE).select(
        "seq", "kind", "status", "free_space_after"
    )


def resume_change_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: apply the log in three batches, interrupting the second.

    After the interruption, every batch is resubmitted to a new store instance at the same path.
    Returns the final inventory rows.
    """
    log = load_change_log(spark, data_dir)
    low, high = log.approxQuantile("seq", [1 / 3, 2 / 3], 0.01) or (0, 0)
    seq = F.col("seq")
    batches = [
        log.filter(seq <= low),
        log.filter((seq > low) & (seq <= high)),
        log.filter(seq > high),
    ]

    store = get_inventory_store(spark, out_dir)
    store.create(load_inventory(spark, data_dir))
    store.apply_log(batches[0])
    stage_log(store.transaction(), batches[1])

    reopened_store = InventoryStore(spark, store.root)
    for batch in batches:
        reopened_store.apply_log(batch)
    return all_rows(reopened_store.inventory())


def point_in_time_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record for each lookup as of its request time."""
    history = _load_history(spark, data_dir, without=[ATTACHMENTS])
    return time_travel.answer_lookups_as_of(history, load_read_log(spark, data_dir))


def point_in_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each mean size, RAM, cost or exclusivity query as of its request time."""
    history = _load_history(spark, data_dir, priced=True)
    return time_travel.answer_values_as_of(history, load_read_log(spark, data_dir))


def point_in_time_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each query for fitting files or close files as of its request time."""
    return past_lists.answer_lists_as_of(
        _load_history(spark, data_dir), load_read_log(spark, data_dir)
    )


def daily_storage_bill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish end-of-day storage usage and cost by day and file type."""
    with scratch_scope(spark):
        history = _load_history(
            spark, data_dir, without=[RAMS, ATTACHMENTS], priced=True
        )
        bill = billing.compute_daily_bill(history, load_change_log(spark, data_dir))
        return publish_table(bill, "daily_bill", out_dir)


def file_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every version of each file ID, with the requests that created and deleted it."""
    files = load_inventory(spark, data_dir).files
    versions = audit.build_file_version_history(files, load_change_log(spark, data_dir))
    return publish_table(versions, "file_versions", out_dir)


def copy_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each placement's validity interval, with the requests that opened and closed it."""
    with scratch_scope(spark):
        history = _load_history(spark, data_dir, without=[RAMS, ATTACHMENTS])
        return publish_table(audit.build_copy_history(history), "copy_history", out_dir)


def net_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the change log's net inserts, updates and deletes, partitioned by table."""
    with scratch_scope(spark), get_output_store(
        spark, out_dir
    ).transaction() as transaction:
        history = _load_history(spark, data_dir)
        feed = audit.compute_net_changes(history.displaced(), history.changes())
        transaction.declare("feed", feed.schema, split_by=["table_name"])
        transaction.write({"feed": Change(added=feed)})
    return transaction.pending.read("feed")


def space_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each disk's final free space against its files to detect leaked space."""
    return audit.audit_disk_space(
        _load_history(spark, data_dir, without=[RAMS, ATTACHMENTS])
    )


def daily_request_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish outcomes by kind, partitioned by day. A rerun overwrites only the days it covers."""
    with scratch_scope(spark), get_output_store(
        spark, out_dir
    ).transaction() as transaction:
        report = materialize(
            audit.summarize_daily_outcomes(_load_history(spark, data_dir))
        )
        if "daily_outcomes" not in transaction.base:
            transaction.declare(
                "daily_outcomes", report.schema, split_by=["request_day"]
            )
        transaction.write({"daily_outcomes": Change.upsert(report, "request_day")})
    return transaction.pending.read("daily_outcomes")
