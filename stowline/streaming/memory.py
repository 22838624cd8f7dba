"""Incrementally maintain each disk's RAM totals as modules are attached and detached.

The request with the highest seq determines whether a module is attached to a disk. The ``links``
table stores that request for each pair, so duplicate and stale requests have no effect.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.analytics.disks import NO_RAM, enrich_attachments, compute_memory_per_disk
from stowline.functions.rules import is_kind
from stowline.model import ATTACHMENTS, Change, Inventory
from stowline.scratch import materialize
from stowline.sources.store import Snapshot, Store
from stowline.streaming.runner import maintain, seed
from stowline.streaming.totals import add_to_totals

LINKS_TABLE = "links"
DISK_MEMORY_TABLE = "disk_memory"


def start_memory_stream(
    store: Store,
    inventory: Inventory,
    requests: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    links = inventory.attachments.withColumns(
        {"seq": F.lit(None).cast("long"), "attached": F.lit(True)}
    )
    totals = inventory.disks.select("disk_id").join(
        compute_memory_per_disk(inventory), "disk_id", "left"
    )
    seed(store, {LINKS_TABLE: links, DISK_MEMORY_TABLE: totals.fillna(0)})
    events = requests.filter(is_kind("attach_ram", "detach_ram")).select(
        *ATTACHMENTS.key, "seq", is_kind("attach_ram").alias("attached")
    )
    return maintain(store, events, partial(_process_batch, inventory), trigger_interval)


def read_ram_totals(store: Store) -> DataFrame:
    total_ram = F.when(F.col("module_count") > 0, F.col("attached_ram")).otherwise(
        NO_RAM
    )
    is_exclusive = F.col("foreign_modules") == 0
    return store.read(DISK_MEMORY_TABLE).select(
        "disk_id",
        "module_count",
        total_ram.alias("total_ram"),
        is_exclusive.alias("is_exclusive"),
    )


def _process_batch(
    inventory: Inventory, events: DataFrame, tables: Snapshot
) -> dict[str, Change]:
    key_columns = list(ATTACHMENTS.key)
    latest_events = events.groupBy(*key_columns).agg(
        F.max("seq").alias("seq"), F.max_by("attached", "seq").alias("attached")
    )
    previous_links = tables.read(LINKS_TABLE).selectExpr(
        *key_columns, "seq AS old_seq", "attached AS was_attached"
    )
    sign = F.col("attached").cast("long") - F.zeroifnull(
        F.col("was_attached").cast("long")
    )
    updates = materialize(
        enrich_attachments(inventory.replace(attachments=latest_events))
        .join(previous_links, key_columns, "left")
        .filter("old_seq IS NULL OR seq > old_seq")
        .select(*latest_events.columns, "ram_size", "is_foreign", sign.alias("sign"))
    )
    totals_change = add_to_totals(
        tables.read(DISK_MEMORY_TABLE),
        "disk_id",
        updates.filter("sign != 0"),
        module_count=F.lit(1),
        attached_ram=F.col("ram_size"),
        foreign_modules=F.col("is_foreign").cast("long"),
    )
    return {
        LINKS_TABLE: Change.upsert(updates, *key_columns),
        DISK_MEMORY_TABLE: totals_change,
    }
