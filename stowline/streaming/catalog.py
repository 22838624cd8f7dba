"""Incrementally maintain the file catalog from inserts and deletes that may arrive out of order.

The current version of an id is the first valid insert after its last delete. The ``candidates``
table therefore retains only that delete and the subsequent inserts for each id; a late request can
never make earlier events relevant again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.rules import is_kind, is_valid
from stowline.model import FILES, Change
from stowline.operators.frames import lookup_join
from stowline.scratch import materialize
from stowline.sources.store import Snapshot, Store
from stowline.streaming.runner import maintain, seed

CATALOG_TABLE = "catalog"
CANDIDATES_TABLE = "candidates"


def start_catalog_stream(
    store: Store,
    files: DataFrame,
    requests: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    is_delete = is_kind("delete_file")
    events = requests.filter(is_delete | (is_kind("add_file") & is_valid(FILES)))
    events = events.select("seq", *FILES.columns, is_delete.alias("deletes"))
    catalog = files.withColumn("added_seq", F.lit(None).cast("long"))
    seed(store, {CATALOG_TABLE: catalog, CANDIDATES_TABLE: events.schema})
    return maintain(store, events, _process_batch, trigger_interval)


def _process_batch(events: DataFrame, tables: Snapshot) -> dict[str, Change]:
    affected_ids = events.select("file_id").distinct()
    history = lookup_join(
        tables.read(CANDIDATES_TABLE), affected_ids, "file_id", "left_semi"
    ).unionByName(events)
    last_deletes = (
        history.filter("deletes")
        .groupBy("file_id")
        .agg(F.max("seq").alias("deleted_at"))
    )
    retained_events = lookup_join(history, last_deletes, "file_id").filter(
        "deleted_at IS NULL OR seq >= deleted_at"
    )
    candidates = materialize(retained_events.distinct())

    # A row from the initial load is retained until its id is first deleted.
    initial_ids = (
        tables.read(CATALOG_TABLE).filter("added_seq IS NULL").select("file_id")
    )
    first_insert = F.min(F.when(~F.col("deletes"), F.struct("seq", *FILES.values)))
    resolved = (
        candidates.groupBy("file_id", "deleted_at")
        .agg(first_insert.alias("stored"))
        .join(initial_ids.withColumn("is_original", F.lit(True)), "file_id", "left")
        .filter("deleted_at IS NOT NULL OR is_original IS NULL")
    )
    upserts = resolved.filter("stored IS NOT NULL").select("file_id", "stored.*")
    return {
        CANDIDATES_TABLE: Change(removed=affected_ids, added=candidates),
        CATALOG_TABLE: Change(
            resolved.select("file_id"), upserts.withColumnRenamed("seq", "added_seq")
        ),
    }
