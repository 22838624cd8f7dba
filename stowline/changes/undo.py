"""Roll back the tail of a replayed log so that a late-arriving request can be applied in order.

A replay produces *undo entries*: for every row that a request changed, the request's ``seq``, the
row's key, whether the row ``existed`` before, and if so its previous values. Each request also has
an entry with a null ``table_name``. Rollback cost scales with the number of entries being undone,
not with the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.changes.replay import History
from stowline.model import (
    DISKS,
    FLAG,
    INVENTORY_TABLES,
    LONG,
    RECORD_COLUMNS,
    TEXT,
    Change,
    Inventory,
    TableSpec,
    schema,
)
from stowline.operators.frames import union_all
from stowline.scratch import materialize

UNDO_LOG_SCHEMA = schema(seq=LONG, table_name=TEXT, existed=FLAG, **RECORD_COLUMNS)
ROW_KEY = ["table_name", "file_id", "disk_id", "ram_id"]


def build_undo_entries(history: History) -> DataFrame:
    """Build the undo log. A disk balance change records only the previous ``free_space``."""

    def build_table_entries(spec: TableSpec, versions: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, from_seq, false, to_seq, true) AS (seq, existed)"
        entries = versions.selectExpr(
            unpivot_expr, f"'{spec.name}' AS table_name", *spec.columns
        )
        return entries.filter("seq IS NOT NULL")

    disks = history.closed_disks.withColumnRenamed("life", "from_seq")
    tables = history.files, disks, history.rams, history.copies, history.attachments
    balance_entries = history.movements.selectExpr(
        "seq",
        f"'{DISKS.name}' AS table_name",
        "true AS existed",
        "disk_id",
        "earlier free_space",
    )
    return union_all(
        [
            history.calls.select("seq"),
            balance_entries,
            *map(build_table_entries, INVENTORY_TABLES, tables),
        ]
    )


def build_rollback_changes(
    inventory: Inventory, entries: DataFrame
) -> dict[str, Change]:
    """Build the changes that roll back ``entries``, which must be the inventory's most recent."""
    before_image = F.struct(
        "existed", *(name for name in RECORD_COLUMNS if name not in ROW_KEY)
    )
    full_image_seq = F.when(F.col("company").isNotNull(), F.col("seq"))
    prior_rows = entries.filter("table_name IS NOT NULL").groupBy(*ROW_KEY)
    prior_rows = prior_rows.agg(
        F.min_by(before_image, "seq").alias("first"),
        F.min_by(before_image, full_image_seq).alias("whole"),
    )
    prior_rows = materialize(prior_rows.select(*ROW_KEY, "first.*", "whole"))

    def build_table_rollback(spec: TableSpec) -> Change:
        affected = prior_rows.filter(F.col("table_name") == spec.name)
        restored = affected.filter("existed")
        if spec is DISKS:
            current = inventory.disks.select("disk_id", F.struct("*").alias("current"))
            static_cols = [name for name in DISKS.values if name != "free_space"]
            static_values = {
                name: F.coalesce(f"whole.{name}", f"current.{name}")
                for name in static_cols
            }
            restored = materialize(
                restored.join(current, "disk_id", "left").withColumns(static_values)
            )
        return Change(
            removed=affected.select(*spec.key), added=restored.select(*spec.columns)
        )

    return {spec.name: build_table_rollback(spec) for spec in INVENTORY_TABLES}
