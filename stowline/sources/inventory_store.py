"""A persistent inventory of five tables and their views, updated in batches.

The store records the outcome of every request and never applies the same ``seq`` twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics import questions, views
from stowline.changes.replay import replay, prune_inventory
from stowline.changes.undo import (
    UNDO_LOG_SCHEMA,
    build_rollback_changes,
    build_undo_entries,
)
from stowline.model import (
    CHANGE_OUTCOMES,
    CHANGE_REQUESTS,
    INVENTORY_TABLES,
    PLACEMENTS,
    BatchResult,
    Change,
    Inventory,
)
from stowline.operators.frames import lookup_join, union_all
from stowline.scratch import materialize, scratch_scope
from stowline.sources.parquet import table_path
from stowline.sources.store import Snapshot, Store, Transaction

Operation = Callable[[Inventory, DataFrame], BatchResult]

LOG_OUTCOMES_TABLE = "outcomes"
UNDO_TABLE = "undo"
LAST_SEQ_PROPERTY = "last_seq"
VIEWS = "views"


class InventoryStore(Store):
    def exists(self) -> bool:
        return VIEWS in self.snapshot().properties

    def create(self, initial_inventory: Inventory | None = None) -> bool:
        """Create the tables and views from ``initial_inventory``, unless the store exists."""
        with self.transaction() as transaction:
            if VIEWS in transaction.base.properties:
                return False
            stage_inventory(transaction, initial_inventory)
        return True

    def create_over(self, data_dir: str) -> bool:
        """Like ``create``, but reference the data in place. ``data_dir`` must not change."""
        with self.transaction() as transaction:
            if VIEWS in transaction.base.properties:
                return False
            stage_inventory(transaction, None)
            for spec in INVENTORY_TABLES:
                transaction.link(spec.name, table_path(data_dir, spec.name))
        return True

    def load(self, inventory: Inventory | None) -> None:
        """Overwrite the store with ``inventory``, discarding all previous rows and requests."""
        with self.transaction() as transaction:
            stage_inventory(transaction, inventory)

    def clear(self) -> None:
        """Truncate all tables, keeping the schemas and views."""
        if self.exists():
            self.load(None)

    def drop_inventory(self) -> None:
        """Drop the views, the tables and their data. Idempotent."""
        views.drop_temp_views(self.spark)
        self.drop()

    def inventory(self, version: int | None = None) -> Inventory:
        return Inventory(self.snapshot(version).read)

    def view(self, name: str) -> DataFrame:
        snapshot = self.snapshot()
        if name not in snapshot.properties.get(VIEWS, ()):
            raise KeyError(f"The store at {self.root} has no view {name!r}")
        return views.get_relation(Inventory(snapshot.read), name)

    def ask(self, kind: str, *keys: object) -> DataFrame:
        """Run the ``kind`` query for the given keys, numbering them by ``seq`` from 0."""
        return questions.ask(self.inventory(), kind, keys)

    def apply(self, operation: Operation, requests: DataFrame) -> DataFrame:
        """Commit a batch operation's changes and outcomes, and return all its outcomes to date.

        The batch runs against the current inventory regardless of its seqs, so it also seals the
        store (see ``seal``).
        """
        with self.transaction() as transaction:
            outcomes_table = stage_batch(transaction, operation, requests)
        return transaction.pending.read(outcomes_table)

    def apply_log(self, log: DataFrame) -> bool:
        """Commit the unapplied requests of a mixed log, and return whether there were any.

        Logs may arrive out of order. A late request is applied at its ``seq`` position, and applied
        requests with a higher ``seq`` are replayed, going back no further than the last ``seal``.
        """
        with self.transaction() as transaction:
            return stage_log(transaction, log)

    def seal(self) -> None:
        """Finalize all existing outcomes by truncating the undo log."""
        with self.transaction() as transaction:
            transaction.declare(UNDO_TABLE, UNDO_LOG_SCHEMA)


def stage_inventory(transaction: Transaction, inventory: Inventory | None) -> None:
    """Recreate the tables and views, and populate the tables from ``inventory``."""
    for name in _list_outcome_tables(transaction.pending):
        del transaction.pending.tables[name]
    transaction.declare(LOG_OUTCOMES_TABLE, CHANGE_OUTCOMES)
    transaction.declare(UNDO_TABLE, UNDO_LOG_SCHEMA)
    transaction.pending.properties.pop(LAST_SEQ_PROPERTY, None)
    transaction.pending.properties[VIEWS] = list(views.DERIVED_VIEWS)
    for spec in INVENTORY_TABLES:
        transaction.declare(spec.name, spec.schema)
    if inventory is not None:
        transaction.write(
            {name: Change(added=df) for name, df in inventory.tables().items()}
        )


def stage_batch(
    transaction: Transaction, operation: Operation, requests: DataFrame
) -> str:
    """Stage a batch's changes and outcomes, and return the name of its outcomes table."""
    pending = transaction.pending
    outcomes_table = f"{LOG_OUTCOMES_TABLE}_of_{operation.__name__}"
    with scratch_scope(requests.sparkSession):
        result = operation(
            Inventory(pending.read), _filter_unapplied_requests(requests, pending)
        )
        if outcomes_table not in pending:
            transaction.declare(outcomes_table, result.outcomes.schema)
        transaction.declare(UNDO_TABLE, UNDO_LOG_SCHEMA)
        transaction.write(
            {**result.changes, outcomes_table: Change(added=result.outcomes)}
        )
    return outcomes_table


def stage_log(transaction: Transaction, log: DataFrame) -> bool:
    """Stage a log's changes, outcomes and last seq so that they commit atomically."""
    with scratch_scope(log.sparkSession):
        changes = compute_log_changes(log, transaction.pending)
        transaction.write(changes)
    return bool(changes)


def compute_log_changes(log: DataFrame, pending: Snapshot) -> dict[str, Change]:
    """Return the changes for the new requests in ``log`` and set the last seq in ``pending``."""
    log = _filter_unapplied_requests(log.select(*CHANGE_REQUESTS.names), pending)
    min_seq, max_seq, row_count = log.agg(
        F.min("seq"), F.max("seq"), F.count("*")
    ).first()
    if not row_count:
        return {}

    inventory, rollback = Inventory(pending.read), {}
    last_applied_seq = pending.properties.get(LAST_SEQ_PROPERTY, min_seq)
    if min_seq < last_applied_seq:
        undo_entries = materialize(
            pending.read(UNDO_TABLE).filter(F.col("seq") > min_seq)
        )
        retraction = Change(
            removed=undo_entries.filter("table_name IS NULL").select("seq")
        )
        later_requests = (
            pending.read(LOG_OUTCOMES_TABLE)
            .filter(F.col("seq") > min_seq)
            .select(*log.columns)
        )
        log = log.union(
            materialize(later_requests.join(retraction.removed, "seq", "left_semi"))
        )
        max_seq = max(max_seq, last_applied_seq)
        row_count = row_count + retraction.removed.count()
        rollback = build_rollback_changes(inventory, undo_entries)
        inventory = inventory.after(rollback)
        rollback |= {LOG_OUTCOMES_TABLE: retraction, UNDO_TABLE: retraction}

    pruned_inventory = prune_inventory(inventory, log)
    if (
        pruned_inventory is inventory
        and len(pending.tables[PLACEMENTS.name]["edits"]) > 1
    ):
        pruned_inventory = inventory.replace(
            placements=materialize(inventory.placements)
        )
    history = replay(pruned_inventory, log, row_count, priced=False)
    records = {
        LOG_OUTCOMES_TABLE: history.outcomes(),
        UNDO_TABLE: build_undo_entries(history),
    }
    changes = history.changes() | {
        name: Change(added=df) for name, df in records.items()
    }
    pending.properties[LAST_SEQ_PROPERTY] = max_seq
    return changes | {
        name: change.then(changes[name]) for name, change in rollback.items()
    }


def _list_outcome_tables(snapshot: Snapshot) -> list[str]:
    """Return the names of the outcome tables for logs and for each batch operation."""
    return [
        name
        for name in snapshot.tables
        if name.partition("_of_")[0] == LOG_OUTCOMES_TABLE
    ]


def _filter_unapplied_requests(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the requests with no outcome yet, reading only the outcomes in their seq range.

    Requests above the highest applied seq in that range must be new, so they skip the anti join.
    """
    non_empty_tables = [
        name
        for name in _list_outcome_tables(snapshot)
        if snapshot.tables[name]["edits"]
    ]
    if not non_empty_tables:
        return requests
    in_range = F.col("seq").between(*requests.agg(F.min("seq"), F.max("seq")).first())
    applied_seqs = union_all(
        snapshot.read(name).filter(in_range).select("seq") for name in non_empty_tables
    )
    last_applied_seq = applied_seqs.agg(F.max("seq")).first()[0]
    if last_applied_seq is None:
        return requests
    is_new = F.col("seq").isNotNull() & (F.col("seq") > last_applied_seq)
    late_requests = lookup_join(
        requests.filter(~is_new), applied_seqs, "seq", "left_anti"
    )
    return requests.filter(is_new).union(materialize(late_requests))
