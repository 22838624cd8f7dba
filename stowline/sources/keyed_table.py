"""A keyed table in a store, maintained from logs of inserts and deletes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.changes.keyed import replay_keyed_log
from stowline.model import Change, TableSpec
from stowline.operators.frames import lookup_join
from stowline.scratch import materialize, scratch_scope
from stowline.sources.store import Snapshot, Store


@dataclass(frozen=True)
class KeyedTable:
    store: Store
    spec: TableSpec

    @property
    def _outcomes_name(self) -> str:
        return f"{self.spec.name}_outcomes"

    @property
    def _initial_name(self) -> str:
        return f"{self.spec.name}_initial"

    def create(self, initial_rows: DataFrame | None = None) -> None:
        """Create or replace the table with ``initial_rows``, discarding all previous requests."""
        with self.store.transaction() as transaction:
            transaction.declare(self.spec.name, self.spec.schema)
            transaction.write({self.spec.name: Change(added=initial_rows)})
            tables = transaction.pending.tables
            tables[self._initial_name] = dict(tables[self.spec.name])
            tables.pop(self._outcomes_name, None)

    def apply_log(self, log: DataFrame, add_kind: str, delete_kind: str) -> None:
        """Atomically commit the log's accepted inserts, effective deletes and all outcomes.

        Already applied requests are ignored, and a late request is applied at its ``seq`` position.
        """
        name = self.spec.name
        outcomes_table = self._outcomes_name
        with scratch_scope(self.store.spark), self.store.transaction() as transaction:
            table, rollback = transaction.base.read(name), {}
            if outcomes_table in transaction.base:
                log, rollback = self._with_overtakers(log, transaction.base)
                table = rollback[name].apply_to(table)
            result = replay_keyed_log(table, self.spec, log, add_kind, delete_kind)
            if not rollback:
                transaction.declare(outcomes_table, result.outcomes.schema)
            changes = {**result.changes, outcomes_table: Change(added=result.outcomes)}
            transaction.write(
                changes | {key: rollback[key].then(changes[key]) for key in rollback}
            )

    def read(self) -> DataFrame:
        return self.store.read(self.spec.name)

    def outcomes(self) -> DataFrame:
        """Return the outcomes of all requests applied so far."""
        return self.store.read(self._outcomes_name)

    def drop(self) -> None:
        """Drop the table and its outcomes. Idempotent."""
        self.store.drop(self.spec.name, self._initial_name, self._outcomes_name)

    def _with_overtakers(
        self, log: DataFrame, snapshot: Snapshot
    ) -> tuple[DataFrame, dict]:
        """Return the requests to replay and the changes that first reset keys with late requests."""
        key_columns = list(self.spec.key)
        applied = snapshot.read(self._outcomes_name)
        log = log.select("seq", "kind", *self.spec.columns, "dry_run").distinct()
        new_requests = materialize(log.join(applied, "seq", "left_anti"))
        min_seqs = new_requests.groupBy(*key_columns).agg(F.min("seq").alias("_first"))
        late_keys = lookup_join(
            applied, min_seqs, key_columns, "left_semi", "seq > _first"
        ).select(*key_columns)
        late_keys = materialize(late_keys.distinct())
        to_replay = materialize(
            lookup_join(applied, late_keys, key_columns, "left_semi").select(
                *log.columns
            )
        )
        initial_rows = snapshot.read(self._initial_name).join(
            late_keys, key_columns, "left_semi"
        )
        return new_requests.union(to_replay), {
            self.spec.name: Change(removed=late_keys, added=initial_rows),
            self._outcomes_name: Change(removed=to_replay.select("seq")),
        }
