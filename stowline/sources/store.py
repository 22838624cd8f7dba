"""A store of Parquet tables with atomic multi-table commits.

Spark writes each table, or each edit to a table, to its own immutable folder. A commit is a small
JSON manifest listing the folders that make up each table. Readers use the latest commit, so they
never see a failed, rolled-back or in-progress write::

    <root>/commits/000000000007.json
    <root>/data/disks-<id>/part-*.parquet

If two writers start from the same commit, only one succeeds, provided that the file system
supports atomic renames. On an object store, run one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.model import Change
from stowline.operators.frames import empty_frame, lookup_join, union_all
from stowline.session import run_concurrently
from stowline.sources.folders import Folder

# A table is compacted once it has this many edits, or this many edits that remove rows,
# because every edit adds a folder to list and every removal adds two scans to each read.
MAX_EDITS = 200
MAX_REMOVALS = 16


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. Nothing was changed; retry the transaction."""


@dataclass
class Snapshot:
    """The tables and properties as of one commit, isolated from later commits."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    properties: dict[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def schema(self, name: str) -> StructType:
        if name not in self.tables:
            raise KeyError(f"The store at {self.root} has no table {name!r}")
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        """Return all rows added to the table, excluding those whose key a later edit removed."""
        schema = self.schema(name)
        folders_by_epoch, removals_by_key, epoch = (
            defaultdict(list),
            defaultdict(list),
            0,
        )
        for edit in self.tables[name]["edits"]:
            if "removed" in edit:
                epoch += 1
                keys = self._removed_keys(schema, edit)
                removals_by_key[tuple(edit["on"])].append(
                    keys.withColumn("_removed_in", F.lit(epoch))
                )
            if "added" in edit:
                folders_by_epoch[epoch].append(edit["added"])
        if not folders_by_epoch:
            return empty_frame(self.spark, schema)
        is_partitioned = bool(self.tables[name]["split_by"])
        rows = union_all(
            self._scan(schema, folders, is_partitioned).withColumn(
                "_added_in", F.lit(epoch)
            )
            for epoch, folders in folders_by_epoch.items()
        )
        for join_key, keys in removals_by_key.items():
            rows = lookup_join(
                rows, union_all(keys), join_key, "left_anti", "_removed_in > _added_in"
            )
        return rows.select(*schema.fieldNames())

    def last_change(self, name: str) -> Change:
        """Return the table's latest edit as it was written."""
        schema = self.schema(name)
        edit = self.tables[name]["edits"][-1]
        return Change(
            self._removed_keys(schema, edit) if "removed" in edit else None,
            self._scan(schema, [edit["added"]]) if "added" in edit else None,
        )

    def _removed_keys(self, schema: StructType, edit: dict) -> DataFrame:
        return self._scan(
            StructType([schema[column] for column in edit["on"]]), [edit["removed"]]
        )

    def _scan(
        self, schema: StructType, folders: list[str], is_partitioned: bool = False
    ) -> DataFrame:
        """Read the folders, separately if partitioned, as partition discovery needs a single root."""
        paths = [
            folder if "/" in folder else f"{self.root}/data/{folder}"
            for folder in folders
        ]
        reader = self.spark.read.schema(schema)
        return (
            union_all(map(reader.parquet, paths))
            if is_partitioned
            else reader.parquet(*paths)
        )

    def folders(self) -> set[str]:
        edits = [edit for table in self.tables.values() for edit in table["edits"]]
        return {
            edit[action]
            for edit in edits
            for action in ("removed", "added")
            if action in edit
        }


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/commits")
        self._data = Folder(spark, f"{self.root}/data")
        self._own_folders: dict[str, str] = {}

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Version 0 is the empty store."""
        version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._commits.read_text(_commit_file_name(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, self.root, version, **manifest)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def transaction(self) -> Transaction:
        return Transaction(self)

    def publish(
        self, tables: Mapping[str, DataFrame], **properties: object
    ) -> Snapshot:
        """Overwrite ``tables`` and set ``properties`` in one commit."""
        with self.transaction() as transaction:
            transaction.write(tables)
            transaction.pending.properties.update(properties)
        return transaction.pending

    def drop(self, *names: str) -> None:
        """Drop the named tables, or everything if no names are given. Missing tables are ignored.

        Data written by this instance is deleted. Data from other runs is only unreferenced, and
        then appears in ``unlisted_folders`` for the owner's retention job.
        """
        with self.transaction() as transaction:
            pending = transaction.pending
            if not names:
                names = tuple(pending.tables)
                pending.properties.clear()
            for name in names:
                pending.tables.pop(name, None)
        self.discard(
            {folder for folder, name in self._own_folders.items() if name in names}
        )

    def unlisted_folders(self) -> list[str]:
        """List folders unreferenced by the latest commit: older versions and incomplete writes."""
        referenced = self.snapshot().folders()
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in referenced
        ]

    def new_folder(self, table_name: str) -> str:
        if not table_name.isidentifier():
            raise ValueError(f"Not a valid table name: {table_name!r}")
        folder = f"{table_name}-{uuid.uuid4().hex}"
        self._own_folders[folder] = table_name
        return folder

    def discard(self, folders: set[str]) -> None:
        """Delete ``folders``, skipping any not allocated by this instance's ``new_folder``."""
        for folder in folders & self._own_folders.keys():
            self._data.child(folder).remove()
            del self._own_folders[folder]

    def record(self, snapshot: Snapshot) -> None:
        manifest = json.dumps(
            {"tables": snapshot.tables, "properties": snapshot.properties}
        )
        try:
            self._commits.publish_text(_commit_file_name(snapshot.version), manifest)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"Version {snapshot.version} of {self.root} exists"
            ) from error

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Contiguous versions need no listing."""
        low, high = 0, 1
        while self._commits.holds(_commit_file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._commits.holds(_commit_file_name(mid)):
                low = mid
            else:
                high = mid
        return low


class Transaction:
    """Staged writes that are visible only through ``pending`` until ``commit``.

    As a context manager it commits when the block ends and rolls back if the block raises.
    """

    def __init__(self, store: Store):
        self._store = store
        self._start_from(store.snapshot())

    def _start_from(self, base: Snapshot) -> None:
        self.base = base
        self.pending = Snapshot(
            base.spark,
            base.root,
            base.version,
            deepcopy(base.tables),
            deepcopy(base.properties),
        )
        self._staged: set[str] = set()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()
        else:
            self.rollback()

    def declare(
        self, name: str, schema: StructType, split_by: Sequence[str] = ()
    ) -> None:
        """Create or replace an empty table, partitioned by the ``split_by`` columns."""
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "split_by": list(split_by),
        }
        self.pending.tables[name] = {**metadata, "edits": []}

    def link(self, name: str, path: str) -> None:
        """Append the Parquet files at ``path`` by reference. They are never copied or deleted."""
        self.pending.tables[name]["edits"].append(
            {"added": Folder(self._store.spark, path).uri()}
        )

    def write(self, tables: Mapping[str, DataFrame | Change]) -> None:
        """Overwrite each table given as a DataFrame, and update each given as a ``Change``.

        A failed write rolls back the whole transaction.
        """
        tasks = []
        for name, content in tables.items():
            if isinstance(content, DataFrame):
                self.declare(name, content.schema)
                content = Change(added=content)
            tasks.append(partial(self._edits_after, name, content))
        try:
            edits_per_table = run_concurrently(self._store.spark, tasks)
        except Exception:
            self.rollback()
            raise
        for name, edits in zip(tables, edits_per_table):
            self.pending.tables[name]["edits"] = edits

    def commit(self) -> None:
        pending, base = self.pending, self.base
        if (pending.tables, pending.properties) == (base.tables, base.properties):
            return
        pending.version += 1
        try:
            self._store.record(pending)
        except ConcurrentCommitError:
            self.rollback()
            raise
        self._start_from(pending)

    def rollback(self) -> None:
        self._store.discard(self._staged)
        self._start_from(self.base)

    def _edits_after(self, name: str, change: Change) -> list[dict]:
        schema = self.pending.schema(name)
        table = self.pending.tables[name]
        edits, new_edit = table["edits"], {}
        if (
            len(edits) >= MAX_EDITS
            or sum("removed" in edit for edit in edits) >= MAX_REMOVALS
        ):
            edits, change = [], Change(
                change.removed, change.apply_to(self.pending.read(name))
            )
        if change.removed is not None:
            keys = change.removed.to(
                StructType([schema[key] for key in change.removed.columns])
            )
            new_edit.update(on=keys.columns, removed=self._stage(name, keys))
        if change.added is not None:
            rows = change.added.select(*schema.fieldNames()).to(schema)
            new_edit.update(added=self._stage(name, rows, table["split_by"]))
        return [*edits, new_edit]

    def _stage(self, name: str, rows: DataFrame, split_by: Sequence[str] = ()) -> str:
        folder = self._store.new_folder(name)
        self._staged.add(folder)
        writer = rows.write.partitionBy(*split_by).option("compression", "zstd")
        writer.parquet(f"{self._store.root}/data/{folder}")
        return folder


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
