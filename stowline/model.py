"""Inventory data model: table schemas, constraints, and read and change request schemas.

    data_files --< placements >-- disks --< attachments >-- rams

A disk has no capacity column: ``free_space`` is a running balance that decreases when a file is
placed and increases when it is removed. ``unit_cost`` is the price per unit of size, charged for
every copy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from stowline.operators.frames import lookup_join, union_all

LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
INSTANT = TimestampType()

# Request status codes.
OK = "OK"
NOT_EXISTS = "NOT_EXISTS"
ALREADY_EXISTS = "ALREADY_EXISTS"
ERROR = "ERROR"
BAD_PARAMS = "BAD_PARAMS"


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, primary key and constraints.

    ``minimums`` maps numeric columns to their inclusive lower bounds. ``parents`` are the tables
    referenced by foreign key: this table includes their key columns, and each must contain a
    matching row. Every column is required unless it is listed in ``optional``.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    minimums: Mapping[str, int] = field(default_factory=dict)
    parents: tuple[TableSpec, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        return [column for column in self.columns if column not in self.key]

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]


FILES = TableSpec(
    "data_files",
    schema(file_id=LONG, file_type=TEXT, file_size=LONG),
    key=("file_id",),
    minimums={"file_id": 1, "file_size": 0},
)
DISKS = TableSpec(
    "disks",
    schema(disk_id=LONG, company=TEXT, speed=LONG, free_space=LONG, unit_cost=LONG),
    key=("disk_id",),
    minimums={"disk_id": 1, "speed": 1, "free_space": 0, "unit_cost": 1},
)
RAMS = TableSpec(
    "rams",
    schema(ram_id=LONG, company=TEXT, ram_size=LONG),
    key=("ram_id",),
    minimums={"ram_id": 1, "ram_size": 1},
)
PLACEMENTS = TableSpec(
    "placements",
    schema(file_id=LONG, disk_id=LONG),
    key=("file_id", "disk_id"),
    parents=(FILES, DISKS),
)
ATTACHMENTS = TableSpec(
    "attachments",
    schema(ram_id=LONG, disk_id=LONG),
    key=("ram_id", "disk_id"),
    parents=(RAMS, DISKS),
)
USERS = TableSpec("app_users", schema(user_id=LONG, user_name=TEXT), key=("user_id",))

RECORD_TABLES = (FILES, DISKS, RAMS)
LINK_TABLES = (PLACEMENTS, ATTACHMENTS)
INVENTORY_TABLES = RECORD_TABLES + LINK_TABLES

# The union of all inventory columns, used as the schema of results that span several tables.
RECORD_COLUMNS = {
    "file_id": LONG,
    "disk_id": LONG,
    "ram_id": LONG,
    "file_type": TEXT,
    "file_size": LONG,
    "company": TEXT,
    "speed": LONG,
    "free_space": LONG,
    "unit_cost": LONG,
    "ram_size": LONG,
}

# Requests are applied in ``seq`` order. Rows that share a ``seq`` are redeliveries of one request.
_REQUEST_COLUMNS = {"seq": LONG, "requested_at": INSTANT, "kind": TEXT}
CHANGE_REQUESTS = schema(**_REQUEST_COLUMNS, **RECORD_COLUMNS)
CHANGE_OUTCOMES = schema(
    **_REQUEST_COLUMNS, **RECORD_COLUMNS, status=TEXT, free_space_after=LONG
)
READ_REQUESTS = schema(
    **_REQUEST_COLUMNS, file_id=LONG, disk_id=LONG, ram_id=LONG, text_arg=TEXT
)
USER_REQUESTS = schema(**_REQUEST_COLUMNS, user_id=LONG, user_name=TEXT, dry_run=FLAG)
DUMP_LINES = schema(line_no=LONG, table_name=TEXT, raw_line=TEXT)

# Change request kinds and the tables that each one inserts into or deletes from.
INSERT_KINDS = {
    "add_file": (FILES,),
    "add_disk": (DISKS,),
    "add_ram": (RAMS,),
    "add_disk_and_file": (FILES, DISKS),
    "place_file": (PLACEMENTS,),
    "attach_ram": (ATTACHMENTS,),
}
DELETE_KINDS = {
    FILES: "delete_file",
    DISKS: "delete_disk",
    RAMS: "delete_ram",
    PLACEMENTS: "unplace_file",
    ATTACHMENTS: "detach_ram",
}
CHANGE_KINDS = (*INSERT_KINDS, *DELETE_KINDS.values())


def insert_kinds_for(spec: TableSpec) -> list[str]:
    return [kind for kind, targets in INSERT_KINDS.items() if spec in targets]


def kinds_referencing(spec: TableSpec) -> list[str]:
    """Return the request kinds whose arguments include this table's key."""
    tables = [spec, *(link for link in LINK_TABLES if spec in link.parents)]
    return [
        kind
        for table in tables
        for kind in (*insert_kinds_for(table), DELETE_KINDS[table])
    ]


@dataclass(frozen=True)
class Change:
    """A change to one table: delete the rows that match ``removed``, then append ``added``.

    ``removed`` may contain any subset of the table's columns, so disk ids alone are enough to
    delete all links to those disks. An update is a delete and an insert of the same key.
    """

    removed: DataFrame | None = None
    added: DataFrame | None = None

    @classmethod
    def upsert(cls, df: DataFrame, *key_columns: str) -> Change:
        return cls(removed=df.select(*key_columns), added=df)

    def apply_to(self, table: DataFrame) -> DataFrame:
        if self.removed is not None:
            table = lookup_join(table, self.removed, self.removed.columns, "left_anti")
        if self.added is not None:
            table = table.unionByName(self.added.select(*table.columns))
        return table

    def then(self, next_change: Change) -> Change:
        """Compose this change with ``next_change``. Both must delete by the same columns."""
        removals = [
            change.removed
            for change in (self, next_change)
            if change.removed is not None
        ]
        added = (
            next_change.added
            if self.added is None
            else next_change.apply_to(self.added)
        )
        return Change(union_all(removals) if removals else None, added)


class Inventory:
    """A snapshot of the five inventory tables, each loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Inventory:
        return cls(tables.__getitem__)

    def table(self, spec: TableSpec) -> DataFrame:
        return self._open_table(spec.name)

    @property
    def files(self) -> DataFrame:
        return self.table(FILES)

    @property
    def disks(self) -> DataFrame:
        return self.table(DISKS)

    @property
    def rams(self) -> DataFrame:
        return self.table(RAMS)

    @property
    def placements(self) -> DataFrame:
        return self.table(PLACEMENTS)

    @property
    def attachments(self) -> DataFrame:
        return self.table(ATTACHMENTS)

    def replace(self, **tables: DataFrame) -> Inventory:
        return Inventory(
            lambda name: tables[name] if name in tables else self._open_table(name)
        )

    def map_tables(self, transform: Callable[[DataFrame], DataFrame]) -> Inventory:
        return Inventory(lambda name: transform(self._open_table(name)))

    def tables(self) -> dict[str, DataFrame]:
        return {spec.name: self.table(spec) for spec in INVENTORY_TABLES}

    def changed_tables(self, changes: Mapping[str, Change]) -> dict[str, DataFrame]:
        return {
            name: change.apply_to(self._open_table(name))
            for name, change in changes.items()
        }

    def after(self, changes: Mapping[str, Change]) -> Inventory:
        return self.replace(**self.changed_tables(changes))


@dataclass(frozen=True)
class BatchResult:
    """The result of a request batch: each request with its ``status``, and the table changes."""

    outcomes: DataFrame
    changes: Mapping[str, Change]
