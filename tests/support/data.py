"""Helpers for reading, writing and generating test data folders."""

from __future__ import annotations

import random
from collections import defaultdict, namedtuple
from datetime import UTC, datetime, timedelta
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stowline.model import CHANGE_KINDS, INVENTORY_TABLES, Inventory
from stowline.sources.parquet import RESTORED_PREFIX, SCHEMAS


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in schema order, or from dicts that may omit columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_long_df(spark, column_names, rows):
    columns = zip(column_names.split(), zip(*rows))
    return spark.createDataFrame(
        pa.table({name: pa.array(values, pa.int64()) for name, values in columns})
    )


def make_inventory(spark, **tables):
    return Inventory(lambda name: make_df(spark, name, tables.get(name, [])))


def write_data_folder(folder, part="0", **tables):
    """Write one Parquet part file per table. Tables that are not given get an empty file."""
    for name in SCHEMAS:
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_dir / f"{part}.parquet"
        )
    return DataFolder(folder)


def rows_of(table):
    """Collect a DataFrame or Arrow table as named tuples, with timestamps as naive UTC datetimes."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values) for values in zip(*(column.to_pylist() for column in columns))
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point columns."""

    def sort_rows(rows):
        def sort_key(row):
            return [
                (value is None, 0 if isinstance(value, float) else value)
                for value in row
            ]

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left, right):
        both_float = isinstance(left, float) and isinstance(right, float)
        return (
            isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_float
            else left == right
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(values_match, actual_row, expected_row))
        )
    assert len(actual) == len(expected)


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


class DataFolder:
    """A data folder loaded into memory, exposing each table's rows as an attribute."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.tables = {
            name: pq.read_table(f"{folder}/{name}.parquet") for name in SCHEMAS
        }
        vars(self).update({name: rows_of(table) for name, table in self.tables.items()})
        self.file = {row.file_id: row for row in self.data_files}
        self.disk = {row.disk_id: row for row in self.disks}
        self.ram = {row.ram_id: row for row in self.rams}

    def calls(self, table_name, *kinds):
        """Return requests of the given kinds (default: all), deduplicated and sorted by ``seq``."""
        rows_by_seq = {
            row.seq: row
            for row in getattr(self, table_name)
            if not kinds or row.kind in kinds
        }
        return [rows_by_seq[seq] for seq in sorted(rows_by_seq)]

    def sql(self, query):
        with duckdb.connect() as conn:
            for name, table in self.tables.items():
                conn.register(name, table)
            return conn.sql(query).to_arrow_table()


def make_edge_case_tables(seed, calls=1500):
    """Generate a small synthetic inventory and request logs with frequent conflicts.

    A few ids are reused heavily, traffic is skewed towards one disk and one file, free space is
    low, and any argument may be null, out of range or inconsistently formatted.
    """
    rng = random.Random(seed)
    file_types = ["log", "LOG", "log ", "", "jpg", "it's", "é", "é"]
    companies = ["Acme", "ACME", " acme", "Acme ", "Ｚed", "Zed", "O'Tarvixen", ""]
    large_id = 1 << 40
    file_ids = [*range(1, 60), *range(large_id, large_id + 20)]
    disk_ids = [*range(1, 30), large_id]

    def sample_nullable(values, hot_key=None):
        draw = rng.random()
        return (
            None
            if draw < 0.04
            else hot_key if hot_key and draw < 0.35 else rng.choice(values)
        )

    def make_base_request(seq, kinds):
        timestamp = datetime(1969, 12, 31, 21, tzinfo=UTC) + timedelta(
            minutes=rng.randrange(400), days=rng.choice([0, 0, 0, 2, 9])
        )
        return {
            "seq": seq,
            "requested_at": sample_nullable([timestamp]),
            "kind": sample_nullable([*kinds, "Get_File "]),
        }

    def sample_ids():
        return {
            "file_id": sample_nullable([*file_ids, 0, -1], hot_key=3),
            "disk_id": sample_nullable([*disk_ids, 0], hot_key=2),
            "ram_id": sample_nullable(range(-1, 12), hot_key=1),
        }

    def make_change_request(seq):
        frequent_kinds = ["place_file"] * 14 + [
            "add_file",
            "add_disk_and_file",
            "attach_ram",
        ] * 3
        return {
            **make_base_request(
                seq,
                [*CHANGE_KINDS, *frequent_kinds, "add_ram", "add_disk", "detach_ram"],
            ),
            **sample_ids(),
            "file_type": sample_nullable(file_types),
            "file_size": sample_nullable(range(-1, 12)),
            "company": sample_nullable(companies),
            "speed": sample_nullable(range(9)),
            "free_space": sample_nullable(range(-1, 40)),
            "unit_cost": sample_nullable(range(9)),
            "ram_size": sample_nullable([0, 1, 2, 4, 8, 65536]),
        }

    def make_read_request(seq):
        kinds = (
            "get_file get_disk get_ram close_files avg_file_size disk_total_ram cost_by_type "
            "company_exclusive files_fitting_disk files_fitting_disk_and_ram"
        )
        return {
            **make_base_request(seq, kinds.split()),
            **sample_ids(),
            "text_arg": sample_nullable([*file_types, "SIX", None], "log"),
        }

    def make_user_request(seq):
        user = {
            "user_id": sample_nullable(range(-2, 9), hot_key=1),
            "user_name": sample_nullable(["", "x", " y "]),
        }
        kinds = ["add_user", "delete_user"] * 4
        return {
            **make_base_request(seq, kinds),
            **user,
            "dry_run": rng.choice([True, False, None]),
        }

    def make_import_line(line_number):
        table = sample_nullable(
            ["data_files", "disks", "rams", "placements", "attachments", "DISKS"]
        )
        num_fields = len(SCHEMAS.get(table, "ab")) + (rng.random() < 0.05)
        edge_values = [
            "\\N",
            "",
            " +03 ",
            "-1",
            "0",
            "1.0",
            "1e2",
            "٣",
            "2\n",
            str(2**63),
            str(-(2**63)),
        ]
        fields = [
            rng.choice(edge_values if rng.random() < 0.15 else "123456")
            for _ in range(num_fields)
        ]
        return line_number, table, sample_nullable(["\t".join(fields)])

    def duplicate_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    stored_file_ids = file_ids[:50] + file_ids[-12:]
    stored_disk_ids = disk_ids[:22]
    placements = {
        (file_id, disk_id)
        for file_id in stored_file_ids
        for disk_id in rng.sample(
            stored_disk_ids[:16], rng.choice([0, 1, 1, 1, 1, 2, 2, 3, 5, 9])
        )
    }
    placements |= {
        (file_id, mirror_id)
        for file_id, disk_id in placements
        if disk_id == 1
        for mirror_id in (17, 18)
    }
    placements |= {(3, 18), (3, 19), (3, 20)}
    tables = {
        "data_files": [
            (file_id, rng.choice(file_types), rng.randrange(12))
            for file_id in stored_file_ids
        ],
        "disks": [
            (
                disk_id,
                rng.choice(companies),
                rng.randint(1, 4),
                rng.choice([0, 1, 5, 9, 30]),
                disk_id % 5 + 1,
            )
            for disk_id in stored_disk_ids
        ],
        "rams": [
            (ram_id, rng.choice(companies), rng.choice([1, 3, 65536]))
            for ram_id in range(1, 9)
        ],
        "placements": sorted(placements),
        "attachments": sorted(
            {(rng.randint(1, 7), rng.choice(stored_disk_ids)) for _ in range(25)}
        ),
        "change_requests": duplicate_and_shuffle(
            [make_change_request(2 * index - 100) for index in range(calls)]
        ),
        "read_requests": duplicate_and_shuffle(
            [make_read_request(2 * index - 101) for index in range(calls)]
        ),
        "user_requests": duplicate_and_shuffle(
            [make_user_request(index) for index in range(200)]
        ),
        "app_users": [(0, ""), (1, "x"), (-2, "x")],
        "import_lines": duplicate_and_shuffle(
            [make_import_line(line_number) for line_number in range(300)]
        ),
    }

    def corrupt_row(row):
        corrupt_values = {int: [None, 0, 2, 77], str: [None, "log", "Acme"]}
        return [
            rng.choice(corrupt_values[type(value)]) if rng.random() < 0.1 else value
            for value in row
        ]

    for spec in INVENTORY_TABLES:
        rows = tables[spec.name]
        tables[RESTORED_PREFIX + spec.name] = [
            corrupt_row(row) for row in rng.choices(rows, k=len(rows) + 9)
        ]
    return tables
