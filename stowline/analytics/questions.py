"""Answer a log of read requests against a single inventory snapshot.

A key of the wrong type leaves its expected column null: a string passed as an id is stored in
``text_arg``, and a number passed as a file type is stored in ``file_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.analytics.closeness import close_files
from stowline.analytics.costs import cost_by_type
from stowline.analytics.disks import (
    TYPE_MISMATCH,
    NO_RAM,
    compute_memory_per_disk,
    filter_to_disks,
    compute_usage_per_disk,
)
from stowline.analytics.fitting import highest_fitting_files, lowest_files_fitting_ram
from stowline.changes.calls import select_requests
from stowline.functions.rules import is_kind
from stowline.functions.text import parse_integer
from stowline.model import DISKS, FILES, RAMS, READ_REQUESTS, Inventory, TableSpec
from stowline.operators.frames import empty_frame, lookup_join, literal_frame, union_all
from stowline.session import run_concurrently

LOOKUP_KINDS = {FILES: "get_file", DISKS: "get_disk", RAMS: "get_ram"}
DISK_VALUE_KINDS = ("avg_file_size", "disk_total_ram", "company_exclusive")
LIST_KINDS = ("files_fitting_disk", "files_fitting_disk_and_ram", "close_files")
# Maps each kind of read request to its argument column.
READ_KINDS = {
    **{kind: spec.key[0] for spec, kind in LOOKUP_KINDS.items()},
    **dict.fromkeys((*DISK_VALUE_KINDS, *LIST_KINDS), "disk_id"),
    "close_files": "file_id",
    "cost_by_type": "text_arg",
}
# The column that each lookup reports as ``amount`` in the combined answer schema.
AMOUNT_COLUMNS = {FILES: "file_size", DISKS: "free_space", RAMS: "ram_size"}
ANSWER_SCHEMA = """seq long, kind string, found boolean, avg_size double, amount long,
    is_exclusive boolean, file_ids array<long>"""


def look_up(table: DataFrame, spec: TableSpec, keys: DataFrame) -> DataFrame:
    """Left join ``keys`` to ``table``, adding a ``found`` flag and the values (null if unmatched)."""
    joined = lookup_join(keys, table.withColumn("found", F.lit(True)), spec.key)
    return joined.select(
        *keys.columns, F.col("found").isNotNull().alias("found"), *spec.values
    )


def answer_lookups(
    inventory: Inventory, spec: TableSpec, reads: DataFrame
) -> DataFrame:
    return look_up(
        inventory.table(spec),
        spec,
        select_requests(reads, LOOKUP_KINDS[spec], *spec.key),
    )


def select_disk_queries(reads: DataFrame) -> DataFrame:
    is_mistyped = F.col("disk_id").isNull() & F.col("text_arg").isNotNull()
    queries = reads.withColumn("mistyped", is_mistyped)
    return select_requests(queries, DISK_VALUE_KINDS, "kind", "disk_id", "mistyped")


def select_type_queries(reads: DataFrame) -> DataFrame:
    is_mistyped = F.col("text_arg").isNull() & F.col("file_id").isNotNull()
    queries = reads.withColumns(
        {"mistyped": is_mistyped, "file_type": F.col("text_arg")}
    )
    return select_requests(queries, "cost_by_type", "kind", "file_type", "mistyped")


def format_value_answers(disk_queries: DataFrame, type_queries: DataFrame) -> DataFrame:
    """Format answers from queries joined to their metrics, which are null or 0 when absent."""

    def value_or_mismatch(value: Column) -> Column:
        return F.when(F.col("mistyped"), TYPE_MISMATCH).otherwise(F.zeroifnull(value))

    avg_size = value_or_mismatch(F.try_divide("used_space", "file_count"))
    ram = F.when(F.col("module_count") > 0, F.col("attached_ram")).otherwise(NO_RAM)
    cost = value_or_mismatch(F.col("total_cost"))
    is_exclusive = (F.zeroifnull("disk_count") > 0) & (
        F.zeroifnull("foreign_modules") == 0
    )
    return union_all([disk_queries, type_queries]).select(
        "seq",
        "kind",
        F.when(is_kind("avg_file_size"), avg_size).alias("avg_size"),
        F.when(is_kind("disk_total_ram"), ram)
        .when(is_kind("cost_by_type"), cost)
        .alias("amount"),
        F.when(is_kind("company_exclusive"), is_exclusive).alias("is_exclusive"),
    )


def answer_values(inventory: Inventory, reads: DataFrame) -> DataFrame:
    """Answer the average file size, total RAM, cost and exclusivity queries."""
    filtered = filter_to_disks(
        inventory, reads.filter(is_kind(*DISK_VALUE_KINDS)).select("disk_id")
    )
    disk_metrics = (
        filtered.disks.select("disk_id", F.lit(1).alias("disk_count"))
        .join(compute_usage_per_disk(filtered), "disk_id", "left")
        .join(compute_memory_per_disk(filtered), "disk_id", "left")
    )
    file_types = (
        reads.filter(is_kind("cost_by_type"))
        .selectExpr("text_arg AS file_type")
        .distinct()
    )
    return format_value_answers(
        lookup_join(select_disk_queries(reads), disk_metrics, "disk_id"),
        lookup_join(
            select_type_queries(reads), cost_by_type(inventory, file_types), "file_type"
        ),
    )


def answer_lists(
    inventory: Inventory, reads: DataFrame, kinds: Sequence[str] = LIST_KINDS
) -> DataFrame:
    """Answer the fitting-files and close-files queries. An unknown key returns an empty list."""
    handlers = dict(
        zip(LIST_KINDS, (highest_fitting_files, lowest_files_fitting_ram, close_files))
    )

    def answer_kind(kind: str) -> DataFrame:
        key = READ_KINDS[kind]
        file_lists = handlers[kind](inventory, reads.filter(is_kind(kind)).select(key))
        return lookup_join(select_requests(reads, kind, "kind", key), file_lists, key)

    answers = run_concurrently(
        reads.sparkSession, [partial(answer_kind, kind) for kind in kinds]
    )
    return format_list_answers(union_all(answers))


def format_list_answers(queries: DataFrame) -> DataFrame:
    """Format answers from queries joined to their ``file_ids``, replacing null with an empty array."""
    file_ids = F.coalesce("file_ids", F.array().cast("array<long>"))
    return queries.select("seq", "kind", file_ids.alias("file_ids"))


def answer_reads(
    inventory: Inventory, reads: DataFrame, kinds: Sequence[str] = tuple(READ_KINDS)
) -> DataFrame:
    """Answer the requests of ``kinds``. Each kind populates its own ``ANSWER_SCHEMA`` columns."""
    answers = [literal_frame(reads.sparkSession, [], ANSWER_SCHEMA)]
    for spec, kind in LOOKUP_KINDS.items():
        if kind in kinds:
            answer_cols = {"kind": F.lit(kind), "amount": F.col(AMOUNT_COLUMNS[spec])}
            answers.append(
                answer_lookups(inventory, spec, reads).withColumns(answer_cols)
            )
    if {*DISK_VALUE_KINDS, "cost_by_type"} & set(kinds):
        answers.append(answer_values(inventory, reads.filter(is_kind(*kinds))))
    if list_kinds := [kind for kind in kinds if kind in LIST_KINDS]:
        answers.append(answer_lists(inventory, reads, list_kinds))
    return union_all(answers).select(*answers[0].columns)


def ask(inventory: Inventory, kind: str, keys: Sequence[object]) -> DataFrame:
    """Run one kind of query for a small list of ``keys`` of any type, with ``seq`` starting at 0."""
    if kind not in READ_KINDS:
        raise ValueError(f"There is no question {kind!r}")
    spark = inventory.files.sparkSession
    arg_name = READ_KINDS[kind]
    rows = [
        {
            "seq": seq,
            "given": None if key is None else str(key),
            "is_text": isinstance(key, str),
        }
        for seq, key in enumerate(keys)
    ]
    raw_key = F.col("given")
    if arg_name == "text_arg":
        placeholder_id = F.when(raw_key.isNotNull(), 0)
        arg_cols = {
            "text_arg": F.when(F.col("is_text"), raw_key),
            "file_id": placeholder_id,
        }
    else:
        arg_cols = {"text_arg": raw_key, arg_name: parse_integer(raw_key)}
    reads = literal_frame(spark, rows, "seq long, given string, is_text boolean")
    reads = reads.withColumns({"kind": F.lit(kind), **arg_cols})
    return answer_reads(
        inventory, union_all([empty_frame(spark, READ_REQUESTS), reads]), [kind]
    )
