"""Batch operations for the eleven kinds of change request, one kind per batch.

Each operation takes the inventory and the requests (``seq`` and the kind's arguments), and returns
each request's status and the changes to apply. For a log of mixed kinds, see ``replay``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.changes.calls import RequestBatch
from stowline.changes.keyed import delete_rows, insert_rows
from stowline.functions.rules import is_valid
from stowline.model import (
    ALREADY_EXISTS,
    ATTACHMENTS,
    BAD_PARAMS,
    DISKS,
    ERROR,
    FILES,
    LINK_TABLES,
    NOT_EXISTS,
    OK,
    PLACEMENTS,
    RAMS,
    BatchResult,
    Change,
    Inventory,
)
from stowline.operators import kernels
from stowline.operators.frames import flag_matches, lookup_join
from stowline.operators.ledger import settle_entries
from stowline.operators.matching import greedy_matching
from stowline.operators.ordered import OrderedGroups
from stowline.scratch import materialize


def add_files(inventory: Inventory, requests: DataFrame) -> BatchResult:
    return insert_rows(inventory.files, FILES, requests)


def add_disks(inventory: Inventory, requests: DataFrame) -> BatchResult:
    return insert_rows(inventory.disks, DISKS, requests)


def add_rams(inventory: Inventory, requests: DataFrame) -> BatchResult:
    return insert_rows(inventory.rams, RAMS, requests)


def attach_rams(inventory: Inventory, requests: DataFrame) -> BatchResult:
    """Attach RAM modules to disks. Unlike in the other inserts, a null id is an ``ERROR``."""
    parents = (inventory.rams, inventory.disks)
    return insert_rows(
        inventory.attachments, ATTACHMENTS, requests, parents, invalid_status=ERROR
    )


def detach_rams(inventory: Inventory, requests: DataFrame) -> BatchResult:
    return delete_rows(inventory.attachments, ATTACHMENTS, requests)


def delete_disks(inventory: Inventory, requests: DataFrame) -> BatchResult:
    """Delete disks, cascading to the link tables. Their files and RAM modules are kept."""
    return delete_rows(inventory.disks, DISKS, requests, children=LINK_TABLES)


def delete_rams(inventory: Inventory, requests: DataFrame) -> BatchResult:
    return delete_rows(inventory.rams, RAMS, requests, children=[ATTACHMENTS])


def add_disks_and_files(inventory: Inventory, requests: DataFrame) -> BatchResult:
    """Atomically insert a file and a disk per request, without linking them.

    The file is validated before the disk, and an invalid value is an ``ERROR``.
    """
    batch = RequestBatch.of(requests, [*FILES.schema, *DISKS.schema])
    calls = flag_matches(batch.calls, inventory.files, FILES.key, "_file_known")
    calls = materialize(flag_matches(calls, inventory.disks, DISKS.key, "_disk_known"))
    both_new = ~F.col("_file_known") & ~F.col("_disk_known")
    candidates = calls.filter(is_valid(FILES) & is_valid(DISKS) & both_new)
    inserted = candidates.join(greedy_matching(candidates, FILES.key, DISKS.key), "seq")
    calls = lookup_join(
        calls, inserted.select("file_id", F.col("seq").alias("_stored_by")), "file_id"
    )
    status = (
        F.when(~is_valid(FILES), ERROR)
        .when(
            F.col("_file_known") | (F.col("_stored_by") < F.col("seq")), ALREADY_EXISTS
        )
        .when(~is_valid(DISKS), ERROR)
        .when(F.col("_stored_by") == F.col("seq"), OK)
        .otherwise(ALREADY_EXISTS)
    )
    return batch.result(
        calls.select(*batch.calls.columns, status.alias("status")),
        data_files=Change(added=inserted.select(*FILES.columns)),
        disks=Change(added=inserted.select(*DISKS.columns)),
    )


def place_files(inventory: Inventory, requests: DataFrame) -> BatchResult:
    """Place file copies on disks with enough free space. Outcomes include ``free_space_after``.

    Free space is checked first, so a file that is already on the disk but would not fit again is
    rejected as ``BAD_PARAMS`` rather than ``ALREADY_EXISTS``.
    """
    batch = RequestBatch.of(requests, PLACEMENTS.schema)
    calls = lookup_join(
        batch.calls, inventory.disks.select("disk_id", "free_space"), "disk_id"
    )
    calls = lookup_join(
        calls, inventory.files.select("file_id", "file_size"), "file_id"
    )
    has_disk = F.col("free_space").isNotNull()
    has_parents = has_disk & F.col("file_size").isNotNull()
    entries = flag_matches(
        calls, inventory.placements, PLACEMENTS.key, "held"
    ).withColumns(
        {
            "opening": F.zeroifnull("free_space"),
            "role": F.when(has_parents, kernels.CLAIM).otherwise(kernels.READING),
            "item": F.col("file_id"),
            "until": F.lit(None).cast("long"),
        }
    )
    request_keys = requests.select("seq", F.col("disk_id").try_cast("long"))
    disk_groups = OrderedGroups.plan(request_keys, ["disk_id"], ["seq"])
    settled = settle_entries(
        entries.withColumnRenamed("file_size", "amount"), disk_groups
    )
    outcomes = settled.select(
        *batch.calls.columns,
        F.coalesce(placement_status(), missing_parent_status()).alias("status"),
        F.when(has_disk, F.col("balance")).alias("free_space_after"),
    )
    granted = settled.filter(F.col("verdict") == kernels.GRANTED)
    return batch.result(
        outcomes,
        placements=Change(added=granted.select(*PLACEMENTS.columns)),
        disks=credit_disks(inventory.disks, granted, -F.col("amount")),
    )


def placement_status() -> Column:
    """Map the ledger's ``verdict`` column to a placement status."""
    verdict = F.col("verdict")
    return (
        F.when(verdict == kernels.GRANTED, OK)
        .when(verdict == kernels.NO_ROOM, BAD_PARAMS)
        .when(verdict == kernels.DUPLICATE, ALREADY_EXISTS)
    )


def missing_parent_status() -> Column:
    """Return the status for a placement whose file or disk is missing."""
    return F.when(is_valid(PLACEMENTS), NOT_EXISTS).otherwise(BAD_PARAMS)


def delete_files(inventory: Inventory, requests: DataFrame) -> BatchResult:
    """Delete files and all their copies, refunding each disk's space. Unknown ids are also ``OK``."""
    batch = RequestBatch.of(requests, [FILES.schema["file_id"]])
    requested_ids = batch.calls.select("file_id").distinct()
    deleted = inventory.files.join(requested_ids, "file_id").select(
        "file_id", "file_size"
    )
    copies = lookup_join(inventory.placements, deleted, "file_id", "inner")
    removal = Change(removed=deleted.select("file_id"))
    return batch.result(
        _mark_all_ok(batch),
        data_files=removal,
        placements=removal,
        disks=credit_disks(inventory.disks, copies, F.col("file_size")),
    )


def unplace_files(inventory: Inventory, requests: DataFrame) -> BatchResult:
    """Remove each file from *all* disks, refunding only the requested disk, if it holds a copy.

    The space on the other disks is leaked; ``unplace_single_copies`` avoids this. Only the first
    request for each file has an effect, and every status is ``OK``.
    """
    batch = RequestBatch.of(requests, PLACEMENTS.schema)
    first_requests = batch.calls.groupBy("file_id").agg(
        F.min_by("disk_id", "seq").alias("disk_id")
    )
    return batch.result(
        _mark_all_ok(batch),
        placements=Change(removed=first_requests.select("file_id")),
        disks=_refund_copies(inventory, first_requests),
    )


def unplace_single_copies(inventory: Inventory, requests: DataFrame) -> BatchResult:
    """Remove only the requested copy of each file and refund its disk. Every status is ``OK``."""
    batch = RequestBatch.of(requests, PLACEMENTS.schema)
    keys = batch.calls.select(*PLACEMENTS.key).distinct()
    return batch.result(
        _mark_all_ok(batch),
        placements=Change(removed=keys),
        disks=_refund_copies(inventory, keys),
    )


def credit_disks(disks: DataFrame, entries: DataFrame, amount: Column) -> Change:
    """Return an upsert that adds ``amount``, summed per disk over ``entries``, to ``free_space``."""
    credits = entries.groupBy("disk_id").agg(F.sum(amount).alias("_credit"))
    credited = disks.join(credits, "disk_id")
    credited = credited.withColumn("free_space", F.col("free_space") + F.col("_credit"))
    return Change.upsert(credited.select(*disks.columns), "disk_id")


def _refund_copies(inventory: Inventory, placement_keys: DataFrame) -> Change:
    existing = placement_keys.join(
        inventory.placements, list(PLACEMENTS.key), "left_semi"
    )
    with_sizes = lookup_join(existing, inventory.files, "file_id", "inner")
    return credit_disks(inventory.disks, with_sizes, F.col("file_size"))


def _mark_all_ok(batch: RequestBatch) -> DataFrame:
    return batch.calls.withColumn("status", F.lit(OK))


# The operation for each request kind, in dependency order: record inserts, links, record deletes.
OPERATIONS = {
    "add_file": add_files,
    "add_disk": add_disks,
    "add_ram": add_rams,
    "add_disk_and_file": add_disks_and_files,
    "attach_ram": attach_rams,
    "place_file": place_files,
    "detach_ram": detach_rams,
    "unplace_file": unplace_files,
    "delete_file": delete_files,
    "delete_ram": delete_rams,
    "delete_disk": delete_disks,
}
