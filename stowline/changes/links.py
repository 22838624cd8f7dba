"""Resolve the link requests in a mixed change log against precomputed record versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.changes.keyed import track_key_existence
from stowline.changes.lifetimes import initial
from stowline.functions.rules import is_kind
from stowline.operators.frames import flag_matches, lookup_join, union_all
from stowline.operators.kernels import CLAIM, READING, REFUND, STOCK
from stowline.operators.ledger import settle_entries
from stowline.operators.ordered import OrderedGroups, max_before, min_after, as_of_join
from stowline.scratch import materialize, materialize_all
from stowline.session import run_concurrently

REMOVAL_KINDS = ("unplace_file", "delete_file")

# Each disk version has its own ledger account. ``life`` is the version's ``from_seq``.
ACCOUNT_KEY = ("disk_id", "life")
# A copy is a file placed on a disk version; ``until`` is the ``seq`` of the file's next removal.
COPY_KEY = (*ACCOUNT_KEY, "file_id", "until")
COPY_ATTRIBUTES = ("opening", "file_type", "file_size", "unit_cost", "refund", "to_seq")
# Refund entries are emitted for all candidate copies; the ledger applies only those actually placed.
IS_REMOVED = "file_size IS NOT NULL AND until = to_seq"


def resolve_placements(
    placements: DataFrame, files: DataFrame, disks: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the initial copies with their ``to_seq``, and each disk's claim and refund ledger.

    ``files`` and ``disks`` are versions. If ``placements`` has a ``seq``, each copy exists as of
    just after that request and is unaffected by earlier ones. A removal takes the file off every
    disk regardless of balances, so each copy's end, and whether it is refunded, is known up front.
    Disks can therefore be processed independently.

    Copies and requests are shuffled together, once by file and once by disk. Redelivered requests
    are deduplicated. All four inputs are scanned more than once, so they should be direct file reads.
    """
    events = materialize(_join_file_versions(placements, files, requests))
    disks = disks.select("disk_id", "from_seq", "to_seq", "free_space", "unit_cost")
    by_disk = _build_timeline(events, disks, "disk_id", "file_id")
    if by_disk.cuts is None:
        return _resolve_small_disks(events, disks, by_disk)
    (small_events, skewed_events), (small_disks, skewed_disks) = map(
        by_disk.split, (events, disks)
    )
    steps = [
        lambda: _resolve_small_disks(
            small_events, small_disks, OrderedGroups(by_disk.keys, by_disk.order)
        ),
        lambda: _resolve_skewed_disks(skewed_events, skewed_disks, by_disk),
    ]
    copies, ledgers = zip(*run_concurrently(requests.sparkSession, steps))
    return union_all(copies), union_all(ledgers)


def _build_timeline(
    events: DataFrame, versions: DataFrame, key_col: str, tiebreak_col: str
) -> OrderedGroups:
    """Plan ``key_col`` groups; the tiebreaker sorts initial copies after the initial version and lets them be sliced."""
    all_events = union_all(
        [events, versions.select(key_col, F.col("from_seq").alias("seq"))]
    )
    return OrderedGroups.plan(all_events, [key_col], ["seq", tiebreak_col])


def _resolve_small_disks(
    events: DataFrame, disks: DataFrame, by_disk: OrderedGroups
) -> tuple[DataFrame, DataFrame]:
    """Resolve disks that fit in one task, using a single shuffle for the join and the ledger."""
    events = _join_disk_versions(events, disks, by_disk)
    base_role = (
        F.when(F.col("file_size").isNull(), READING)
        .when(F.col("seq").isNull(), STOCK)
        .otherwise(CLAIM)
    )
    events = events.withColumn(
        "role", F.explode(F.array(base_role, F.when(F.expr(IS_REMOVED), REFUND)))
    )
    is_claim = F.col("role") == CLAIM
    is_refund = F.col("role") == REFUND
    entry_cols = {
        "seq": F.when(is_refund, F.col("until")).otherwise(F.col("seq")),
        "amount": F.when(is_refund, F.col("refund")).when(is_claim, F.col("file_size")),
        "held": F.lit(False),
    }
    entries = events.filter("role IS NOT NULL").withColumns(entry_cols)
    settled = _settle_ledger(entries, OrderedGroups(ACCOUNT_KEY, ("seq",)))
    return settled.filter("seq IS NULL"), settled.filter("seq IS NOT NULL")


def _resolve_skewed_disks(
    events: DataFrame, disks: DataFrame, by_disk: OrderedGroups
) -> tuple[DataFrame, DataFrame]:
    initial_disks = initial(disks).select("disk_id", F.struct("*").alias("disk"))
    copies, disk_requests = materialize_all(
        _add_copy_end_seq(
            lookup_join(events.filter("seq IS NULL"), initial_disks, "disk_id", "inner")
        ),
        _join_disk_versions(events.filter("seq IS NOT NULL"), disks, by_disk),
    )
    ledger_events = union_all([disk_requests, copies.withColumn("seq", F.col("until"))])
    by_account = OrderedGroups.plan(
        ledger_events, ACCOUNT_KEY, ["seq"], by_disk.row_count
    )
    return copies, _settle_ledger(
        _build_skewed_entries(copies, disk_requests), by_account
    )


def _settle_ledger(entries: DataFrame, by_account: OrderedGroups) -> DataFrame:
    entries = entries.withColumnRenamed("file_id", "item").drop("refund")
    return settle_entries(entries, by_account).withColumnRenamed("item", "file_id")


def _build_skewed_entries(copies: DataFrame, disk_requests: DataFrame) -> DataFrame:
    """Build skewed accounts' entries without shuffling all of a disk's or copy's rows to one task."""
    claims = flag_matches(
        disk_requests.filter("file_size IS NOT NULL"), copies, COPY_KEY, "held"
    )
    removals = union_all(
        [copies.withColumn("held", F.lit(True)), disk_requests]
    ).filter(IS_REMOVED)
    removals = removals.withColumn("seq", F.col("until"))
    refunds = removals.groupBy("seq", *COPY_KEY, *COPY_ATTRIBUTES).agg(
        F.bool_or("held").alias("held")
    )
    return union_all(
        [
            claims.withColumns({"role": F.lit(CLAIM), "amount": F.col("file_size")}),
            refunds.withColumns({"role": F.lit(REFUND), "amount": F.col("refund")}),
            disk_requests.filter("file_size IS NULL").withColumn(
                "role", F.lit(READING)
            ),
        ]
    )


def _join_file_versions(
    copies: DataFrame, files: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the copies, with a null ``seq``, and the deduplicated requests that reference a disk.

    File attributes and the file's next removal are populated only for copies and space claims.
    """
    requests = requests.filter(is_kind("place_file", *REMOVAL_KINDS)).select(
        "seq",
        "file_id",
        "disk_id",
        is_kind(*REMOVAL_KINDS).alias("removes"),
        is_kind("delete_file").alias("refunds_all"),
    )
    events = union_all([requests, copies])
    is_copy = F.col("removes").isNull()
    events = as_of_join(
        events,
        files,
        _build_timeline(events, files, "file_id", "disk_id"),
        "file",
        stored=True,
        removal=min_after(
            F.when(F.col("removes"), F.struct("seq", "refunds_all", "disk_id"))
        ),
        previous=max_before(F.when(~is_copy, F.col("seq"))),
    )
    has_file = F.col("file").isNotNull()
    is_duplicate = F.col("seq").eqNullSafe(F.col("previous"))
    is_disk_request = (
        ~is_duplicate & ~F.col("refunds_all") & F.col("disk_id").isNotNull()
    )
    needs_space = has_file & (is_copy | ~F.col("removes"))
    file_cols = {
        "file_type": F.col("file.file_type"),
        "file_size": F.col("file.file_size"),
        "until": F.col("removal.seq"),
        "refunded": F.col("removal.refunds_all")
        | (F.col("removal.disk_id") == F.col("disk_id")),
    }
    return events.filter(F.when(is_copy, has_file).otherwise(is_disk_request)).select(
        F.when(~is_copy, F.col("seq")).alias("seq"),
        "file_id",
        "disk_id",
        *(F.when(needs_space, value).alias(name) for name, value in file_cols.items()),
    )


def _join_disk_versions(
    events: DataFrame, disks: DataFrame, by_disk: OrderedGroups
) -> DataFrame:
    """As-of join events to disk versions, dropping events whose disk does not exist at the time."""
    events = as_of_join(events, disks, by_disk, "disk", stored=True)
    return _add_copy_end_seq(events.filter("disk IS NOT NULL"))


def _add_copy_end_seq(copies: DataFrame) -> DataFrame:
    """Flatten to ``COPY_KEY`` and ``COPY_ATTRIBUTES``. A copy ends when its file or disk is removed."""
    return copies.select(
        "seq",
        "disk_id",
        F.col("disk.from_seq").alias("life"),
        "file_id",
        "until",
        F.col("disk.free_space").alias("opening"),
        "file_type",
        "file_size",
        "disk.unit_cost",
        F.when(F.col("refunded"), F.col("file_size")).otherwise(0).alias("refund"),
        F.least("until", "disk.to_seq").alias("to_seq"),
    )


def track_attachments(
    attachments: DataFrame,
    rams: DataFrame,
    disks: DataFrame,
    requests: DataFrame,
    by_ram: OrderedGroups,
    by_disk: OrderedGroups,
) -> DataFrame:
    """Track link existence over initial attachments and each attach or detach whose parents exist.

    A link lasts until it is detached or either parent is deleted. ``life`` identifies each interval
    in which both parents exist, so that a reinserted record starts without links.
    """
    events = requests.filter(is_kind("attach_ram", "detach_ram")).select(
        "seq", "ram_id", "disk_id", is_kind("attach_ram").alias("leaves_present")
    )
    events = events.distinct()
    disks = disks.select("disk_id", "from_seq", "to_seq", "company")
    for name, versions, timeline in (("ram", rams, by_ram), ("disk", disks, by_disk)):
        events = as_of_join(events, versions, timeline, name).filter(
            F.col(name).isNotNull()
        )
        initial_parents = initial(versions).select(
            *timeline.keys, F.struct(*versions.columns).alias(name)
        )
        attachments = lookup_join(attachments, initial_parents, timeline.keys, "inner")
    link_cols = [
        "ram_id",
        "disk_id",
        F.greatest("ram.from_seq", "disk.from_seq").alias("life"),
        F.least("ram.to_seq", "disk.to_seq").alias("life_ends"),
        "ram.ram_size",
        (F.col("ram.company") != F.col("disk.company")).alias("is_foreign"),
    ]
    events = events.select("seq", "leaves_present", *link_cols)
    if by_ram.cuts is not None:
        events = materialize(events)
    by_link = by_ram.refined(events, "disk_id", "life")
    tracked = track_key_existence(attachments.select(*link_cols), events, by_link)
    return materialize(tracked.withColumn("to_seq", F.least("to_seq", "life_ends")))
