"""Replay a mixed change log with sequential semantics, using set-based operations.

The log is resolved in phases, each depending only on earlier ones:

1. File, disk and RAM module versions are derived from inserts and deletes alone.
2. Attachments are derived from those versions and the requests for each module and disk pair.
3. Placements are derived from those versions and one ledger per disk.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.changes.batches import placement_status, missing_parent_status
from stowline.changes.keyed import compute_version_diff
from stowline.changes.lifetimes import (
    PAIRED_INSERT,
    build_file_and_disk_versions,
    filter_current_versions,
    initial,
    build_record_versions,
)
from stowline.changes.links import ACCOUNT_KEY, resolve_placements, track_attachments
from stowline.functions.rules import is_kind, is_valid
from stowline.model import (
    ALREADY_EXISTS,
    ATTACHMENTS,
    BAD_PARAMS,
    CHANGE_REQUESTS,
    DISKS,
    ERROR,
    FILES,
    INVENTORY_TABLES,
    LINK_TABLES,
    NOT_EXISTS,
    OK,
    PLACEMENTS,
    RAMS,
    RECORD_TABLES,
    BatchResult,
    Change,
    Inventory,
    TableSpec,
    kinds_referencing,
)
from stowline.operators.frames import (
    estimated_bytes,
    flag_matches,
    lookup_join,
    union_all,
)
from stowline.operators.kernels import GRANTED, REFUND, REFUNDED
from stowline.operators.ordered import SAMPLES_PER_SLICE, OrderedGroups, as_of_join
from stowline.scratch import materialize, materialize_all
from stowline.session import run_concurrently, get_group_row_limit

# Pruning is only worthwhile when the inventory is at least this many times the size of the log.
PRUNING_RATIO = 8


@dataclass(frozen=True)
class History:
    """The full change history produced by replaying a log on an inventory.

    ``files``, ``disks``, ``rams``, ``copies`` and ``attachments`` hold every row version, with
    ``from_seq`` (null if initial) and ``to_seq`` (null if current). A disk version holds its
    opening balance; ``movements`` has the later balances. ``calls`` has the requests in ``log``
    without their timestamps, which affect no outcome. It may contain redelivered duplicates.
    """

    log: DataFrame
    calls: DataFrame
    files: DataFrame
    disks: DataFrame
    rams: DataFrame
    initial_copies: DataFrame
    ledger: DataFrame
    attachment_trace: DataFrame
    record_decisions: DataFrame

    @property
    def copies(self) -> DataFrame:
        granted = self.ledger.filter(F.col("verdict") == GRANTED)
        return union_all(
            [granted.withColumnRenamed("seq", "from_seq"), self.initial_copies]
        ).select(
            "file_id",
            *ACCOUNT_KEY,
            "file_type",
            "file_size",
            "unit_cost",
            "from_seq",
            "to_seq",
        )

    @property
    def attachments(self) -> DataFrame:
        return self.attachment_trace.filter(
            "leaves_present AND NOT was_present"
        ).select(
            *ATTACHMENTS.key,
            "ram_size",
            "is_foreign",
            F.col("seq").alias("from_seq"),
            "to_seq",
        )

    @property
    def movements(self) -> DataFrame:
        applied = self.ledger.filter(F.col("verdict").isin(GRANTED, REFUNDED))
        debit = F.when(F.col("verdict") == GRANTED, F.col("amount")).otherwise(
            -F.col("amount")
        )
        return applied.select(
            *ACCOUNT_KEY, "seq", "balance", (F.col("balance") + debit).alias("earlier")
        )

    def final_disks(self) -> DataFrame:
        return filter_current_versions(self.closed_disks)

    @cached_property
    def closed_disks(self) -> DataFrame:
        """Each disk version with its closing, ``opening`` and ``lowest`` balances."""
        balances = self.movements.groupBy(*ACCOUNT_KEY).agg(
            F.max_by("balance", "seq").alias("closing"),
            F.min("balance").alias("lowest"),
        )
        disks = self.disks.withColumnsRenamed(
            {"from_seq": "life", "free_space": "opening"}
        )
        disks = lookup_join(disks, balances, ACCOUNT_KEY).withColumns(
            {
                "free_space": F.coalesce("closing", "opening"),
                "lowest": F.least("lowest", "opening"),
            }
        )
        return materialize(disks)

    def changes(self) -> dict[str, Change]:
        upserted = self.final_disks().filter(
            "life IS NOT NULL OR free_space != opening"
        )
        deleted = initial(self.disks).filter("to_seq IS NOT NULL")
        stale_keys = union_all(
            df.select("disk_id") for df in (deleted, upserted.filter("life IS NULL"))
        )
        return {
            FILES.name: compute_version_diff(self.files, FILES),
            DISKS.name: Change(
                removed=stale_keys, added=upserted.select(*DISKS.columns)
            ),
            RAMS.name: compute_version_diff(self.rams, RAMS),
            PLACEMENTS.name: compute_version_diff(self.copies, PLACEMENTS),
            ATTACHMENTS.name: compute_version_diff(self.attachments, ATTACHMENTS),
        }

    def displaced(self) -> Inventory:
        """Return the initial rows that ``changes`` can remove: deleted rows and all disks."""
        versions = self.files, self.disks, self.rams, self.copies, self.attachments
        tables = {}
        for spec, df in zip(INVENTORY_TABLES, map(initial, versions)):
            df = df if spec is DISKS else df.filter("to_seq IS NOT NULL")
            tables[spec.name] = df.select(*spec.columns)
        return Inventory.of(**tables)

    def outcomes(self, **derived_cols: Column) -> DataFrame:
        """Return each request with its ``status``, plus ``free_space_after`` for placements and removals.

        ``derived_cols`` are computed from the request before the shuffle, so that their source
        columns can be pruned from it.
        """
        requests = self.log.withColumns({**derived_cols, "_default": _default_status()})
        requests = requests.dropDuplicates(["seq"])
        joined = requests.join(self._decisions(), "seq", "left")
        return joined.withColumn("status", F.coalesce("status", "_default")).drop(
            "_default"
        )

    def result(self) -> BatchResult:
        return BatchResult(self.outcomes(), self.changes())

    def _decisions(self) -> DataFrame:
        """Union the statuses from all three phases. Other requests get ``_default_status``."""
        link_status = (
            F.when(F.col("leaves_present") != F.col("was_present"), OK)
            .when(F.col("was_present"), ALREADY_EXISTS)
            .alias("status")
        )
        return union_all(
            [
                self.record_decisions,
                self.attachment_trace.filter("seq IS NOT NULL").select(
                    "seq", link_status
                ),
                self.ledger.filter(F.col("role") != REFUND).select(
                    "seq",
                    placement_status().alias("status"),
                    F.col("balance").alias("free_space_after"),
                ),
            ]
        )


def _default_status() -> Column:
    """Return the fallback status for a request that inserted nothing or matched no record."""
    status = F.when(is_kind("delete_file", "unplace_file"), OK)
    for kind, spec, invalid_status in (
        ("add_file", FILES, BAD_PARAMS),
        ("add_disk", DISKS, BAD_PARAMS),
        ("add_ram", RAMS, BAD_PARAMS),
        (PAIRED_INSERT, FILES, ERROR),
    ):
        rejection_status = F.when(is_valid(spec), ALREADY_EXISTS).otherwise(
            invalid_status
        )
        status = status.when(is_kind(kind), rejection_status)
    return (
        status.when(is_kind("place_file"), missing_parent_status())
        .when(is_kind("attach_ram") & is_valid(ATTACHMENTS), NOT_EXISTS)
        .when(is_kind("delete_disk", "delete_ram", "detach_ram"), NOT_EXISTS)
        .otherwise(ERROR)
    )


def _derive_record_statuses(failed_pairs: DataFrame, *versions: DataFrame) -> DataFrame:
    """Mark requests that opened or closed a version ``OK``, and failed paired inserts ``ERROR``."""
    boundary_seqs = union_all(
        df.selectExpr("stack(2, from_seq, to_seq) AS seq") for df in versions
    )
    seqs_by_status = {OK: boundary_seqs.dropna().distinct(), ERROR: failed_pairs}
    return union_all(
        df.withColumn("status", F.lit(status)) for status, df in seqs_by_status.items()
    )


def _find_failed_paired_inserts(
    requests: DataFrame, files: DataFrame, by_file: OrderedGroups
) -> DataFrame:
    """Find paired inserts whose file is valid and new but whose disk is invalid."""
    candidates = requests.filter(
        is_kind(PAIRED_INSERT) & is_valid(FILES) & ~is_valid(DISKS)
    )
    candidates = candidates.select("seq", "file_id").distinct()
    referenced_files = lookup_join(
        files, candidates.select("file_id").distinct(), "file_id", "left_semi"
    )
    referenced_files = referenced_files.select("file_id", "from_seq", "to_seq")
    joined = as_of_join(candidates, referenced_files, by_file, "file", stored=True)
    return joined.filter("file IS NULL").select("seq")


def replay(
    inventory: Inventory,
    log: DataFrame,
    row_count: int | None = None,
    priced: bool = True,
) -> History:
    """Replay the change requests in ``log``, which has ``row_count`` rows. Redeliveries count once.

    No outcome depends on file types or prices. If ``priced`` is false, they are excluded from the
    ledger's shuffles, and its ``file_type`` and ``unit_cost`` are null.

    Each phase scans ``log`` for its own request kinds and columns, so it should be a direct file read.
    """
    spark, row_count = log.sparkSession, row_count or log.count()
    log = log.select(*CHANGE_REQUESTS.fieldNames())

    def plan_timeline(spec: TableSpec) -> OrderedGroups:
        table_requests = log.filter(
            is_kind(*kinds_referencing(spec)) & ~is_kind(*kinds_referencing(PLACEMENTS))
        )
        return OrderedGroups.plan(table_requests, spec.key, ["seq"], row_count)

    requests, *plans = run_concurrently(
        spark,
        [
            lambda: _deduplicate_if_skewed(log.drop("requested_at"), row_count),
            *(partial(plan_timeline, spec) for spec in RECORD_TABLES),
        ],
    )
    timelines = dict(zip(RECORD_TABLES, plans))
    (files, disks), rams = run_concurrently(
        spark,
        [
            lambda: build_file_and_disk_versions(inventory, requests, timelines),
            lambda: materialize(
                build_record_versions(inventory.rams, RAMS, requests, timelines[RAMS])
            ),
        ],
    )
    placements = inventory.placements
    attachments = inventory.attachments
    parent_versions = [files, disks]
    if not priced:
        parent_versions = [
            _nullify_column(files, "file_type"),
            _nullify_column(disks, "unit_cost"),
        ]
    (copies, ledger), attachment_trace = run_concurrently(
        spark,
        [
            lambda: resolve_placements(placements, *parent_versions, requests),
            lambda: track_attachments(
                attachments, rams, disks, requests, timelines[RAMS], timelines[DISKS]
            ),
        ],
    )
    record_statuses = _derive_record_statuses(
        _find_failed_paired_inserts(requests, files, timelines[FILES]),
        files,
        disks,
        rams,
    )
    return History(
        log,
        requests,
        files,
        disks,
        rams,
        copies,
        ledger,
        attachment_trace,
        record_statuses,
    )


def _deduplicate_if_skewed(requests: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate up front if the redeliveries of a single request could overload a task.

    Otherwise skip that shuffle, since the phase that resolves a request co-locates its duplicates.
    """
    row_limit = get_group_row_limit(requests.sparkSession)
    if row_count <= row_limit:
        return requests
    samples_per_slice = min(SAMPLES_PER_SLICE, row_limit)
    sampled_counts = (
        requests.select("seq")
        .sample(samples_per_slice / row_limit, seed=0)
        .groupBy("seq")
        .count()
    )
    is_balanced = sampled_counts.filter(
        2 * F.col("count") > samples_per_slice
    ).isEmpty()
    return requests if is_balanced else materialize(requests.distinct())


def _nullify_column(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.lit(None).cast(df.schema[column].dataType))


def prune_inventory(inventory: Inventory, log: DataFrame) -> Inventory:
    """Return the subset of the inventory that ``log`` can read or modify.

    Replaying on it gives the same outcomes and changes, at a cost that scales with the log size.
    It includes the links of every referenced file or module and every deleted disk, plus their
    parents. Pruning is skipped unless the log is much smaller than the inventory, since a large
    log touches most of it.
    """
    inventory_bytes = sum(map(estimated_bytes, inventory.tables().values()))
    if PRUNING_RATIO * estimated_bytes(log) > inventory_bytes:
        return inventory
    deleted_disks = log.filter(is_kind("delete_disk")).select("disk_id").distinct()

    def filter_affected_links(spec: TableSpec) -> DataFrame:
        join_key = spec.key[:1]
        links = flag_matches(
            inventory.table(spec), log.select(*join_key).distinct(), join_key, "named"
        )
        links = flag_matches(links, deleted_disks, ["disk_id"], "doomed")
        return links.filter("named OR doomed").select(*spec.columns)

    tables = dict(
        zip(LINK_TABLES, materialize_all(*map(filter_affected_links, LINK_TABLES)))
    )
    for spec in RECORD_TABLES:
        referencing_dfs = [
            log,
            *(tables[link] for link in LINK_TABLES if spec in link.parents),
        ]
        referenced_keys = union_all(
            df.select(*spec.key) for df in referencing_dfs
        ).distinct()
        tables[spec] = inventory.table(spec).join(
            referenced_keys, list(spec.key), "left_semi"
        )
    return Inventory.of(**{spec.name: df for spec, df in tables.items()})
