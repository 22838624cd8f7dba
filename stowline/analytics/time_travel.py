"""Answer each read request as of its own position in the change log.

Past snapshots are never rebuilt. Records are resolved with an as-of join, and metrics are running
sums over the start and end events of the row versions that contribute to them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.analytics.questions import (
    LOOKUP_KINDS,
    select_disk_queries,
    select_type_queries,
    format_value_answers,
)
from stowline.changes.calls import select_requests
from stowline.changes.replay import History
from stowline.model import DISKS, FILES, RAMS, RECORD_COLUMNS, TableSpec
from stowline.operators.frames import union_all
from stowline.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    max_before,
    with_grouped_running_aggregates,
    sum_before,
    as_of_join,
)
from stowline.scratch import materialize
from stowline.session import run_concurrently


def answer_lookups_as_of(history: History, reads: DataFrame) -> DataFrame:
    """Return the file, disk or RAM module record for each lookup, as of its ``seq``."""
    finders = {
        FILES: partial(with_record, versions=history.files, spec=FILES),
        DISKS: partial(with_disk, history=history),
        RAMS: partial(with_record, versions=history.rams, spec=RAMS),
    }
    tasks = [
        partial(_resolve_lookups, spec, find, reads) for spec, find in finders.items()
    ]
    value_cols = [column for column in RECORD_COLUMNS if not column.endswith("_id")]
    resolved = union_all(run_concurrently(reads.sparkSession, tasks))
    return resolved.select("seq", "kind", "asked_id", "found", *value_cols)


def with_disk(questions: DataFrame, history: History) -> DataFrame:
    """Add ``record``: the disk version and its free space as of each query, or null.

    Movements are reduced to their balances and share the shuffle used by the as-of join.
    """
    rows = union_all(
        [
            questions,
            history.movements.selectExpr("disk_id", "seq", "balance AS _balance"),
        ]
    )
    last_movement = max_before(
        F.when(F.col("_balance").isNotNull(), F.struct("seq", "_balance"))
    )
    joined = with_record(rows, history.disks, DISKS, _moved=last_movement).filter(
        "_balance IS NULL"
    )
    is_same_version = F.expr("record.from_seq IS NULL OR record.from_seq < _moved.seq")
    balance = F.coalesce(
        F.when(is_same_version, F.col("_moved._balance")), "record.free_space"
    )
    record = F.col("record").withField("free_space", balance)
    return joined.select(*questions.columns, record.alias("record"))


def with_record(
    questions: DataFrame, versions: DataFrame, spec: TableSpec, **also: RunningAggregate
) -> DataFrame:
    """Add ``record``: the version of the key that was valid as of each materialized query, or null."""
    events = union_all([questions, versions.withColumnRenamed("from_seq", "seq")])
    timeline = OrderedGroups.plan(events, spec.key, ["seq"])
    return as_of_join(questions, versions, timeline, "record", stored=True, **also)


def _resolve_lookups(
    spec: TableSpec, find: Callable[[DataFrame], DataFrame], reads: DataFrame
) -> DataFrame:
    lookups = materialize(select_requests(reads, LOOKUP_KINDS[spec], "kind", *spec.key))
    return find(lookups).select(
        "seq",
        "kind",
        F.col(*spec.key).alias("asked_id"),
        F.col("record").isNotNull().alias("found"),
        *(f"record.{column}" for column in spec.values),
    )


def answer_values_as_of(history: History, reads: DataFrame) -> DataFrame:
    """Answer each average file size, total RAM, cost or exclusivity query as of its ``seq``."""
    one, size = F.lit(1), F.col("file_size")
    disk_deltas = [
        compute_metric_deltas(history.disks, "disk_id", disk_count=one),
        compute_metric_deltas(
            history.copies, "disk_id", file_count=one, used_space=size
        ),
        compute_metric_deltas(
            history.attachments,
            "disk_id",
            module_count=one,
            attached_ram=F.col("ram_size"),
            foreign_modules=F.col("is_foreign").cast("long"),
        ),
    ]
    type_deltas = compute_metric_deltas(
        history.copies, "file_type", total_cost=size * F.col("unit_cost")
    )
    metric_dfs = run_concurrently(
        reads.sparkSession,
        [
            lambda: join_running_totals(
                select_disk_queries(reads), union_all(disk_deltas), "disk_id"
            ),
            lambda: join_running_totals(
                select_type_queries(reads), type_deltas, "file_type"
            ),
        ],
    )
    return format_value_answers(*metric_dfs)


def to_signed_events(versions: DataFrame) -> DataFrame:
    """Explode each version into a start event (``sign`` 1) and, if closed, an end event (-1)."""
    events = F.inline(
        F.array(
            F.struct(F.col("from_seq").alias("seq"), F.lit(1).alias("sign")),
            F.struct(F.col("to_seq").alias("seq"), F.lit(-1).alias("sign")),
        )
    )
    return versions.select("*", events).filter("sign = 1 OR seq IS NOT NULL")


def compute_metric_deltas(
    versions: DataFrame, *key: str, **metrics: Column
) -> DataFrame:
    """Compute each metric's delta per key and ``seq``. A null ``seq`` holds the initial value."""
    deltas = [
        F.sum(F.col("sign") * metric).alias(name) for name, metric in metrics.items()
    ]
    return to_signed_events(versions).groupBy(*key, "seq").agg(*deltas)


def join_running_totals(questions: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Add to each query the running totals of its key's ``deltas`` as of its ``seq``."""
    sums = {
        name: sum_before(name) for name in deltas.columns if name not in (key, "seq")
    }
    return with_grouped_running_aggregates(
        union_all([questions, deltas]), [key], ["seq"], **sums
    ).filter("kind IS NOT NULL")
