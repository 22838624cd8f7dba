"""Inserts, deletes and upserts on any keyed table described by a ``TableSpec``.

``requests`` has ``seq`` and the columns that the operation needs. Results are equivalent to
processing the requests sequentially in ``seq`` order, and a rejected request changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.changes.calls import RequestBatch
from stowline.functions.rules import (
    any_of,
    is_below_minimum,
    any_column_differs,
    is_kind,
    is_valid,
    has_missing_value,
)
from stowline.model import (
    ALREADY_EXISTS,
    BAD_PARAMS,
    ERROR,
    NOT_EXISTS,
    OK,
    BatchResult,
    Change,
    TableSpec,
)
from stowline.operators.frames import flag_matches, union_all
from stowline.operators.ordered import OrderedGroups, max_before, min_after
from stowline.scratch import materialize


def violated_constraint(spec: TableSpec) -> Column:
    return F.when(has_missing_value(spec), "missing").when(
        is_below_minimum(spec), "range"
    )


def insert_rows(
    table: DataFrame,
    spec: TableSpec,
    requests: DataFrame,
    parents: Sequence[DataFrame] = (),
    invalid_status: str = BAD_PARAMS,
) -> BatchResult:
    """Insert rows that satisfy the constraints. ``parents`` are the tables of ``spec.parents``.

    A rejected request has the first ``reason`` that applies: type, missing, range, orphan or
    duplicate. It does not reserve its key.
    """
    batch = RequestBatch.of(requests, spec.schema)
    key_cols = list(spec.key)
    first_seqs = (
        batch.calls.filter(is_valid(spec))
        .groupBy(*key_cols)
        .agg(F.min("seq").alias("seq"))
    )
    flagged = flag_matches(
        batch.calls, first_seqs.join(table, key_cols, "left_anti"), ["seq"], "_is_new"
    )
    for parent, parent_df in zip(spec.parents, parents, strict=True):
        flagged = flag_matches(flagged, parent_df, parent.key, f"_in_{parent.name}")
    is_orphan = any_of(~F.col(f"_in_{parent.name}") for parent in spec.parents)
    reason = (
        violated_constraint(spec)
        .when(is_orphan, "orphan")
        .when(~F.col("_is_new"), "duplicate")
    )
    status = (
        F.when(~is_valid(spec), invalid_status)
        .when(is_orphan, NOT_EXISTS)
        .when(~F.col("_is_new"), ALREADY_EXISTS)
        .otherwise(OK)
    )
    outcomes = materialize(
        flagged.select(
            "seq", *spec.columns, status.alias("status"), reason.alias("reason")
        )
    )
    added = filter_accepted(outcomes).select(*spec.columns)
    return batch.result(outcomes, **{spec.name: Change(added=added)})


def delete_rows(
    table: DataFrame,
    spec: TableSpec,
    requests: DataFrame,
    children: Sequence[TableSpec] = (),
) -> BatchResult:
    """Delete by key, cascading to ``children``. A missing key gets status ``NOT_EXISTS``."""
    key_cols = list(spec.key)
    batch = RequestBatch.of(requests, (spec.schema[column] for column in key_cols))
    first_seqs = batch.calls.groupBy(*key_cols).agg(F.min("seq").alias("seq"))
    flagged = flag_matches(
        batch.calls, first_seqs.join(table, key_cols, "left_semi"), ["seq"], "_deletes"
    )
    status = F.when(F.col("_deletes"), OK).otherwise(NOT_EXISTS)
    outcomes = materialize(flagged.select("seq", *key_cols, status.alias("status")))
    removal = Change(removed=filter_accepted(outcomes).select(*key_cols))
    return batch.result(
        outcomes, **{target.name: removal for target in (spec, *children)}
    )


def filter_accepted(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") == OK)


@dataclass(frozen=True)
class UpsertResult:
    """``rows`` is the merged table with each row's ``outcome`` and ``winning_seq``."""

    rows: DataFrame
    rejected: DataFrame


def upsert_rows(table: DataFrame, spec: TableSpec, requests: DataFrame) -> UpsertResult:
    """Upsert the latest valid request for each key."""
    latest = F.max(F.struct("seq", *spec.values)).alias("winner")
    latest_requests = requests.filter(is_valid(spec)).groupBy(*spec.key).agg(latest)
    has_request = F.col("winner").isNotNull()
    outcome = (
        F.when(F.col("_stored").isNull(), "inserted")
        .when(has_request & any_column_differs(spec.values, "winner"), "updated")
        .otherwise("unchanged")
    )
    value_cols = [
        F.when(has_request, F.col("winner")[column])
        .otherwise(F.col(column))
        .alias(column)
        for column in spec.values
    ]
    merged = table.withColumn("_stored", F.lit(True)).join(
        latest_requests, list(spec.key), "full"
    )
    rejected = requests.filter(~is_valid(spec)).select("seq", *spec.columns).distinct()
    return UpsertResult(
        merged.select(
            *spec.key,
            *value_cols,
            outcome.alias("outcome"),
            F.col("winner.seq").alias("winning_seq"),
        ),
        rejected.withColumn("reason", violated_constraint(spec)),
    )


def track_key_existence(
    initial_rows: DataFrame, events: DataFrame, timeline: OrderedGroups
) -> DataFrame:
    """Track whether each key exists across interleaved inserts and deletes, without iterating.

    An event's ``leaves_present`` is true for a valid insert, false for a delete and null for a
    read-only event. The key ends up in that state whether or not the insert or delete succeeds, so
    ``was_present`` is the previous non-null value. ``to_seq`` is the ``seq`` of the next delete.
    The output also includes ``initial_rows``, as inserts with a null ``seq``.
    """
    leaves_present = F.col("leaves_present")
    tracked = timeline.scan(
        union_all([events, initial_rows.withColumn("leaves_present", F.lit(True))]),
        was_present=max_before(
            F.when(leaves_present.isNotNull(), F.struct("seq", leaves_present))
        ),
        to_seq=min_after(F.when(~leaves_present, F.col("seq"))),
    )
    return tracked.withColumn(
        "was_present", F.coalesce("was_present.leaves_present", F.lit(False))
    )


def extract_versions(tracked: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every row version with its ``from_seq`` and ``to_seq``, null when open-ended."""
    inserted = tracked.filter("leaves_present AND NOT was_present")
    return inserted.select(*spec.columns, F.col("seq").alias("from_seq"), "to_seq")


def compute_version_diff(versions: DataFrame, spec: TableSpec) -> Change:
    """Return the net change from the initial versions to the final ones."""
    return Change(
        removed=versions.filter("from_seq IS NULL AND to_seq IS NOT NULL").select(
            *spec.key
        ),
        added=versions.filter("from_seq IS NOT NULL AND to_seq IS NULL").select(
            *spec.columns
        ),
    )


def replay_keyed_log(
    table: DataFrame, spec: TableSpec, log: DataFrame, add_kind: str, delete_kind: str
) -> BatchResult:
    """Apply a log of inserts, deletes and ``dry_run`` deletes, reporting ``rows_affected``.

    A delete is always ``OK``. A dry run counts the row it would delete without deleting it.
    """
    requests = log.select("seq", "kind", *spec.columns, "dry_run").distinct()
    is_insert = is_kind(add_kind) & is_valid(spec)
    is_delete = is_kind(delete_kind)
    leaves_present = F.when(is_insert, True).when(
        is_delete & ~F.col("dry_run").eqNullSafe(True), False
    )
    timeline = OrderedGroups.plan(log, spec.key, ["seq"])
    referenced = table.join(
        requests.select(*spec.key).distinct(), list(spec.key), "left_semi"
    )
    tracked = materialize(
        track_key_existence(
            referenced, requests.withColumn("leaves_present", leaves_present), timeline
        )
    )
    was_present = F.col("was_present")
    status = (
        F.when(is_delete | (is_insert & ~was_present), OK)
        .when(is_insert, ALREADY_EXISTS)
        .when(is_kind(add_kind), BAD_PARAMS)
        .otherwise(ERROR)
    )
    rows_affected = ((is_insert & ~was_present) | (is_delete & was_present)).cast(
        "long"
    )
    outcomes = tracked.filter("seq IS NOT NULL").select(
        *requests.columns, status.alias("status"), rows_affected.alias("rows_affected")
    )
    return BatchResult(
        outcomes,
        {spec.name: compute_version_diff(extract_versions(tracked, spec), spec)},
    )
