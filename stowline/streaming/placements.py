"""Incrementally maintain balances, placements and storage costs from out-of-order requests.

Admission is order-dependent, so a late request can invalidate decisions already made. Every
decision is therefore recorded in the ``moves`` table. For each disk it can affect, a micro-batch
rolls back the moves since its earliest request for that disk and replays that seq range. A late
request thus reprocesses only the affected disks, and only from its own seq onward. A micro-batch
without late requests needs no rollback and continues from the stored balances and placements.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.analytics.costs import compute_bill_per_type
from stowline.changes.links import REMOVAL_KINDS, resolve_placements
from stowline.changes.replay import PRUNING_RATIO
from stowline.functions.rules import is_kind
from stowline.model import LONG, PLACEMENTS, TEXT, Change, Inventory, schema
from stowline.operators import kernels
from stowline.operators.frames import estimated_bytes, lookup_join, union_all
from stowline.scratch import materialize, materialize_all
from stowline.sources.store import Snapshot, Store
from stowline.streaming.runner import maintain, seed
from stowline.streaming.totals import add_to_totals

ALL_KINDS = ("place_file", *REMOVAL_KINDS)

BALANCES_TABLE = "balances"
TYPE_COSTS_TABLE = "type_costs"
CALLS_TABLE = "calls"
DELETIONS_TABLE = "deletions"
MOVES_TABLE = "moves"

MOVE_SCHEMA = schema(
    seq=LONG,
    disk_id=LONG,
    file_id=LONG,
    file_type=TEXT,
    verdict=LONG,
    amount=LONG,
    cost=LONG,
)
COUNTER_VERDICTS = {
    "accepted": kernels.GRANTED,
    "refused_no_room": kernels.NO_ROOM,
    "refused_duplicate": kernels.DUPLICATE,
}


def start_placements_stream(
    store: Store,
    inventory: Inventory,
    requests: DataFrame,
    kinds: Sequence[str] = ALL_KINDS,
    trigger_interval: str | None = None,
    track_costs: bool = False,
) -> StreamingQuery:
    """Apply requests of ``kinds``, a subset of ``ALL_KINDS``, to ``inventory`` in ``seq`` order.

    If ``track_costs`` is set, also maintain the cost of each move and the total per file type.
    """
    events = requests.filter(is_kind(*kinds)).select(
        "seq", "kind", "file_id", "disk_id"
    )
    counters = [F.lit(0).cast("long").alias(name) for name in COUNTER_VERDICTS]
    tables = {
        BALANCES_TABLE: inventory.disks.select("disk_id", *counters, "free_space"),
        PLACEMENTS.name: inventory.placements,
        CALLS_TABLE: events.schema,
        DELETIONS_TABLE: events.schema,
        MOVES_TABLE: MOVE_SCHEMA,
    }
    seed(
        store,
        tables
        | ({TYPE_COSTS_TABLE: compute_bill_per_type(inventory)} if track_costs else {}),
    )
    return maintain(store, events, partial(_process_batch, inventory), trigger_interval)


def _process_batch(
    inventory: Inventory, batch: DataFrame, tables: Snapshot
) -> dict[str, Change]:
    applied = tables.read(CALLS_TABLE).filter(
        F.col("seq") >= batch.agg(F.min("seq")).first()[0]
    )
    batch = materialize(batch.distinct().join(applied, "seq", "left_anti"))
    min_seq, has_removals = batch.agg(
        F.min("seq"), F.bool_or(is_kind(*REMOVAL_KINDS))
    ).first()
    if min_seq is None:
        return {}
    is_recent = F.col("seq") >= min_seq
    if tables.read(CALLS_TABLE).filter(is_recent).isEmpty():
        requests = batch
        retracted_moves = tables.read(MOVES_TABLE).limit(0)
        disks = inventory.disks
        prior_placements = _filter_to_referenced_files(
            tables.read(PLACEMENTS.name), batch
        )
    else:
        requests, retracted_moves, affected_disks, prior_placements = _prepare_replay(
            batch, tables, is_recent, has_removals
        )
        disks = inventory.disks.join(affected_disks, "disk_id")
    deletions = batch.filter(is_kind("delete_file"))
    files = _filter_to_referenced_files(inventory.files, requests)
    prior_state = materialize_all(
        prior_placements,
        _build_file_versions(
            files, tables.read(DELETIONS_TABLE).unionByName(deletions)
        ),
        _disks_before_replay(disks, tables.read(BALANCES_TABLE), retracted_moves),
    )
    _, ledger = resolve_placements(*prior_state, requests)
    new_moves = ledger.filter(F.col("verdict") != kernels.NO_EFFECT)
    is_billed = F.lit(TYPE_COSTS_TABLE in tables) & (_copy_count_delta() != 0)
    cost = F.when(is_billed, F.col("file_size") * F.col("unit_cost"))
    new_moves = new_moves.withColumn("cost", cost).to(MOVE_SCHEMA)
    signed_moves = union_all(
        [
            retracted_moves.withColumn("sign", F.lit(-1)),
            new_moves.withColumn("sign", F.lit(1)),
        ]
    )
    return {
        CALLS_TABLE: Change(added=batch),
        DELETIONS_TABLE: Change(added=deletions),
        MOVES_TABLE: Change(
            removed=retracted_moves.select("seq", "disk_id"), added=new_moves
        ),
        **_compute_totals_changes(signed_moves, tables),
    }


def _prepare_replay(
    batch: DataFrame, tables: Snapshot, is_recent: Column, has_removals: bool
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the requests to replay, moves to retract, affected disks and their prior placements."""
    placements = tables.read(PLACEMENTS.name)
    moves = tables.read(MOVES_TABLE).filter(is_recent)
    replay_starts = [
        batch.filter(is_kind("place_file")).selectExpr("disk_id", "seq AS since")
    ]
    if has_removals:
        replay_starts.append(_disks_holding_removed_files(batch, placements, moves))
    affected_disks = materialize(
        union_all(replay_starts).groupBy("disk_id").agg(F.min("since").alias("since"))
    )

    def filter_to_replay_range(df: DataFrame) -> DataFrame:
        return lookup_join(df, affected_disks, "disk_id", "left_semi", "seq >= since")

    recent_requests = tables.read(CALLS_TABLE).filter(is_recent)
    is_placement = is_kind("place_file")
    retracted_moves, requests = materialize_all(
        filter_to_replay_range(moves).withColumn("sign", F.lit(-1)),
        union_all(
            [
                batch,
                filter_to_replay_range(recent_requests.filter(is_placement)),
                recent_requests.filter(~is_placement),
            ]
        ),
    )
    return (
        requests,
        retracted_moves,
        affected_disks,
        _copies_before_replay(placements, retracted_moves, requests, affected_disks),
    )


def _filter_to_referenced_files(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep only rows for files referenced by ``requests``, if it is small relative to ``df``.

    Rows for other files cannot affect any decision, so this is purely an optimization.
    """
    if PRUNING_RATIO * estimated_bytes(requests) > estimated_bytes(df):
        return df
    return lookup_join(
        df, requests.select("file_id").distinct(), "file_id", "left_semi"
    )


def _compute_totals_changes(
    signed_moves: DataFrame, tables: Snapshot
) -> dict[str, Change]:
    net_copies = materialize(_net_copies(signed_moves).filter("copies != 0"))
    counter_deltas = {
        name: _verdict_indicator(code) for name, code in COUNTER_VERDICTS.items()
    }
    changes = {
        PLACEMENTS.name: Change(
            net_copies.filter("copies < 0").drop("copies"),
            net_copies.filter("copies > 0"),
        ),
        BALANCES_TABLE: add_to_totals(
            tables.read(BALANCES_TABLE),
            "disk_id",
            signed_moves,
            free_space=-_used_space_delta(),
            **counter_deltas,
        ),
    }
    if TYPE_COSTS_TABLE in tables:
        cost_deltas = {
            "copy_count": _copy_count_delta(),
            "total_cost": _copy_count_delta() * F.col("cost"),
        }
        totals = tables.read(TYPE_COSTS_TABLE)
        changes[TYPE_COSTS_TABLE] = add_to_totals(
            totals, "file_type", signed_moves, **cost_deltas
        )
    return changes


def _verdict_indicator(verdict: int) -> Column:
    return (F.col("verdict") == verdict).cast("long")


def _copy_count_delta() -> Column:
    return _verdict_indicator(kernels.GRANTED) - _verdict_indicator(kernels.REFUNDED)


def _used_space_delta() -> Column:
    return _copy_count_delta() * F.col("amount")


def _net_copies(signed_moves: DataFrame) -> DataFrame:
    net_change = F.sum(F.col("sign") * _copy_count_delta())
    effective_moves = signed_moves.filter(_copy_count_delta() != 0)
    return effective_moves.groupBy(*PLACEMENTS.key).agg(net_change.alias("copies"))


def _disks_holding_removed_files(
    batch: DataFrame, placements: DataFrame, moves: DataFrame
) -> DataFrame:
    """Return the disks that may have held a file after its first removal in the batch (``since``)."""
    removals = batch.filter(is_kind(*REMOVAL_KINDS))
    removals = removals.groupBy("file_id").agg(F.min("seq").alias("since"))
    candidate_placements = union_all([placements, moves.select(*PLACEMENTS.key, "seq")])
    return lookup_join(
        candidate_placements,
        removals,
        "file_id",
        "inner",
        "(seq IS NULL OR seq > since)",
    )


def _build_file_versions(files: DataFrame, deletions: DataFrame) -> DataFrame:
    first_deletions = deletions.groupBy("file_id").agg(F.min("seq").alias("to_seq"))
    return files.join(first_deletions, "file_id", "left").withColumn(
        "from_seq", F.lit(None).cast("long")
    )


def _disks_before_replay(
    disks: DataFrame, balances: DataFrame, retracted_moves: DataFrame
) -> DataFrame:
    space_to_restore = retracted_moves.groupBy("disk_id").agg(
        F.sum(_used_space_delta()).alias("taken")
    )
    disks = (
        disks.drop("free_space")
        .join(balances, "disk_id")
        .join(space_to_restore, "disk_id", "left")
    )
    unbounded = F.lit(None).cast("long")
    balance = F.col("free_space") + F.zeroifnull("taken")
    return disks.withColumns(
        {"free_space": balance, "from_seq": unbounded, "to_seq": unbounded}
    )


def _copies_before_replay(
    placements: DataFrame,
    retracted_moves: DataFrame,
    requests: DataFrame,
    affected_disks: DataFrame,
) -> DataFrame:
    """Return each disk's placements of the requested files as of ``seq``, just before its replay range."""
    counts = union_all(
        [placements.withColumn("copies", F.lit(1)), _net_copies(retracted_moves)]
    )
    counts = lookup_join(counts, affected_disks, "disk_id", "inner")
    counts = lookup_join(
        counts, requests.select("file_id").distinct(), "file_id", "left_semi"
    )
    prior_counts = counts.groupBy(*PLACEMENTS.key, "since").agg(
        F.sum("copies").alias("copies")
    )
    return prior_counts.filter("copies > 0").selectExpr(
        *PLACEMENTS.key, "try_subtract(since, 1) AS seq"
    )
