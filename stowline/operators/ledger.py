"""Apply claims in order against running balances, for accounts with any number of entries.

This cannot be a running sum: a rejected claim leaves the balance unchanged, so a later, smaller one
may still be granted, and a refund applies only if its claim was granted. Accounts are independent,
and each is folded in one streaming pass.

An account too large for one task is split into slices. If most of its entries cannot affect the
balance, they are filtered out before the fold and their balances are forward-filled afterwards. A
window of slices is folded speculatively in parallel, assuming that every claim within the last
known balance is granted. Slices up to and including the first misprediction started from the
correct state and are final. Each account has its own window, which doubles while speculation
succeeds. An account with ample or exhausted capacity therefore takes a logarithmic number of
iterations, and only one whose balance stays near zero advances one slice per iteration. Full
entries are shuffled only for the fold: items held at a slice's start are passed as ``STOCK`` rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stowline.operators.frames import (
    flag_matches,
    lookup_join,
    literal_frame,
    union_all,
)
from stowline.operators.kernels import (
    CLAIM,
    GRANTED,
    NO_EFFECT,
    NO_ROOM,
    READING,
    REFUND,
    STOCK,
    settle_column,
)
from stowline.operators.ordered import (
    IS_SLICED_COLUMN,
    SLICE_COLUMN,
    OrderedGroups,
    max_before,
    sum_before,
)
from stowline.scratch import AppendableScratchTable, materialize, materialize_all

ORDER_COLUMNS = ("seq", "role")
HOLDING_KEY = ("item", "until")
# Sums of amounts can overflow a 64-bit integer.
TOTAL_TYPE = "decimal(20,0)"
MAX_BALANCE = 2**63 - 1
NULL_DEFAULTS = {"item": 0, "amount": 0, "held": False}
# Prefiltering pays off above this many entries per claim that fits the account's opening balance.
PREFILTER_RATIO = 3


def settle_entries(entries: DataFrame, accounts: OrderedGroups) -> DataFrame:
    """Add each entry's ``verdict`` and the ``balance`` after it is applied.

    ``accounts`` defines the account key columns (of type long) and is ordered by ``seq``. Besides
    the keys and any pass-through columns, ``entries`` has:

    - ``opening``: the account's balance before its first entry.
    - ``seq`` and ``role``: the sequence number and entry type (claim, refund or balance reading).
    - ``item`` and ``until``: the claimed item, and the seq of the refund that releases it, if any.
      A claim for an item that the account already holds is a duplicate.
    - ``amount``: the amount debited by a claim or credited back by a refund.
    - ``held``: whether the account has held this item since before its first entry.

    The last four may be null for a reading. If no account is sliced, the entries are read once and
    are not reshuffled if already partitioned by account. In that case, an initially held item may
    be passed as a ``STOCK`` row with a null ``seq`` instead of setting ``held`` on each entry.
    """
    output_columns = [*entries.columns, "verdict", "balance"]
    if accounts.cuts is None:
        return materialize(_fold_entries(entries.fillna(NULL_DEFAULTS), accounts.keys))
    small_df, large_df = accounts.split(materialize(entries.fillna(NULL_DEFAULTS)))
    small_df, large_df = _fold_entries(small_df, accounts.keys), _settle_large_accounts(
        large_df, accounts
    )
    return materialize(
        union_all(df.select(*output_columns) for df in (small_df, large_df))
    )


def _settle_large_accounts(entries: DataFrame, accounts: OrderedGroups) -> DataFrame:
    affordable_count = F.count_if(
        (F.col("role") == CLAIM) & (F.col("amount") <= F.col("opening"))
    )
    should_prefilter = (F.count("*") > PREFILTER_RATIO * affordable_count).alias(
        "is_idle"
    )
    if (
        entries.groupBy(*accounts.keys)
        .agg(should_prefilter)
        .filter("is_idle")
        .isEmpty()
    ):
        slices = OrderedGroups.plan(entries, accounts.keys, ["seq"], accounts.row_count)
        return _fold_slices(entries, slices)
    return _prefilter_and_fold(entries, accounts)


def _prefilter_and_fold(entries: DataFrame, accounts: OrderedGroups) -> DataFrame:
    """Fold only the entries that can affect the balance, then forward-fill it for the rest.

    The balance never exceeds the opening balance plus prior refunds of initially held items, so
    claims above that bound can be rejected up front.
    """
    account = list(accounts.keys)
    holding_keys = [*accounts.keys, *HOLDING_KEY]
    is_claim = F.col("role") == CLAIM
    is_refund = F.col("role") == REFUND
    released = sum_before(
        F.when(is_refund & F.col("held"), F.col("amount").cast(TOTAL_TYPE))
    )
    may_fit = is_claim & (F.col("amount") <= F.col("opening") + F.col("_released"))
    flagged = accounts.scan_stored(entries, _released=released)
    flagged = materialize(flagged.select(*entries.columns, may_fit.alias("_matters")))
    claimable = flagged.filter("_matters").select(*holding_keys).distinct()
    refunds = flag_matches(flagged.filter(is_refund), claimable, holding_keys, "_due")
    refunds = refunds.withColumn("_matters", F.col("held") | F.col("_due")).drop("_due")
    flagged = union_all([flagged.filter(~is_refund), materialize(refunds)])

    relevant = flagged.filter("_matters")
    slices = OrderedGroups.plan(relevant, account, ["seq"], accounts.row_count)
    folded = _fold_slices(relevant, slices)
    default_verdict = F.when(is_claim, NO_ROOM).otherwise(NO_EFFECT)
    skipped = flagged.filter("NOT _matters").withColumn("verdict", default_verdict)
    latest_balance = max_before(
        F.when(F.col("_matters"), F.struct(*ORDER_COLUMNS, "balance"))
    )
    settled = union_all([folded, skipped])
    settled = OrderedGroups.plan(settled, account, ORDER_COLUMNS).scan_stored(
        settled, _latest=latest_balance
    )
    return settled.withColumn(
        "balance", F.coalesce("balance", "_latest.balance", "opening")
    )


@dataclass
class _AccountProgress:
    """An account's pending slices, the balance before them, and its speculation window size."""

    waiting: list[int]
    balance: int
    width: int = 1

    @property
    def stretch(self) -> list[int]:
        return self.waiting[: self.width]

    def openings(self, deltas: dict[int, int]) -> list[tuple[int, int]]:
        """Return the opening balance of each slice in the window, given per-slice ``deltas``."""
        window_deltas = (int(deltas.get(slice_id, 0)) for slice_id in self.stretch)
        balances = zip(self.stretch, accumulate(window_deltas, initial=self.balance))
        return [
            (slice_id, min(max(balance, 0), MAX_BALANCE))
            for slice_id, balance in balances
        ]

    def advance(self, outcomes: dict[int, Row]) -> list[int]:
        """Advance the window using its slices' ``outcomes`` and return the finalized slice IDs."""
        mispredicted = [
            position
            for position, slice_id in enumerate(self.stretch, 1)
            if outcomes[slice_id].wrong
        ]
        finalized = self.stretch[: min(mispredicted, default=None)]
        self.waiting, self.balance = (
            self.waiting[len(finalized) :],
            outcomes[finalized[-1]].balance,
        )
        self.width = len(finalized) if mispredicted else 2 * len(finalized)
        return finalized


def _fold_slices(entries: DataFrame, slices: OrderedGroups) -> DataFrame:
    """Fold sliced accounts speculatively, iterating until every slice is final.

    Collects one row per slice to the driver, which is roughly one per shuffle partition.
    """
    spark = entries.sparkSession
    account = list(slices.keys)
    if slices.cuts is None:
        return materialize(_fold_entries(entries, account))
    labelled = slices.label(entries).drop(IS_SLICED_COLUMN)
    # Sort the files by slice so that each iteration can skip the pages of other slices.
    sliced, next_slices = materialize_all(
        *(
            df.sortWithinPartitions(SLICE_COLUMN)
            for df in (labelled, _next_holding_slices(labelled, account))
        )
    )
    account_slices = sliced.groupBy(*account).agg(
        F.sort_array(F.collect_set(SLICE_COLUMN)), F.min("opening")
    )
    progress = {
        row[:-2]: _AccountProgress(*row[-2:]) for row in account_slices.collect()
    }

    def broadcast_slice_values(value_col: str, rows: list[tuple]) -> DataFrame:
        columns = [*account, SLICE_COLUMN, value_col]
        schema_ddl = ", ".join(f"{column} long" for column in columns)
        return F.broadcast(
            literal_frame(spark, [dict(zip(columns, row)) for row in rows], schema_ddl)
        )

    fold_results = AppendableScratchTable()
    carryovers = AppendableScratchTable()
    all_finalized = []
    slice_keys = [*account, SLICE_COLUMN]
    carryovers.add(sliced.select(*account, *HOLDING_KEY, SLICE_COLUMN).limit(0))
    for iteration in count():
        active_slices = [
            (*key, slice_id, state.balance)
            for key, state in progress.items()
            for slice_id in state.stretch
        ]
        in_window = F.col(SLICE_COLUMN).isin(sorted({row[-2] for row in active_slices}))
        window_entries = lookup_join(
            sliced.filter(in_window),
            broadcast_slice_values("_reached", active_slices),
            slice_keys,
            "inner",
        )
        opening_holdings, deltas = carryovers.read().filter(in_window), {}
        if any(len(state.stretch) > 1 for state in progress.values()):
            opening_holdings = lookup_join(
                opening_holdings,
                broadcast_slice_values("_reached", active_slices),
                slice_keys,
                "left_semi",
            )
            opening_holdings, deltas = _speculate_slices(
                window_entries, opening_holdings, account
            )
        opening_balances = [
            (*key, *opening)
            for key, state in progress.items()
            for opening in state.openings(deltas.get(key, {}))
        ]
        df = union_all(
            [
                window_entries.drop("opening"),
                opening_holdings.withColumn("role", F.lit(STOCK)),
            ]
        )
        df = lookup_join(
            df.fillna(NULL_DEFAULTS),
            broadcast_slice_values("opening", opening_balances),
            slice_keys,
            "inner",
        )
        folded = fold_results.add(
            _fold_entries(df, slice_keys).withColumn("_turn", F.lit(iteration))
        )
        finalized = [
            (*key, slice_id, iteration)
            for *key, outcomes in _outcomes(folded, account).collect()
            for slice_id in progress[tuple(key)].advance(outcomes)
        ]
        all_finalized += finalized
        if not any(state.waiting for state in progress.values()):
            df = lookup_join(
                fold_results.read(),
                broadcast_slice_values("_turn", all_finalized),
                [*slice_keys, "_turn"],
                "left_semi",
            )
            return df.filter(F.col("role") != STOCK).select(
                *entries.columns, "verdict", "balance"
            )
        settled = lookup_join(
            folded, broadcast_slice_values("_final", finalized), slice_keys, "left_semi"
        )
        carryovers.add(
            _carried_over_holdings(settled, next_slices.filter(in_window), account)
        )


def _next_holding_slices(entries: DataFrame, account: list[str]) -> DataFrame:
    """Map each slice of a grantable holding to the next slice in which that holding occurs."""
    holding_keys = [*account, *HOLDING_KEY]
    next_slice = F.lead(SLICE_COLUMN).over(
        Window.partitionBy(*holding_keys).orderBy(SLICE_COLUMN)
    )
    occurrences = entries.filter((F.col("role") != READING) & ~F.col("held")).select(
        *holding_keys, SLICE_COLUMN
    )
    return (
        occurrences.distinct()
        .withColumn("_next_slice", next_slice)
        .filter("_next_slice IS NOT NULL")
    )


def _outcomes(folded: DataFrame, account: list[str]) -> DataFrame:
    """Per account, map each slice to its closing ``balance`` and misprediction flag ``wrong``."""
    verdict = F.col("verdict")
    fits_balance = F.col("amount") <= F.col("_reached")
    is_mispredicted = F.when(
        fits_balance, (verdict == NO_ROOM) & ~F.col("held")
    ).otherwise(verdict == GRANTED)
    outcome = F.struct(
        F.max_by("balance", F.struct(*ORDER_COLUMNS)).alias("balance"),
        F.bool_or(is_mispredicted).alias("wrong"),
    )
    by_account = (
        folded.groupBy(*account, SLICE_COLUMN)
        .agg(outcome.alias("outcome"))
        .groupBy(*account)
    )
    return by_account.agg(
        F.map_from_entries(F.collect_list(F.struct(SLICE_COLUMN, "outcome")))
    )


def _carried_over_holdings(
    settled: DataFrame, next_slices: DataFrame, account: list[str]
) -> DataFrame:
    """Return holdings that carry over from their slice, keyed by the next slice they occur in."""
    owned = settled.filter((F.col("role") == STOCK) | (F.col("verdict") == GRANTED))
    carried_over = lookup_join(
        owned, next_slices, [*account, *HOLDING_KEY, SLICE_COLUMN], "inner"
    )
    return carried_over.select(
        *account, *HOLDING_KEY, F.col("_next_slice").alias(SLICE_COLUMN)
    )


def _speculate_slices(
    window_entries: DataFrame, carried_over: DataFrame, account: list[str]
) -> tuple[DataFrame, dict]:
    """Predict each slice's opening holdings and balance delta, assuming speculation succeeds."""
    holding_keys = [*account, *HOLDING_KEY]
    role = F.col("role")
    fits_balance = F.col("amount") <= F.col("_reached")
    amount = F.col("amount").cast(TOTAL_TYPE)
    entry_struct = F.struct("seq", SLICE_COLUMN, "amount")
    df = union_all(
        [
            window_entries.filter(role != READING),
            carried_over.withColumn("role", F.lit(STOCK)),
        ]
    )
    holdings = df.groupBy(*holding_keys).agg(
        F.bool_or(role == STOCK).alias("handed"),
        F.bool_or("held").alias("held"),
        F.min(F.when((role == CLAIM) & fits_balance, entry_struct)).alias("claim"),
        F.min(F.when(role == REFUND, entry_struct)).alias("refund"),
        F.collect_set(SLICE_COLUMN).alias("slices"),
    )
    holdings = holdings.filter("handed OR held OR claim IS NOT NULL")
    owned = materialize(
        holdings.withColumn("claim", F.expr("if(handed OR held, NULL, claim)"))
    )
    deltas_df = union_all(
        owned.select(*account, f"{name}.*")
        .filter("seq IS NOT NULL")
        .withColumn("moved", delta)
        for name, delta in (("claim", -amount), ("refund", amount))
    )
    deltas_df = deltas_df.groupBy(*account, SLICE_COLUMN).agg(
        F.sum("moved").alias("moved")
    )
    deltas = defaultdict(dict)
    for *key, slice_id, total in deltas_df.collect():
        deltas[tuple(key)][slice_id] = total
    opening_holdings = owned.withColumn(SLICE_COLUMN, F.explode("slices")).filter(
        f"handed OR {SLICE_COLUMN} > claim.{SLICE_COLUMN}"
    )
    return opening_holdings.select(*holding_keys, SLICE_COLUMN), deltas


def _fold_entries(entries: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Fold each group of entries in order. Only six fields go to Python, and two are returned."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*ORDER_COLUMNS)
    )
    sorted_df = entries.withColumn(
        "starts_slice", row_number == 1
    ).sortWithinPartitions(*partition_keys, *ORDER_COLUMNS)
    # The UDF depends on preceding rows, so the optimizer must not reorder or re-evaluate it.
    settle_udf = F.arrow_udf(
        settle_column, "verdict int, balance long"
    ).asNondeterministic()
    settled = settle_udf(
        F.struct("starts_slice", "opening", "role", "item", "amount", "held")
    )
    return sorted_df.withColumn("_settled", settled).select(
        *entries.columns, "_settled.*"
    )
