"""Tests that order-dependent operators return the same results when skewed groups are sliced."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from stowline.operators import kernels, ledger
from stowline.operators.matching import greedy_matching
from stowline.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    max_before,
    min_after,
    with_grouped_running_aggregates,
    sum_before,
    as_of_join,
)
from stowline.operators.periods import PERIOD_KEY, PeriodIndex
from stowline.operators.thresholds import bottom_k_up_to_limits, aggregate_up_to_limits
from tests.support.data import assert_same_rows, make_long_df, rows_of


def make_skewed_rows(count):
    rng = random.Random(0)
    keys = [7] * 20 + [None] * 10 + list(range(30))
    values = [None, *range(-5, 9)]
    return [(rng.choice(keys), seq * seq, rng.choice(values)) for seq in range(count)]


def test_hot_keys_are_split_into_even_slices(slicing_spark):
    df = make_long_df(slicing_spark, "key seq value", make_skewed_rows(12_000))
    labelled = rows_of(
        OrderedGroups.plan(df, ["key"], ["seq"]).label(df).select("key", SLICE_COLUMN)
    )
    avg_partition_size = 12_000 / 12
    assert max(Counter(labelled).values()) < 1.6 * avg_partition_size
    assert {key for key, slice_id in labelled if slice_id > 0} == {7, None}


def test_caller_can_override_session_slice_size(spark):
    df = make_long_df(spark, "key seq value", make_skewed_rows(12_000))
    assert OrderedGroups.plan(df, ["key"], ["seq"]).cuts is None
    assert OrderedGroups.plan(df, ["key"], ["seq"], least_rows=100).max_slices == 2


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_running_aggregates_match_brute_force(request, session):
    rows = make_skewed_rows(300)
    result_df = with_grouped_running_aggregates(
        make_long_df(request.getfixturevalue(session), "key seq value", rows),
        ["key"],
        ["seq"],
        total=sum_before("value"),
        peak=max_before("value"),
        low=min_after("value"),
    )
    expected = []
    for key, seq, value in rows:
        non_null = [(s, v) for k, s, v in rows if k == key and v is not None]
        before = [v for s, v in non_null if s < seq]
        after = [v for s, v in non_null if s > seq]
        aggregates = sum(before), max(before, default=None), min(after, default=None)
        expected.append((key, seq, value, *aggregates))
    assert_same_rows(rows_of(result_df), expected)


def test_as_of_join_returns_version_valid_at_each_event(slicing_spark):
    events = make_long_df(
        slicing_spark, "key seq", [(1, seq) for seq in range(1, 100, 2)] + [(2, 5)]
    )
    version_rows = [(1, None, 10, 100), (1, 20, 60, 200), (1, 90, None, 300)]
    versions = make_long_df(slicing_spark, "key from_seq to_seq value", version_rows)
    event_groups = OrderedGroups.plan(events, ["key"], ["seq"])
    joined_df = as_of_join(events, versions, event_groups, "version").select(
        "version.value"
    )
    assert Counter(row.value for row in rows_of(joined_df)) == {
        100: 5,
        200: 20,
        300: 5,
        None: 21,
    }


@pytest.mark.parametrize("ids_follow_size", [True, False])
def test_threshold_queries_match_brute_force(slicing_spark, ids_follow_size):
    rng = random.Random(1)
    sizes = [rng.choice([5, rng.randrange(80)]) for _ in range(200)]
    rows = list(enumerate(sorted(sizes, reverse=True) if ids_follow_size else sizes))
    items = make_long_df(slicing_spark, "id size", rows)
    limits = make_long_df(
        slicing_spark, "limit", [(limit // 2,) for limit in range(-2, 170)]
    )
    ids_by_limit = {
        limit: [item_id for item_id, size in rows if size <= limit]
        for limit in range(-1, 85)
    }

    bottom_k = rows_of(bottom_k_up_to_limits(items, "size", F.col("id"), limits, 4))
    assert dict(bottom_k) == {limit: ids[:4] for limit, ids in ids_by_limit.items()}
    expected = [
        (limit, len(ids), min(ids, default=None), max(ids, default=None))
        for limit, ids in ids_by_limit.items()
    ]
    assert_same_rows(
        rows_of(aggregate_up_to_limits(items, "size", "id", limits)), expected
    )


def test_greedy_matching_handles_long_chains_and_hot_keys(slicing_spark):
    rng = random.Random(2)
    chain_edges = [(step // 2, (step + 1) // 2) for step in range(30)]
    ids = range(100, 130)
    skewed_edges = [
        (rng.choice([100, rng.choice(ids)]), rng.choice(ids)) for _ in range(90)
    ]
    requests = [(seq, *edge) for seq, edge in enumerate(chain_edges + skewed_edges)]
    expected = []
    for request in requests:
        if all(
            request[1] != matched[1] and request[2] != matched[2]
            for matched in expected
        ):
            expected.append(request)
    accepted = greedy_matching(
        make_long_df(slicing_spark, "seq a b", requests), ["a"], ["b"]
    )
    assert_same_rows(rows_of(accepted), [request[:1] for request in expected])


def test_near_capacity_account_does_not_add_passes_for_other_accounts(
    slicing_spark, monkeypatch
):
    rng, entries, expected = random.Random(3), [], []
    full, near_capacity, high_capacity = 0, 10, 10**6
    for opening in (full, near_capacity, high_capacity):
        balance, held = opening, {}
        for item in range(120):
            # Each item is claimed, then refunded three claims later.
            amount = rng.randint(3, 6)
            refund_seq = 2 * item + 7
            entries.append(
                (opening, opening, 2 * item, kernels.CLAIM, item, refund_seq, amount)
            )
            entries.append(
                (opening, opening, refund_seq, kernels.REFUND, item, refund_seq, amount)
            )
            held[item] = amount if amount <= balance else 0
            expected.append((opening, 2 * item, balance - held[item]))
            balance += held.get(item - 3, 0) - held[item]
    df = make_long_df(
        slicing_spark, "account opening seq role item until amount", entries
    )
    pass_counts = Counter()
    original_outcomes = ledger._outcomes

    def count_passes(folded_df, account):
        pass_counts.update(
            row.account for row in folded_df.select("account").distinct().collect()
        )
        return original_outcomes(folded_df, account)

    monkeypatch.setattr(ledger, "_outcomes", count_passes)
    slicing_spark.conf.set("spark.sql.shuffle.partitions", 21)
    accounts = OrderedGroups.plan(df, ["account"], ["seq"])
    settled = ledger.settle_entries(df.withColumn("held", F.lit(False)), accounts)
    claims = settled.filter(F.col("role") == kernels.CLAIM).select(
        "account", "seq", "balance"
    )
    assert_same_rows(rows_of(claims), expected)
    assert (
        pass_counts[full] == 0
        and pass_counts[high_capacity] <= 4 < pass_counts[near_capacity]
    )


@pytest.mark.parametrize(
    "seqs", [range(-7, 20, 2), [-(2**63), -5, 0, 2**63 - 2, 2**63 - 1], [4]]
)
def test_period_join_matches_each_point_to_containing_intervals_once(spark, seqs):
    bounds = [None, -(2**63), *range(-9, 22), 2**63 - 2, 2**63 - 1]
    interval_rows = [(i, *span) for i, span in enumerate(product(bounds, repeat=2))]
    points = make_long_df(spark, "seq", [(seq,) for seq in seqs])
    periods = PeriodIndex.spanning(points)
    intervals = periods.of_intervals(
        make_long_df(spark, "id from_seq to_seq", interval_rows)
    )
    expected = [
        (seq, interval_id)
        for seq, (interval_id, start, end) in product(seqs, interval_rows)
        if (start is None or start < seq) and (end is None or seq <= end)
    ]
    joined_df = periods.of_moments(points).join(intervals, PERIOD_KEY)
    assert_same_rows(rows_of(joined_df.select("seq", "id")), expected)
