"""Tests that period joins limit row replication and never broadcast the exploded rows."""

import pytest

from stowline.operators.periods import FEW_MOMENTS_THRESHOLD, PERIOD_KEY, PeriodIndex
from tests.support.data import assert_same_rows, make_long_df, rows_of


def test_rows_exploded_across_levels_are_not_broadcast(spark):
    points = make_long_df(spark, "seq", [(1,), (2**40,)])
    periods = PeriodIndex.spanning(points)
    intervals = periods.of_intervals(
        make_long_df(spark, "from_seq to_seq", [(5, None)])
    )
    joined_df = periods.of_moments(points).join(intervals, PERIOD_KEY)
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("asked", [FEW_MOMENTS_THRESHOLD, FEW_MOMENTS_THRESHOLD + 1])
def test_points_join_containing_intervals_once_for_cold_and_hot_keys(spark, asked):
    seqs = [1000 * i for i in range(asked)]
    interval_rows = [
        (1, 1, None, None),
        (1, 2, 2000, 9000),
        (1, 3, 4500, None),
        (2, 4, None, None),
    ]
    points = make_long_df(spark, "key seq", [(1, seq) for seq in seqs])
    intervals = make_long_df(spark, "key id from_seq to_seq", interval_rows)
    points, intervals = PeriodIndex.spanning(points).meeting(points, intervals, ["key"])
    seqs_by_id = {1: seqs, 2: seqs[3:10], 3: seqs[5:]}
    joined_df = points.join(intervals, ["key", *PERIOD_KEY]).select("id", "seq")
    assert_same_rows(
        rows_of(joined_df), [(i, seq) for i in seqs_by_id for seq in seqs_by_id[i]]
    )
