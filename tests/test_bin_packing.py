"""Tests that bin packing needs few passes even when most bins are slightly too small."""

from unittest.mock import Mock

from stowline import scratch
from stowline.operators import packing
from stowline.plans.placement import assign_unplaced_files
from tests.support.data import assert_same_rows, make_inventory, make_long_df, rows_of

ITEMS = [(item_id, 100 + item_id) for item_id in range(1, 9)]
# At each price, one bin fits any item and the other nine are too small for the next item.
BINS = [
    (10 * item_id + i, size if i else 110, item_id)
    for item_id, size in ITEMS
    for i in range(10)
]
EXPECTED_ASSIGNMENTS = [(item_id, 10 * item_id) for item_id, _ in ITEMS]


def test_undersized_bins_do_not_add_a_pass_per_item(spark, monkeypatch):
    monkeypatch.setattr(
        packing, "_lay_along", pass_spy := Mock(wraps=packing._lay_along)
    )
    items = make_long_df(spark, "item_id size", ITEMS)
    bins = make_long_df(spark, "bin_id room price", BINS)
    assert_same_rows(
        rows_of(packing.pack_into_cheapest_bins(items, bins)), EXPECTED_ASSIGNMENTS
    )
    assert pass_spy.call_count == 1


def test_next_fit_carries_bin_usage_across_slices(slicing_spark):
    items = make_long_df(
        slicing_spark, "item_id size", [(item_id, 2) for item_id in range(18)]
    )
    capacities = [29, *[1] * 7, 5]
    bins = make_long_df(
        slicing_spark, "bin_id room price", [(*row, 1) for row in enumerate(capacities)]
    )
    expected = [(item_id, 0 if item_id < 14 else 8) for item_id in range(16)]
    assert_same_rows(rows_of(packing._assign_next_fit(items, bins)), expected)


def test_assign_unplaced_files_skips_nearly_full_disks_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(
        packing, "_lay_along", pass_spy := Mock(wraps=packing._lay_along)
    )
    inventory = make_inventory(
        spark,
        data_files=[(file_id, "log", size) for file_id, size in ITEMS],
        disks=[
            (disk_id, "A", 1, free_space, price) for disk_id, free_space, price in BINS
        ],
    )
    plan = assign_unplaced_files(inventory).select("file_id", "target_disk_id")
    assert_same_rows(rows_of(plan), EXPECTED_ASSIGNMENTS)
    assert pass_spy.call_count == 1


def test_assign_unplaced_files_anti_joins_placements_only_once(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_write", write_spy := Mock(wraps=scratch._write))
    files = [(1, "log", 3), (2, "log", 4)]
    disks = [(1, "A", 1, 10, 2)]
    inventory = make_inventory(
        spark, data_files=files, disks=disks, placements=[(1, 1)]
    )
    plan = assign_unplaced_files(inventory)
    assert rows_of(plan) == [(2, 4, 1, 8)]
    computed_dfs = [plan, *(call.args[0] for call in write_spy.call_args_list)]
    analyzed_plans = (
        df._jdf.queryExecution().analyzed().toString() for df in computed_dfs
    )
    assert sum(plan_text.count("LeftAnti") for plan_text in analyzed_plans) == 1
