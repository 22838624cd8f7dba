"""Change log jobs return correct results without unnecessary shuffles, joins or writes."""

from datetime import UTC, date, datetime

import pytest

from stowline import scratch
from stowline.analytics import billing, time_travel
from stowline.changes import audit
from stowline.changes.replay import _deduplicate_if_skewed, replay
from stowline.operators import kernels, ledger
from stowline.operators.ordered import OrderedGroups
from stowline.sources import inventory_store
from stowline.sources.store import Store
from tests.support.data import make_df, make_inventory, make_long_df, rows_of

TABLES = {
    "data_files": [(1, "log", 3), (2, "log", 4), (3, "iso", 5)],
    "disks": [(1, "A", 1, 10, 2), (2, "B", 1, 20, 3)],
    "placements": [(1, 1), (1, 2), (3, 2)],
}
REQUESTED_AT = datetime(2025, 1, 1, 12, tzinfo=UTC)
CHANGE_REQUESTS = [
    (2, REQUESTED_AT, "place_file", 2, 1),
    (4, REQUESTED_AT, "place_file", 1, 1),
    (6, REQUESTED_AT, "unplace_file", 1, 1),
]


@pytest.fixture
def written(monkeypatch):
    """Record the intermediate DataFrames written to scratch storage, in order."""
    written_dfs, original_write = [], scratch._write

    def recording_write(df, spark):
        written_dfs.append(df)
        return original_write(df, spark)

    monkeypatch.setattr(scratch, "_write", recording_write)
    return written_dfs


def replay_with_duplicates(spark, requests=CHANGE_REQUESTS):
    """Replay the change log with every request delivered twice."""
    return replay(
        make_inventory(spark, **TABLES), make_df(spark, "change_requests", requests * 2)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_shuffles_once_by_file_and_once_by_disk(spark, written):
    outcomes = (
        replay_with_duplicates(spark)
        .outcomes()
        .select("seq", "status", "free_space_after")
    )
    assert sorted(rows_of(outcomes)) == [
        (2, "OK", 6),
        (4, "ALREADY_EXISTS", 6),
        (6, "OK", 9),
    ]
    placement_dfs = [df for df in written if "until" in df.columns]
    assert [get_executed_plan(df).count("Exchange") for df in placement_dfs] == [1, 1]


def test_deduplicates_requests_skewed_by_redeliveries(slicing_spark):
    requests = make_long_df(slicing_spark, "seq", [(1,)] * 99 + [(2,)])
    assert sorted(rows_of(_deduplicate_if_skewed(requests, 100))) == [(1,), (2,)]


def test_only_late_requests_are_compared_with_stored_outcomes(spark, tmp_path, written):
    snapshot = Store(spark, tmp_path).publish(
        {"outcomes": make_long_df(spark, "seq", [(1,), (3,)])}
    )
    requests = make_long_df(spark, "seq", [(seq,) for seq in range(1, 6)])
    assert sorted(
        rows_of(inventory_store._filter_unapplied_requests(requests, snapshot))
    ) == [(2,), (4,), (5,)]
    assert list(map(rows_of, written)) == [[(2,)]]


def test_as_of_lookups_track_free_space_across_disk_recreation_without_join(spark):
    disk = {"disk_id": 1, "company": "C", "speed": 1, "free_space": 50, "unit_cost": 1}
    recreate_requests = [
        {"seq": 8, "kind": "delete_disk", **disk},
        {"seq": 10, "kind": "add_disk", **disk},
    ]
    read_requests = [
        {"seq": seq, "kind": "get_disk", "disk_id": 1} for seq in range(1, 12, 2)
    ]
    history = replay_with_duplicates(spark, CHANGE_REQUESTS + recreate_requests)
    result = time_travel.answer_lookups_as_of(
        history, make_df(spark, "read_requests", read_requests)
    )
    balances = [row.free_space for row in sorted(rows_of(result))]
    assert balances == [10, 6, 6, 9, None, 50]
    assert "Join" not in get_executed_plan(result)


def test_sliced_account_carries_state_forward_without_joining_entries(
    slicing_spark, written
):
    slicing_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    claims = [(1, 100, seq, kernels.CLAIM, seq % 20, None, 1) for seq in range(40)]
    entries = make_long_df(
        slicing_spark, "account opening seq role item until amount", claims
    )
    accounts = OrderedGroups.plan(entries, ["account"], ["seq"])
    settled = ledger.settle_entries(entries.selectExpr("*", "false AS held"), accounts)
    expected = [(seq, max(99 - seq, 80)) for seq in range(40)]
    assert sorted(rows_of(settled.select("seq", "balance"))) == expected
    plans = [get_executed_plan(df) for df in written if "_turn" in df.columns]
    assert {plan.count("Exchange hashpartitioning") for plan in plans} == {1}


def test_net_changes_do_not_require_unchanged_rows(spark):
    history = replay_with_duplicates(spark)
    before = history.displaced()
    assert rows_of(before.files) == [] and sorted(rows_of(before.placements)) == [
        (1, 1),
        (1, 2),
    ]
    change_feed = audit.compute_net_changes(before, history.changes())
    changes = rows_of(
        change_feed.select("change_type", "disk_id", "file_id", "free_space")
    )
    deletes = [("delete", 1, 1, None), ("delete", 2, 1, None)]
    assert sorted(changes) == [*deletes, ("insert", 1, 2, None), ("update", 1, None, 9)]


def test_daily_bill_materializes_only_the_calendar(spark, written):
    history = replay_with_duplicates(spark)
    written.clear()
    bill = billing.compute_daily_bill(
        history, make_df(spark, "change_requests", CHANGE_REQUESTS)
    )
    day = date(2025, 1, 1)
    assert sorted(rows_of(bill)) == [
        (day, "iso", 1, 0, 1, 5, 15),
        (day, "log", 2, 1, 1, 4, 8),
    ]
    assert ["bill_day" in df.columns for df in written] == [True]


def test_copy_history_deduplicates_redeliveries_without_materializing_log(
    spark, written
):
    intervals = audit.build_copy_history(replay_with_duplicates(spark)).select(
        "file_id", "disk_id", "from_seq", "ended_by"
    )
    closed_intervals = [(1, 1, None, "unplace_file"), (1, 2, None, "unplace_file")]
    assert sorted(rows_of(intervals)) == [
        *closed_intervals,
        (2, 1, 2, None),
        (3, 2, None, None),
    ]
    assert not any("kind" in df.columns for df in written)


def test_disk_space_audit_does_not_compute_statuses(spark, written):
    report = audit.audit_disk_space(replay_with_duplicates(spark))
    assert sorted(rows_of(report)) == [(1, 13, 9, 4, 0, 6), (2, 28, 20, 5, 3, 20)]
    assert not any("status" in df.columns for df in written)
