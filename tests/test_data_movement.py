"""Tests that change log replay minimizes shuffles, writes and row width."""

from unittest.mock import Mock

from stowline.changes.replay import replay
from stowline.operators import ledger, ordered
from stowline.scratch import materialize
from stowline.sources.store import Store
from tests.support.data import (
    assert_same_rows,
    make_df,
    make_inventory,
    make_long_df,
    rows_of,
)

EXPECTED_OUTCOMES = [(1, "ALREADY_EXISTS", 10), (2, "OK", 13), (3, "OK", 10)]


def replay_history(spark, **options):
    inventory = make_inventory(
        spark,
        data_files=[(1, "log", 3)],
        disks=[(1, "A", 1, 10, 2)],
        placements=[(1, 1)],
    )
    kinds = enumerate(["place_file", "unplace_file", "place_file"], 1)
    requests = [
        {"seq": seq, "kind": kind, "file_id": 1, "disk_id": 1} for seq, kind in kinds
    ]
    history = replay(
        inventory, make_df(spark, "change_requests", requests * 2), **options
    )
    outcomes = history.outcomes().select("seq", "status", "free_space_after")
    assert_same_rows(rows_of(outcomes), EXPECTED_OUTCOMES)
    return history


def test_ledger_is_built_and_settled_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        ledger, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    replay_history(spark)
    plan = (
        materialize_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_stored_tables_and_intermediate_results_use_zstd_compression(spark, tmp_path):
    stored_df = Store(spark, tmp_path).publish({"ids": spark.range(9)}).read("ids")
    files = [*stored_df.inputFiles(), *materialize(stored_df).inputFiles()]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_unpriced_replay_prunes_timestamps_file_types_and_prices(spark):
    history = replay_history(spark, priced=False)
    assert "requested_at" in set(history.outcomes().columns) - set(
        history.calls.columns
    )
    assert set(rows_of(history.ledger.select("file_type", "unit_cost"))) == {
        (None, None)
    }


def test_running_aggregates_materialize_sliced_group_once(slicing_spark, monkeypatch):
    monkeypatch.setattr(
        ordered, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    df = make_long_df(slicing_spark, "key seq", [(1, seq) for seq in range(60)])
    result_df = ordered.with_grouped_running_aggregates(
        df, ["key"], ["seq"], earlier=ordered.count_before()
    )
    assert_same_rows(rows_of(result_df), [(1, seq, seq) for seq in range(60)])
    assert materialize_spy.call_count == 1
