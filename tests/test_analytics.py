"""Tests for the inventory analytics queries, on a fleet small enough to verify by hand."""

from itertools import product

import pytest
from pyspark.errors import ArithmeticException

from stowline.analytics import closeness, costs, disks, fitting
from stowline.analytics.questions import ask
from stowline.analytics.views import run_sql
from stowline.operators.frames import literal_frame
from tests.support.data import assert_same_rows, make_inventory, make_long_df, rows_of


@pytest.fixture(scope="module")
def fleet(spark):
    disks_by_file = {1: [1, 2, 3, 4], 2: [1, 2], 3: [1], 4: [3, 4, 5]}
    return make_inventory(
        spark,
        data_files=[
            (1, "log", 2),
            (2, "log", 3),
            (3, "jpg", 10),
            (4, "", 7),
            (5, "iso", 1),
        ],
        disks=[
            (1, "A", 5, 3, 2),
            (2, "A", 5, 10, 3),
            (3, "B'", 9, 10, 1),
            (4, "B'", 1, 0, 1),
            (5, "B'", 1, 1, 4),
            (6, "A", 5, 99, 1),
        ],
        rams=[(1, "A", 2), (2, "a", 5)],
        placements=[
            (file, disk)
            for file, disk_ids in disks_by_file.items()
            for disk in disk_ids
        ],
        attachments=[(1, 1), (1, 2), (2, 2)],
    )


def test_empty_and_unknown_disks_return_defaults(spark, fleet):
    keys_df = make_long_df(spark, "disk_id", [(1,), (2,), (6,), (99,)])
    assert dict(rows_of(disks.average_file_size(fleet, keys_df))) == {
        1: 5,
        2: 2.5,
        6: 0,
        99: 0,
    }
    assert dict(rows_of(disks.total_ram(fleet, keys_df))) == {1: 2, 2: 7, 6: -1, 99: -1}
    assert dict(rows_of(disks.total_ram(fleet, keys_df, missing=0))) == {
        1: 2,
        2: 7,
        6: 0,
        99: 0,
    }
    exclusive = dict(rows_of(disks.company_exclusive(fleet, keys_df)))
    assert exclusive == {1: True, 2: False, 6: True, 99: False}


def test_cost_by_type_includes_every_copy(fleet):
    assert dict(rows_of(costs.cost_by_type(fleet))) == {
        "log": 29,
        "jpg": 20,
        "": 42,
        "iso": 0,
    }


def test_cost_by_type_raises_on_long_overflow(spark):
    tables = {"data_files": [(1, "iso", 2**40)], "disks": [(1, "A", 1, 0, 2**40)]}
    with pytest.raises(ArithmeticException):
        costs.cost_by_type(
            make_inventory(spark, **tables, placements=[(1, 1)])
        ).collect()


def test_fitting_files_are_ordered_by_id_and_include_already_placed_files(fleet):
    file_ids = dict(rows_of(fitting.highest_fitting_files(fleet, count=3)))
    assert file_ids == {
        1: [5, 2, 1],
        2: [5, 4, 3],
        3: [5, 4, 3],
        4: [],
        5: [5],
        6: [5, 4, 3],
    }


def test_files_fitting_ram_excludes_disks_without_ram(fleet):
    assert dict(rows_of(fitting.lowest_files_fitting_ram(fleet))) == {
        1: [1, 5],
        2: [1, 2, 4, 5],
    }


def test_availability_ranking_breaks_ties_by_speed_then_id_and_excludes_full_disks(
    fleet,
):
    ranking = sorted(rows_of(fitting.rank_most_available_disks(fleet, count=9)))
    assert [row.disk_id for row in ranking] == [3, 2, 6, 1, 5]


def test_closeness_is_asymmetric_and_includes_exactly_half_overlap(fleet):
    close_file_ids = dict(rows_of(closeness.close_files(fleet)))
    assert close_file_ids == {1: [2, 4], 2: [1, 3], 3: [1, 2], 4: [1], 5: [1, 2, 3, 4]}


def test_fitting_pairs_view_matches_filtered_cross_join(spark, fleet):
    all_pairs = product(rows_of(fleet.disks), rows_of(fleet.files))
    expected = [
        (d.disk_id, f.file_id) for d, f in all_pairs if f.file_size <= d.free_space
    ]
    assert_same_rows(
        rows_of(run_sql(spark, fleet, "SELECT * FROM Fitting_Pairs")), expected
    )


def test_bound_parameters_prevent_sql_injection(spark, fleet):
    statement = "SELECT disk_id, speed FROM disks WHERE company = :maker"
    assert run_sql(spark, fleet, statement, {"maker": "B'"}).count() == 3
    # Simulated SQL injection attempt.
    result_df = run_sql(spark, fleet, statement, {"maker": "x' OR '1' = '1"})
    assert (result_df.columns, result_df.count()) == (["disk_id", "speed"], 0)


def test_run_sql_does_not_read_inventory_from_previous_call(spark, fleet):
    assert run_sql(spark, fleet, "SELECT * FROM disks").count() == 6
    df = run_sql(
        spark, make_inventory(spark), "SELECT * FROM IDENTIFIER(:t)", {"t": "disks"}
    )
    assert df.isEmpty()


def test_keys_of_wrong_type_return_defaults(spark, fleet):
    keys_df = literal_frame(
        spark, [{"disk_id": key} for key in ("SIX", "1", None)], "disk_id string"
    )
    assert dict(rows_of(disks.average_file_size(fleet, keys_df))) == {
        "SIX": -1,
        "1": 5,
        None: 0,
    }
    assert dict(rows_of(disks.total_ram(fleet, keys_df, 0))) == {
        "SIX": -1,
        "1": 2,
        None: 0,
    }
    exclusive = dict(rows_of(disks.company_exclusive(fleet, keys_df)))
    assert exclusive == {"SIX": False, "1": True, None: False}
    assert rows_of(fitting.highest_fitting_files(fleet, keys_df)) == [(1, [5, 2, 1])]
    assert rows_of(closeness.close_files(fleet, keys_df.toDF("file_id"))) == [
        (1, [2, 4])
    ]
    assert rows_of(
        costs.cost_by_type(fleet, make_long_df(spark, "file_type", [(1,)]))
    ) == [(1, -1)]


def test_ask_accepts_keys_of_mixed_types(fleet):
    def query(kind, column, *keys):
        return [
            value
            for _, value in sorted(
                rows_of(ask(fleet, kind, keys).select("seq", column))
            )
        ]

    assert query("cost_by_type", "amount", "log", 1, "1", None) == [29, -1, 0, 0]
    assert query("avg_file_size", "avg_size", 2, "2", "two", 2.5, 2**70) == [
        2.5,
        2.5,
        -1,
        -1,
        -1,
    ]
    assert query("get_ram", "found", 1, 9, "one") == [True, False, False]
    assert query("files_fitting_disk", "file_ids", 5, "five") == [[5], []]
