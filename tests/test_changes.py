"""Tests for each kind of change request, on cases small enough to verify by hand."""

import random

import pytest

from stowline.changes import batches
from stowline.changes.checks import build_integrity_report
from stowline.changes.keyed import insert_rows
from stowline.changes.replay import replay
from stowline.jobs.common import all_rows, load_change_log
from stowline.model import (
    ALREADY_EXISTS,
    BAD_PARAMS,
    ERROR,
    LONG,
    NOT_EXISTS,
    OK,
    TEXT,
    TableSpec,
    schema,
)
from stowline.operators.frames import empty_frame, literal_frame
from stowline.sources.parquet import read_inventory
from tests.support.data import (
    make_edge_case_tables,
    make_df,
    make_inventory,
    rows_of,
    write_data_folder,
)
from tests.support.expectations import verify_job_result


def make_change_requests(spark, columns, rows):
    requests = [
        {"seq": seq, **dict(zip(columns.split(), row))} for seq, row in enumerate(rows)
    ]
    return make_df(spark, "change_requests", requests)


def get_statuses(result):
    return [
        row.status for row in sorted(rows_of(result.outcomes.select("seq", "status")))
    ]


def get_free_space_by_disk(inventory):
    return dict(rows_of(inventory.disks.select("disk_id", "free_space")))


@pytest.fixture
def mirrored(spark):
    """Return an inventory with file 1 (size 3) and RAM 1 on two disks, each with 7 units free."""
    return make_inventory(
        spark,
        data_files=[(1, "log", 3), (2, "log", 5), (3, "log", 4), (4, "log", 2)],
        disks=[(1, "A", 1, 7, 1), (2, "A", 1, 7, 1)],
        rams=[(1, "A", 8)],
        placements=[(1, 1), (1, 2)],
        attachments=[(1, 1), (1, 2)],
    )


def test_rejected_insert_does_not_reserve_its_id(spark, mirrored):
    rows = [(9, "", size) for size in (-1, 0, 5, -1)] + [
        (1, "log", 3),
        (0, "log", 1),
        (8, None, 1),
    ]
    result = batches.add_files(
        mirrored, make_change_requests(spark, "file_id file_type file_size", rows)
    )
    assert get_statuses(result) == [
        *(BAD_PARAMS, OK, ALREADY_EXISTS, BAD_PARAMS),
        *(ALREADY_EXISTS, BAD_PARAMS, BAD_PARAMS),
    ]
    assert rows_of(result.changes["data_files"].added) == [(9, "", 0)]


def test_non_numeric_id_returns_error_status(spark, mirrored):
    requests = [
        {"seq": seq, "disk_id": raw_id}
        for seq, raw_id in enumerate(["two", "2", None, "2"])
    ]
    result = batches.delete_disks(
        mirrored, literal_frame(spark, requests, "seq long, disk_id string")
    )
    assert get_statuses(result) == [ERROR, OK, NOT_EXISTS, NOT_EXISTS]
    updated = mirrored.after(result.changes)
    assert rows_of(updated.placements) == rows_of(updated.attachments) == [(1, 1)]


def test_rejected_placement_uses_no_space_and_capacity_is_checked_first(
    spark, mirrored
):
    rows = [
        (1, 1),
        (2, 1),
        (3, 1),
        (2, 1),
        (4, 1),
        (9, 1),
        (None, 1),
        (2, 9),
        (2, None),
    ]
    result = batches.place_files(
        mirrored, make_change_requests(spark, "file_id disk_id", rows)
    )
    assert get_statuses(result) == [
        *(ALREADY_EXISTS, OK, BAD_PARAMS, BAD_PARAMS, OK),
        *(NOT_EXISTS, BAD_PARAMS, NOT_EXISTS, BAD_PARAMS),
    ]
    assert get_free_space_by_disk(mirrored.after(result.changes)) == {1: 0, 2: 7}


@pytest.mark.parametrize(
    ("operation", "free_space", "left"),
    [
        (batches.unplace_files, {1: 10, 2: 7}, []),
        (batches.unplace_single_copies, {1: 10, 2: 7}, [(1, 2)]),
        (batches.delete_files, {1: 10, 2: 10}, []),
    ],
)
def test_file_removal_updates_free_space_and_placements(
    spark, mirrored, operation, free_space, left
):
    result = operation(
        mirrored,
        make_change_requests(spark, "file_id disk_id", [(1, 1), (1, 1), (9, 2)]),
    )
    updated = mirrored.after(result.changes)
    assert get_statuses(result) == [OK] * 3
    assert (get_free_space_by_disk(updated), rows_of(updated.placements)) == (
        free_space,
        left,
    )


def test_paired_insert_conflicts_only_with_accepted_inserts(spark, mirrored):
    ids_and_speed = [
        (7, 7, 1),
        (7, 8, 1),
        (8, 8, 1),
        (9, 9, 0),
        (8, 9, 0),
        (9, 1, 1),
        (9, 9, 1),
    ]
    columns = "file_id disk_id speed file_type file_size company free_space unit_cost"
    requests_df = make_change_requests(
        spark, columns, [(*row, "log", 1, "A", 1, 1) for row in ids_and_speed]
    )
    expected = [OK, ALREADY_EXISTS, OK, ERROR, ALREADY_EXISTS, ALREADY_EXISTS, OK]
    assert get_statuses(batches.add_disks_and_files(mirrored, requests_df)) == expected


def test_insert_supports_composite_keys_and_optional_columns(spark):
    spec = TableSpec(
        "bays",
        schema(rack=TEXT, bay=LONG, note=TEXT),
        key=("rack", "bay"),
        minimums={"bay": 1},
        optional=("note",),
    )
    keys = [("a", 1), ("a", 2), ("b", 1), ("a", 1), ("a", 0), (None, 3)]
    requests = [
        {"seq": seq, "rack": rack, "bay": bay} for seq, (rack, bay) in enumerate(keys)
    ]
    requests = literal_frame(
        spark, requests, "seq long, rack string, bay long, note string"
    )
    result = insert_rows(empty_frame(spark, spec.schema), spec, requests)
    assert get_statuses(result) == [OK, OK, OK, ALREADY_EXISTS, BAD_PARAMS, BAD_PARAMS]


def test_integrity_report_counts_each_violation_type(spark):
    # These tables deliberately violate the integrity constraints.
    invalid_inventory = make_inventory(
        spark,
        data_files=[(1, "log", 1), (1, "log", 2), (2, None, -1)],
        disks=[(1, "A", 0, 0, 1)],
        placements=[(1, 1), (1, 1), (3, 1), (None, 1)],
    )
    assert sorted(rows_of(build_integrity_report(invalid_inventory))) == [
        ("attachments", 0, 0, 0, 0, 0),
        ("data_files", 3, 1, 1, 1, 0),
        ("disks", 1, 0, 1, 0, 0),
        ("placements", 4, 1, 0, 1, 1),
        ("rams", 0, 0, 0, 0, 0),
    ]


def assert_replay_matches_reference(spark, data):
    inventory = read_inventory(spark, data.folder)
    result = replay(inventory, load_change_log(spark, data.folder)).result()
    outcomes = result.outcomes.select("seq", "kind", "status", "free_space_after")
    verify_job_result("replay_change_log", data, outcomes.toArrow())
    verify_job_result(
        "resume_change_batches",
        data,
        all_rows(inventory.after(result.changes)).toArrow(),
    )


def test_replay_matches_reference_when_hot_keys_are_sliced(slicing_spark, tmp_path):
    assert_replay_matches_reference(
        slicing_spark, write_data_folder(tmp_path, **make_edge_case_tables(seed=5))
    )


def test_replay_matches_reference_when_disk_fills_and_stays_near_capacity(
    slicing_spark, tmp_path
):
    rng = random.Random(6)
    kinds = ["place_file"] * 12 + ["unplace_file"] * 3 + ["delete_file"]
    change_log = [
        {
            "seq": seq,
            "kind": rng.choice(kinds),
            "file_id": rng.randint(1, 200),
            "disk_id": 1,
        }
        for seq in range(600)
    ]
    data = write_data_folder(
        tmp_path,
        data_files=[(file_id, "log", rng.randrange(20)) for file_id in range(1, 201)],
        disks=[(1, "A", 1, 900, 1)],
        placements=[(file_id, 1) for file_id in range(1, 20)],
        change_requests=change_log,
    )
    assert_replay_matches_reference(slicing_spark, data)
