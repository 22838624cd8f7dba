"""Tests for capacity planning when limited free space forces multiple passes."""

import random

import pytest

from stowline.jobs import planning
from stowline.plans.rebalance import plan_rebalance
from tests.support.data import (
    assert_same_rows,
    make_inventory,
    rows_of,
    write_data_folder,
)
from tests.support.expectations import verify_job_result


def write_low_capacity_fleet(folder):
    rng = random.Random(7)
    files = [(i, "log", int(rng.paretovariate(0.8)) - 1) for i in range(2, 200)]
    disks = [
        (i, "A", 1, rng.choice([0, 2, 9, 30]), rng.randint(1, 5)) for i in range(1, 25)
    ]
    placements = {
        (file, rng.choice([1, rng.randint(1, 24)])) for file in [*range(2, 90)] * 2
    }
    hot_file_placements = {(1, disk) for disk in range(1, 21)}
    return write_data_folder(
        folder,
        data_files=[(1, "iso", 1), *files],
        disks=disks,
        placements=placements | hot_file_placements,
        change_requests=[
            {"seq": i, "kind": "delete_disk", "disk_id": i} for i in range(1, 11)
        ],
    )


@pytest.mark.parametrize(
    "job", [planning.assign_unplaced_files, planning.evacuate_retiring_disks]
)
def test_plan_invariants_hold_when_capacity_is_insufficient(
    slicing_spark, tmp_path, job
):
    data = write_low_capacity_fleet(tmp_path)
    plan = job(slicing_spark, data.folder).toArrow()
    verify_job_result(job.__name__, data, plan)
    assert 0 < plan["target_disk_id"].null_count < plan.num_rows


@pytest.mark.parametrize(
    "job",
    [
        planning.assign_unplaced_files,
        planning.rebalance_disks,
        planning.plan_maintenance_waves,
    ],
)
def test_plan_is_independent_of_slice_size(spark, slicing_spark, tmp_path, job):
    data = write_low_capacity_fleet(tmp_path)
    sliced, unsliced = (
        job(session, data.folder).toArrow() for session in (slicing_spark, spark)
    )
    verify_job_result(job.__name__, data, sliced)
    assert sliced.num_rows > 5
    assert_same_rows(rows_of(sliced), rows_of(unsliced))


def test_rebalance_skips_cheaper_disk_that_already_has_the_file(spark):
    inventory = make_inventory(
        spark,
        data_files=[(1, "iso", 80), (2, "log", 20)],
        disks=[(1, "A", 1, 0, 5), (2, "A", 1, 980, 1), (3, "A", 1, 1000, 2)],
        placements=[(1, 1), (2, 1), (2, 2)],
    )
    assert [move[:3] for move in rows_of(plan_rebalance(inventory))] == [(2, 1, 3)]


def test_rebalance_minimizes_moves_and_cost_and_preserves_colocation(spark):
    sizes = {1: 80, 2: 12, 3: 8, 4: 54, 5: 21, 6: 14, 7: 11}
    inventory = make_inventory(
        spark,
        data_files=[(file_id, "log", size) for file_id, size in sizes.items()],
        disks=[
            (1, "A", 1, 0, 5),
            (2, "A", 1, 0, 5),
            (3, "A", 1, 15, 1),
            (4, "A", 1, 100, 2),
            (5, "A", 1, 1000, 3),
        ],
        placements=[(file_id, 1 if file_id <= 3 else 2) for file_id in sizes],
    )
    moves = plan_rebalance(inventory).select(
        "file_id", "target_disk_id", "from_fill_after"
    )
    assert_same_rows(rows_of(moves), [(2, 4, 0.8), (3, 4, 0.8), (5, 4, 0.79)])


def test_rebalance_splits_colocated_files_to_reduce_cost_and_skips_oversized_files(
    spark,
):
    inventory = make_inventory(
        spark,
        data_files=[(1, "iso", 80), (2, "log", 12), (3, "log", 8), (4, "iso", 95)],
        disks=[
            (1, "A", 1, 0, 2),
            (2, "A", 1, 5, 9),
            (3, "A", 1, 15, 1),
            (4, "A", 1, 15, 3),
            (5, "A", 1, 1000, 5),
        ],
        placements=[(1, 1), (2, 1), (3, 1), (4, 2)],
    )
    moves = plan_rebalance(inventory).select("file_id", "target_disk_id", "cost_change")
    assert_same_rows(rows_of(moves), [(3, 3, -8), (2, 4, 12)])
