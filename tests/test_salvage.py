"""Tests for salvaging a corrupted backup. All corruption here is synthetic."""

from stowline.changes.checks import build_integrity_report
from stowline.changes.salvage import salvage
from tests.support.data import assert_same_rows, make_inventory, rows_of


def test_keeps_most_frequent_valid_version_and_quarantines_ties_with_their_links(spark):
    file_versions = [(1, "log", 2), (1, "log", 2), (1, "log", 5), *[(1, "log", -1)] * 3]
    corrupted = make_inventory(
        spark,
        data_files=[
            *file_versions,
            (2, "jpg", 6),
            (2, "jpg", 7),
            (3, None, 1),
            (3, "iso", 1),
        ],
        disks=[(1, "A", 5, 2, 3)],
        placements=[(1, 1), (1, 1), (2, 1), (3, 9), (3, None)],
    )
    result = salvage(corrupted)
    assert_same_rows(rows_of(result.inventory.files), [(1, "log", 2), (3, "iso", 1)])
    assert rows_of(result.inventory.placements) == [(1, 1)]
    quarantined = result.set_aside.select(
        "file_id", "disk_id", "file_size", "reason", "row_count"
    )
    expected = [
        (1, None, 2, "repeat", 1),
        (1, None, 5, "outvoted", 1),
        (1, None, -1, "range", 3),
        (2, None, 6, "conflict", 1),
        (2, None, 7, "conflict", 1),
        (3, None, 1, "missing", 1),
        (1, 1, None, "repeat", 1),
        (2, 1, None, "orphan", 1),
        (3, 9, None, "orphan", 1),
        (3, None, None, "missing", 1),
    ]
    assert_same_rows(rows_of(quarantined), expected)
