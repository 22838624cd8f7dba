"""Check reports against hand-computed results; elsewhere they are only compared with SQL."""

from datetime import UTC, date, datetime

import pytest

from stowline.cli import discover_jobs
from tests.support.data import assert_same_rows, rows_of, write_data_folder


def make_change_request(seq, day, kind, **fields):
    requested_at = datetime(2025, 1, day, tzinfo=UTC)
    return {"seq": seq, "requested_at": requested_at, "kind": kind, **fields}


# Disk 1 holds files 1 and 2, disk 2 holds files 1 and 3, disk 3 is empty, and file 4 is unplaced.
INPUT_TABLES = {
    "data_files": [(1, "log", 2), (2, "jpg", 6), (3, "log", 3), (4, "iso", 9)],
    "disks": [(1, "A", 5, 2, 3), (2, "B", 5, 15, 1), (3, "B", 1, 0, 2)],
    "rams": [(1, "A", 4), (2, "B", 8), (3, "C", 1)],
    "placements": [(1, 1), (2, 1), (1, 2), (3, 2)],
    "attachments": [(1, 2), (2, 3)],
    "change_requests": [
        make_change_request(1, 1, "place_file", file_id=2, disk_id=2),
        make_change_request(2, 2, "place_file", file_id=2, disk_id=2),
        make_change_request(3, 2, "place_file", file_id=1, disk_id=1),
        make_change_request(4, 2, "attach_ram", ram_id=7, disk_id=4),
        make_change_request(
            5, 2, "add_disk", disk_id=4, company="C", speed=1, free_space=5, unit_cost=1
        ),
        make_change_request(
            6, 2, "add_disk", disk_id=4, company="C", speed=0, free_space=9, unit_cost=1
        ),
        make_change_request(
            7, 2, "add_disk", disk_id=3, company="B", speed=2, free_space=0, unit_cost=2
        ),
        make_change_request(8, 1, "unplace_file", file_id=1, disk_id=1),
    ],
    # A backup that is deliberately corrupted for this test.
    "restored_data_files": [
        *[(1, "log", 2)] * 2,
        (2, None, 7),
        (3, "log", 3),
        (None, "", 1),
    ],
    "restored_disks": [(1, "A", 5, 2, 3), (2, "B", 5, 15, 1), (3, "B", 1, 0, 2)],
    "restored_rams": [(1, "A", 4), (2, "B", 8), (3, "C", 1), (3, "C", 0)],
    "restored_placements": [(1, 1), (2, 1), (1, 2), (3, 2), (3, 9)],
}
EXPECTED = {
    "disk_report": [
        (1, "A", 2, 2, 8, 4.0, 0.8, 24, -1, True, True, 1, 0),
        (2, "B", 15, 2, 5, 2.5, 0.25, 5, 4, False, True, 4, 2),
        (3, "B", 0, 0, 0, 0.0, None, 0, 8, True, False, 0, 0),
    ],
    "cost_rollup": [
        ("company_and_type", "A", "log", 1, 1, 2, 6),
        ("company_and_type", "A", "jpg", 1, 1, 6, 18),
        ("company_and_type", "B", "log", 2, 2, 5, 5),
        ("company", "A", None, 2, 2, 8, 24),
        ("company", "B", None, 2, 2, 5, 5),
        ("type", None, "log", 3, 2, 7, 11),
        ("type", None, "jpg", 1, 1, 6, 18),
        ("total", None, None, 4, 3, 13, 29),
    ],
    "surplus_copy_savings": [(1, 1, 2, 2, 6)],
    "disk_loss_exposure": [(1, 1, 6, 1, 2), (2, 1, 3, 1, 3), (3, 0, 0, 0, None)],
    "company_loss_exposure": [
        ("A", 1, 1, 2, 1, 6, 1),
        ("B", 2, 1, 2, 1, 3, 0),
        ("C", 0, 1, 0, 0, 0, 0),
    ],
    "idle_assets": [
        ("file", 4, "unplaced", 9),
        ("disk", 3, "empty", 0),
        ("ram", 2, "only_empty_disks", 8),
        ("ram", 3, "unattached", 1),
    ],
    "upsert_disks": [
        (1, "A", 5, 2, 3, "unchanged", None),
        (2, "B", 5, 15, 1, "unchanged", None),
        (3, "B", 2, 0, 2, "updated", 7),
        (4, "C", 1, 5, 1, "inserted", 5),
    ],
    # Cumulative space requested over three days is 0, 0, 2 for disk 1 and 0, 6, 6 for disk 2.
    "disk_fill_forecast": [(1, 1.0, 2.0), (2, 3.0, 5.0), (3, 0.0, None)],
    "file_type_affinity": [
        ("jpg", None, "log", 1, 1.0, 1.0),
        ("log", None, "jpg", 1, 0.5, 1.0),
    ],
    "check_duplicate_keys": [
        ("placements", 2, 2, None, False, 2, 1),
        ("placements", 1, 1, None, True, 1, 3),
        ("disks", None, 4, None, False, 2, 5),
        ("disks", None, 3, None, True, 1, 7),
    ],
    "check_link_references": [
        (4, "attach_ram", "rams", 7, None),
        (4, "attach_ram", "disks", 4, 5),
    ],
    "check_restored_integrity": [
        ("data_files", 5, 2, 0, 1, 0),
        ("disks", 3, 0, 0, 0, 0),
        ("rams", 4, 0, 1, 1, 0),
        ("placements", 5, 0, 0, 0, 1),
        ("attachments", 0, 0, 0, 0, 0),
    ],
    "reconcile_restored_inventory": [
        ("data_files", 1, None, None, "repeated", 2, []),
        ("data_files", 2, None, None, "changed", 1, ["file_size", "file_type"]),
        ("data_files", 4, None, None, "missing", 0, []),
        ("data_files", None, None, None, "extra", 1, []),
        ("rams", None, None, 3, "changed", 2, ["ram_size"]),
        ("placements", 3, 9, None, "extra", 1, []),
        ("attachments", None, 2, 1, "missing", 0, []),
        ("attachments", None, 3, 2, "missing", 0, []),
    ],
    "disk_pair_loss_exposure": [(1, 2, 1, 2, 3, 11)],
    # The last request arrives exactly one day late.
    "watermark_losses": [
        *(
            ("change_requests", 8, seconds, 1, 0.125)
            for seconds in (0, 60, 600, 3600, 21_600)
        ),
        *(("change_requests", 8, days * 86_400, 0, 0.0) for days in (1, 3, 7)),
    ],
    # The last request is timestamped on the first day, but takes effect on the second.
    "daily_storage_bill": [
        (date(2025, 1, 1), "log", 2, 0, 3, 7, 11),
        (date(2025, 1, 2), "log", 2, 1, 1, 3, 3),
        *((date(2025, 1, day), "jpg", 1, 0, 2, 12, 24) for day in (1, 2)),
        *((date(2025, 1, day), "iso", 1, 1, 0, 0, 0) for day in (1, 2)),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(spark, tmp_path, job):
    result = discover_jobs()[job](
        spark, write_data_folder(tmp_path, **INPUT_TABLES).folder
    )
    assert_same_rows(rows_of(result), EXPECTED[job])
