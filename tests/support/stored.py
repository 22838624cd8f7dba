"""Expected store contents after each job that modifies the inventory."""

from stowline.model import DISKS, INVENTORY_TABLES, RECORD_COLUMNS
from tests.support.data import assert_same_rows
from tests.support.one_at_a_time import Fleet, is_valid_disk

# The kind of request that each job applies.
CHANGE_JOBS = {
    "add_files": "add_file",
    "add_disks": "add_disk",
    "add_rams": "add_ram",
    "add_disks_and_files": "add_disk_and_file",
    "delete_files": "delete_file",
    "delete_disks": "delete_disk",
    "delete_rams": "delete_ram",
    "place_files": "place_file",
    "unplace_files": "unplace_file",
    "unplace_single_copies": "unplace_file",
    "attach_rams": "attach_ram",
    "detach_rams": "detach_ram",
    "upsert_disks": "add_disk",
}


def verify_tables(job, data, tables):
    """Assert that ``tables`` (table name to stored rows) matches the expected output of ``job``."""
    reference, requests = Fleet(data), data.calls("change_requests", CHANGE_JOBS[job])
    if job == "upsert_disks":
        latest = data.disk | {
            req.disk_id: req for req in requests if is_valid_disk(req)
        }
        merged = [
            [getattr(disk, name) for name in DISKS.columns] for disk in latest.values()
        ]
        assert_same_rows(tables["disks"], merged)
        rejected_seqs = [req.seq for req in requests if not is_valid_disk(req)]
        assert sorted(row.seq for row in tables["quarantine"]) == rejected_seqs
        return
    if job == "unplace_single_copies":
        requests = [req._replace(kind="unplace_single_copy") for req in requests]
    statuses = [(req.seq, reference.apply(req)[0]) for req in requests]
    assert_same_rows(
        [(row.seq, row.status) for row in tables[f"outcomes_of_{job}"]], statuses
    )
    stored_rows = [
        (spec.name, *map(row._asdict().get, RECORD_COLUMNS))
        for spec in INVENTORY_TABLES
        for row in tables[spec.name]
    ]
    assert_same_rows(stored_rows, reference.all_rows())
