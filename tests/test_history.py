"""Tests for point-in-time queries with sliced hot keys and for incremental change log replay."""

import pytest

from stowline.changes.replay import prune_inventory
from stowline.jobs import history
from stowline.jobs.common import all_rows
from stowline.sources.inventory_store import InventoryStore
from stowline.sources.parquet import read_inventory
from tests.support.data import make_edge_case_tables, make_df, write_data_folder
from tests.support.expectations import verify_job_result

TABLES = make_edge_case_tables(seed=4, calls=800)


def test_incremental_batches_with_late_requests_match_full_replay(spark, tmp_path):
    # Add unreferenced files so each batch is relatively small and replays only the affected rows.
    unreferenced_files = [
        (file_id, str(file_id**3), 1) for file_id in range(1000, 20_000)
    ]
    tables = TABLES | {"data_files": TABLES["data_files"] + unreferenced_files}
    data = write_data_folder(tmp_path / "data", **tables)
    store = InventoryStore(spark, tmp_path / "store")
    batches = [[] for _ in range(10)]
    store.create(read_inventory(spark, data.folder))
    requests = sorted(TABLES["change_requests"], key=lambda request: request["seq"])
    for i, request in enumerate(requests):
        on_time_batch = 10 * i // len(requests)
        batches[on_time_batch if i % 15 else min(on_time_batch // 3 * 3 + 2, 9)].append(
            request
        )
    batch_dfs = [make_df(spark, "change_requests", batch) for batch in batches]
    assert prune_inventory(store.inventory(), batch_dfs[0]).files.count() < 100
    assert all(store.apply_log(batch_df) for batch_df in batch_dfs)

    outcomes = store.read("outcomes").select(
        "seq", "kind", "status", "free_space_after"
    )
    verify_job_result("replay_change_log", data, outcomes.toArrow())
    verify_job_result(
        "resume_change_batches", data, all_rows(store.inventory()).toArrow()
    )


@pytest.mark.parametrize(
    "job",
    [
        history.point_in_time_lists,
        history.point_in_time_lookups,
        history.point_in_time_values,
        history.daily_storage_bill,
    ],
)
def test_history_jobs_match_reference_when_hot_keys_are_sliced(
    slicing_spark, tmp_path, job
):
    data = write_data_folder(tmp_path, **TABLES)
    verify_job_result(job.__name__, data, job(slicing_spark, data.folder).toArrow())
