"""Streaming jobs produce the same tables regardless of input order, batching and restarts."""

import shutil

import pytest

from stowline.cli import discover_jobs
from stowline.session import SHUFFLE_PARTITIONS_KEY, get_streaming_session
from tests.support.data import make_edge_case_tables, write_data_folder
from tests.support.expectations import verify_job_result

STREAM_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
LOG_TABLES = ("change_requests", "read_requests")


def split_into_micro_batches(tables):
    """Split the logs into three mostly ordered micro-batches, with some rows one batch late."""
    batches = [{log: [] for log in LOG_TABLES} for _ in range(3)]
    for log in LOG_TABLES:
        rows = sorted(tables[log], key=lambda row: row["seq"])
        for index, row in enumerate(rows):
            is_late = index % 10 == 0 and index > len(rows) / 6
            batches[min(3 * index // len(rows) + is_late, 2)][log].append(row)
    return [{**tables, **batches[0]}, *batches[1:]]


def remove_last_checkpoint_commit(out_dir):
    """Simulate a crash after the tables were written, but before Spark committed the batch."""
    for commits_dir in (out_dir / "progress").rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_late_rows_duplicates_and_restarts_do_not_change_result(
    slicing_spark, tmp_path, job
):
    slicing_spark.conf.set(SHUFFLE_PARTITIONS_KEY, 6)
    for batch_index, batch in enumerate(
        split_into_micro_batches(make_edge_case_tables(seed=3, calls=900))
    ):
        data = write_data_folder(tmp_path / "data", part=str(batch_index), **batch)
        result = STREAM_JOBS[job](slicing_spark, data.folder, str(tmp_path / "out"))
        if batch_index == 1:
            remove_last_checkpoint_commit(tmp_path / "out")
    verify_job_result(job, data, result.toArrow())


def test_streaming_session_is_isolated_and_uses_fewer_shuffle_partitions(spark):
    parent_session = spark.newSession()
    settings = {SHUFFLE_PARTITIONS_KEY: "5000", "spark.sql.session.timeZone": "+01:00"}
    for name, value in settings.items():
        parent_session.conf.set(name, value)
    streaming_session = get_streaming_session(parent_session)
    assert [parent_session.conf.get(name) for name in settings] == ["5000", "+01:00"]
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    assert [streaming_session.conf.get(name) for name in settings] == [
        default_parallelism,
        "+01:00",
    ]
