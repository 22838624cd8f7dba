"""Tests that shared-disk counting scales by adding tasks rather than increasing task size."""

import re

from stowline.analytics import closeness
from stowline.jobs import reports
from tests.support.data import write_data_folder
from tests.support.expectations import verify_job_result


def test_partition_count_scales_with_number_of_file_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(closeness, "PAIRS_PER_TASK", 10)
    file_ids = range(1, 21)
    data = write_data_folder(
        tmp_path,
        data_files=[(file_id, "log", 1) for file_id in file_ids],
        placements=[(file_id, 1) for file_id in file_ids],
    )
    pairs = reports.file_closeness(spark, data.folder)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(disk_id\S+, _left\S+, _right\S+, 19\)", plan)
    assert re.search(r"hashpartitioning\(file_id\S+, other_file_id\S+, 19\)", plan)
    verify_job_result("file_closeness", data, pairs.toArrow())
