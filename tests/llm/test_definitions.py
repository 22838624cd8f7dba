"""Test the jobs that can be expressed in plain SQL against their reference queries."""

import duckdb
import pytest

from stowline.llm import jobs
from tests.support.data import assert_same_rows, rows_of


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.near_copies])
def test_job_matches_sql_definition(spark, sample_dir, job):
    with duckdb.connect() as conn:
        conn.register("documents", jobs.read(spark, sample_dir).toArrow())
        expected = conn.sql(jobs.load_sql_definition(job.__name__)).to_arrow_table()
    result = job(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(rows_of(result), rows_of(expected))
