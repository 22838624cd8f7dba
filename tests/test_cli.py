import pytest

from stowline.cli import discover_jobs, main
from tests.support.data import rows_of, write_data_folder


@pytest.fixture
def data(spark, tmp_path):
    disks = [(1, "A", 1, 5, 2), (2, "it's", 1, 5, 2)]
    return write_data_folder(
        tmp_path / "data", disks=disks, rams=[(1, "A", 8)], attachments=[(1, 2)]
    )


def test_jobs_command_prints_one_line_per_job(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())


def test_run_saves_job_result_as_parquet(spark, data, tmp_path):
    main(
        [
            "run",
            "disk_total_ram",
            "--data",
            data.folder,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert dict(rows_of(spark.read.parquet(str(tmp_path / "result")))) == {1: -1, 2: 8}


def test_sql_queries_store_with_bound_parameters(data, tmp_path, capsys):
    store = str(tmp_path / "store")
    main(["create", store, "--data", data.folder])
    statement = "SELECT total_ram FROM disks JOIN ram_per_disk USING (disk_id) WHERE company = :c"
    main(["sql", statement, "--store", store, "--values", '{"c": "it\'s"}'])
    assert "8|" in capsys.readouterr().out


def test_run_rejects_output_folder_for_read_only_job(data):
    with pytest.raises(SystemExit):
        main(["run", "get_files", "--data", data.folder, "--out", "unused"])


def test_missing_store_exits_with_clear_error(data, tmp_path):
    with pytest.raises(SystemExit, match="no inventory store"):
        main(
            [
                "apply",
                str(tmp_path / "absent"),
                f"{data.folder}/change_requests.parquet",
            ]
        )


def test_store_queries_reflect_changes_from_successive_jobs(spark, data, tmp_path):
    def run_and_collect(name, *args):
        main([*args, "--save", str(tmp_path / name)])
        return rows_of(spark.read.parquet(str(tmp_path / name)))

    change_log = [
        {"seq": 1, "kind": "place_file", "file_id": 7, "disk_id": 2},
        {
            "seq": 2,
            "kind": "add_file",
            "file_id": 7,
            "file_type": "log",
            "file_size": 3,
        },
    ]
    store = str(tmp_path / "store")
    requests = write_data_folder(tmp_path / "new", change_requests=change_log)
    main(["create", store, "--data", data.folder])
    for job in ("add_files", "place_files"):
        main(["run", job, "--data", requests.folder, "--store", store])
    assert run_and_collect("bill", "run", "cost_by_type", "--store", store) == [
        ("log", 6)
    ]
    avg_sizes = run_and_collect("means", "ask", store, "avg_file_size", "2", "1", "two")
    assert [row.avg_size for row in sorted(avg_sizes)] == [3, 0, -1]
