"""Tests for read visibility and idempotent writes in stores, databases and output folders."""

import os
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from stowline.analytics.views import DERIVED_VIEWS
from stowline.changes import batches
from stowline.jobs import history
from stowline.jobs.common import all_rows
from stowline.model import DISKS, OK, USERS, Change
from stowline.sources import store as store_module
from stowline.sources.database import JDBC_CONF_PREFIX, Database, embedded_database
from stowline.sources.inventory_store import InventoryStore
from stowline.sources.keyed_table import KeyedTable
from stowline.sources.store import ConcurrentCommitError, Store
from tests.support.data import (
    DataFolder,
    assert_same_rows,
    make_df,
    make_inventory,
    make_long_df,
    rows_of,
    write_data_folder,
)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish({"counts": make_long_df(spark, "key value", [(1, 10), (None, 20)])})
    return store


@pytest.fixture
def inventory(spark):
    # Synthetic edge-case strings.
    texts = ["", "  padded ", 'it\'s "quoted", \\N\t', "é" * 40_000]
    return make_inventory(
        spark,
        data_files=[(2**62 + index, text, 2**40) for index, text in enumerate(texts)],
        disks=[(1, "A", 1, 0, 1)],
        rams=[(1, "A", 8)],
        placements=[(2**62, 1)],
        attachments=[(1, 1)],
    )


def read_counts(source):
    return dict(rows_of(source.read("counts")))


def test_failed_write_publishes_nothing_and_leaves_no_orphan_folders(spark, store):
    failing_df = spark.range(1).select(
        F.raise_error("no luck").cast("long").alias("value")
    )
    with pytest.raises(SparkRuntimeException):
        store.publish(
            {"counts": make_long_df(spark, "key value", [(5, 5)]), "other": failing_df}
        )
    assert read_counts(store) == {1: 10, None: 20}
    assert "other" not in store.snapshot() and store.unlisted_folders() == []


def test_only_first_concurrent_writer_commits(spark, store):
    first = store.transaction()
    second = Store(spark, store.root).transaction()
    first.write({"counts": Change(added=make_long_df(spark, "key value", [(2, 1)]))})
    second.write({"counts": Change(added=make_long_df(spark, "key value", [(3, 1)]))})
    first.commit()
    with pytest.raises(ConcurrentCommitError):
        second.commit()
    assert read_counts(store) == {1: 10, None: 20, 2: 1}
    assert store.unlisted_folders() == []


def test_edits_are_compacted_and_old_versions_stay_readable(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_REMOVALS", 2)
    for value in range(4):
        with store.transaction() as transaction:
            updates_df = make_long_df(
                spark, "key value", [(None, value), (value + 5, value)]
            )
            transaction.write({"counts": Change.upsert(updates_df, "key")})
    assert read_counts(store) == {1: 10, None: 3, 5: 0, 6: 1, 7: 2, 8: 3}
    assert len(store.snapshot().tables["counts"]["edits"]) == 2
    assert read_counts(store.snapshot(version=2)) == {1: 10, None: 0, 5: 0}


def test_drop_deletes_only_files_written_by_same_instance(spark, store, tmp_path):
    (tmp_path / "notes.txt").write_text("not the store's")
    reopened_store = Store(spark, store.root)
    reopened_store.publish({"extra": spark.range(1)})
    for _ in range(2):
        reopened_store.drop("counts", "extra")
    assert reopened_store.snapshot().tables == {} and (tmp_path / "notes.txt").exists()
    assert [name.split("-")[0] for name in os.listdir(tmp_path / "data")] == ["counts"]
    assert len(reopened_store.unlisted_folders()) == 1


def test_clear_keeps_views_and_drop_removes_them(spark, tmp_path, inventory):
    store = InventoryStore(spark, tmp_path)
    assert store.create(inventory) and not store.create()
    assert rows_of(InventoryStore(spark, tmp_path).view("ram_per_disk")) == [(1, 8)]
    store.clear()
    assert all(store.view(name).isEmpty() for name in DERIVED_VIEWS)
    store.drop_inventory()
    assert not store.exists() and os.listdir(tmp_path / "data") == []
    with pytest.raises(KeyError):
        store.view("ram_per_disk")


def make_delete_disk_requests(spark, *seqs):
    requests = [{"seq": seq, "kind": "delete_disk", "disk_id": 1} for seq in seqs]
    return make_df(spark, "change_requests", requests)


def get_success_by_seq(outcomes):
    return {row.seq: row.status == OK for row in rows_of(outcomes)}


def test_apply_log_is_idempotent_and_reorders_late_requests_until_sealed(
    spark, tmp_path, inventory
):
    store = InventoryStore(spark, tmp_path)
    store.create(inventory)
    assert store.apply_log(make_delete_disk_requests(spark, 3, 5))
    assert (
        store.inventory().placements.isEmpty() and store.inventory().files.count() == 4
    )
    version = store.snapshot().version
    assert not store.apply_log(make_delete_disk_requests(spark, 5, 3))
    assert store.snapshot().version == version
    assert store.apply_log(make_delete_disk_requests(spark, 2, 9))
    store.seal()
    assert store.apply_log(make_delete_disk_requests(spark, 1))
    assert get_success_by_seq(store.read("outcomes")) == {
        1: False,
        2: True,
        3: False,
        5: False,
        9: False,
    }


def test_batch_writes_only_changed_rows_and_is_idempotent(spark, tmp_path):
    disks = [(disk_id, "A", 1, 0, 1) for disk_id in range(1, 500)]
    store = InventoryStore(spark, tmp_path / "store")
    store.create_over(write_data_folder(tmp_path / "data", disks=disks).folder)
    store.apply(batches.delete_disks, make_delete_disk_requests(spark, 1))
    assert (
        sum(
            pq.read_metadata(part).num_rows for part in tmp_path.rglob("part-*.parquet")
        )
        == 4
    )
    reinsert_requests = make_df(
        spark, "change_requests", [{"seq": 2, **dict(zip(DISKS.columns, disks[0]))}]
    )
    store.apply(batches.add_disks, reinsert_requests)
    assert get_success_by_seq(
        store.apply(batches.delete_disks, make_delete_disk_requests(spark, 1))
    ) == {1: True}
    assert not store.apply_log(make_delete_disk_requests(spark, 1))
    assert_same_rows(rows_of(store.inventory().disks), disks)
    store.drop_inventory()
    assert len(DataFolder(tmp_path / "data").disks) == len(disks)


def test_keyed_table_skips_redeliveries_and_reorders_late_requests(spark, store):
    def apply_and_read(*requests):
        rows = [
            dict(zip(("seq", "kind", "user_id", "user_name"), request))
            for request in requests
        ]
        users.apply_log(make_df(spark, "user_requests", rows), "add", "remove")
        return sorted(rows_of(users.read()))

    users = KeyedTable(store, USERS)
    users.create(make_df(spark, "app_users", [(2, "old")]))
    assert apply_and_read(
        (1, "add", 1, "x"), (2, "remove", 1), (6, "add", 2, "new")
    ) == [(2, "old")]
    assert apply_and_read((1, "add", 1, "x")) == [(2, "old")]
    assert apply_and_read((4, "remove", 2), (7, "add", 3, "y")) == [
        (2, "new"),
        (3, "y"),
    ]
    assert get_success_by_seq(users.outcomes()) == dict.fromkeys([1, 2, 4, 6, 7], True)
    assert users.outcomes().count() == 5


def test_keyed_table_ignores_dry_runs_and_drop_is_idempotent(spark, store):
    requests = [
        {"seq": 1, "kind": "add", "user_id": 2, "user_name": ""},
        {"seq": 2, "kind": "remove", "user_id": 2, "dry_run": True},
        {"seq": 3, "kind": "remove", "user_id": 1},
    ]
    users = KeyedTable(store, USERS)
    users.create(make_df(spark, "app_users", [(1, "x")]))
    users.apply_log(make_df(spark, "user_requests", requests), "add", "remove")
    assert rows_of(users.read()) == [(2, "")]
    assert [row.rows_affected for row in rows_of(users.outcomes())] == [1, 1, 1]
    for _ in range(2):
        users.drop()
    assert (
        list(store.snapshot().tables) == ["counts"] and store.unlisted_folders() == []
    )


def test_repeated_export_overwrites_rows_and_round_trips_values(spark, inventory):
    with embedded_database(spark) as database:
        for _ in range(2):
            database.export_inventory(spark, inventory)
        imported = rows_of(all_rows(database.import_inventory(spark)))
    assert_same_rows(imported, rows_of(all_rows(inventory)))


def test_database_is_configured_from_session_conf(spark):
    session = spark.newSession()
    assert Database.configured(session) is None
    # Dummy connection settings for this test.
    for name, value in {
        "url": "jdbc:example:fleet",
        "connections": "3",
        "user": "nobody",
    }.items():
        session.conf.set(JDBC_CONF_PREFIX + name, value)
    assert Database.configured(session) == Database(
        "jdbc:example:fleet", {"user": "nobody"}, 3
    )


def test_daily_report_overwrites_only_days_present_in_input(spark, tmp_path):
    def run_report(name, *days):
        timestamps = [datetime(2025, 1, day, tzinfo=UTC) for day in days]
        requests = [
            {"seq": seq, "requested_at": timestamp}
            for seq, timestamp in enumerate(timestamps)
        ]
        data = write_data_folder(tmp_path / name, change_requests=requests)
        return history.daily_request_outcomes(spark, data.folder, tmp_path / "report")

    run_report("first", 1, 2)
    rows = rows_of(run_report("second", 2, 2, 3))
    assert {row.request_day.day: row.request_count for row in rows} == {
        1: 1,
        2: 2,
        3: 1,
    }
