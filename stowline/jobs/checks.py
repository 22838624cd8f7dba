"""Read-only data quality checks for tables, dumps and change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowline.changes import checks
from stowline.jobs.common import load_change_log, load_inventory
from stowline.sources.dump import find_unparseable_fields
from stowline.sources.parquet import read_restored_inventory, read_table


def check_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the text dump that cannot be parsed as its column's type."""
    return find_unparseable_fields(read_table(spark, data_dir, "import_lines"))


def check_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing or out-of-range value in the insert requests."""
    return checks.find_value_violations(load_change_log(spark, data_dir))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys that are duplicated across insert requests or already exist in the inventory."""
    return checks.find_duplicate_keys(
        load_inventory(spark, data_dir), load_change_log(spark, data_dir)
    )


def check_link_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List link requests that reference a file, RAM module or disk missing from the inventory."""
    return checks.find_missing_parents(
        load_inventory(spark, data_dir), load_change_log(spark, data_dir)
    )


def preview_cascade_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the placements and attachments that the requested deletes would cascade to."""
    return checks.preview_cascades(
        load_inventory(spark, data_dir), load_change_log(spark, data_dir)
    )


def check_inventory_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate not-null, range, unique key or foreign key constraints."""
    return checks.build_integrity_report(load_inventory(spark, data_dir))


def check_restored_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in a restored backup to validate it before loading."""
    return checks.build_integrity_report(read_restored_inventory(spark, data_dir))


def reconcile_restored_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key that is missing, extra, changed or duplicated in a restored backup."""
    return checks.reconcile(
        load_inventory(spark, data_dir), read_restored_inventory(spark, data_dir)
    )
