"""Expose the inventory's tables and derived views to Spark SQL."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stowline.analytics import closeness
from stowline.analytics.disks import ram_per_disk
from stowline.analytics.fitting import fitting_pairs
from stowline.model import INVENTORY_TABLES, Inventory

DERIVED_VIEWS: dict[str, Callable[[Inventory], DataFrame]] = {
    "ram_per_disk": ram_per_disk,
    "fitting_pairs": fitting_pairs,
    "colocated_files": closeness.colocated_files,
    "shared_disk_counts": closeness.shared_disk_counts,
    "shared_vs_total_disks": closeness.shared_vs_total_disks,
    "file_closeness": closeness.file_closeness,
}
_TABLES = {spec.name: spec for spec in INVENTORY_TABLES}
RELATION_NAMES = (*_TABLES, *DERIVED_VIEWS)


def get_relation(inventory: Inventory, name: str) -> DataFrame:
    """Return a table or view by name. Views are lazy: nothing is computed until they are queried."""
    return (
        inventory.table(_TABLES[name])
        if name in _TABLES
        else DERIVED_VIEWS[name](inventory)
    )


def register(inventory: Inventory) -> None:
    """Register all tables and derived views as temp views, replacing any existing ones."""
    for name in RELATION_NAMES:
        get_relation(inventory, name).createOrReplaceTempView(name)


def drop_temp_views(spark: SparkSession) -> None:
    for name in RELATION_NAMES:
        spark.catalog.dropTempView(name)


def run_sql(
    spark: SparkSession,
    inventory: Inventory,
    statement: str,
    params: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``statement`` on the inventory, binding ``params`` to its ``:name`` markers as literals."""
    register(inventory)
    return spark.sql(statement, args=dict(params or {}))
