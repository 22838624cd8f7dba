"""Shared job helpers for loading inputs, writing outputs and loading reference SQL."""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.rules import is_kind
from stowline.model import RECORD_COLUMNS, Inventory
from stowline.operators.frames import empty_frame, union_all
from stowline.scratch import new_scratch_path
from stowline.sources.inventory_store import InventoryStore
from stowline.sources.parquet import SCHEMAS, read_inventory, read_table
from stowline.sources.store import Store


@dataclass(frozen=True)
class OnStore:
    """A ``data_dir`` substitute that reads the inventory from ``store``, which change jobs modify.

    All other tables are read from ``folder``. If it is not set, the request logs are empty.
    """

    store: str
    folder: str | None = None

    def __str__(self) -> str:
        if self.folder is None:
            raise ValueError("This job needs a data folder besides the store")
        return str(self.folder)


def load_inventory(spark: SparkSession, data_dir: str | OnStore) -> Inventory:
    if isinstance(data_dir, OnStore):
        return InventoryStore(spark, data_dir.store).inventory()
    return read_inventory(spark, data_dir)


def _load_log(
    spark: SparkSession, data_dir: str | OnStore, table_name: str
) -> DataFrame:
    if isinstance(data_dir, OnStore) and data_dir.folder is None:
        return empty_frame(spark, SCHEMAS[table_name])
    return read_table(spark, data_dir, table_name)


def load_change_log(
    spark: SparkSession, data_dir: str, kind: str | None = None
) -> DataFrame:
    log = _load_log(spark, data_dir, "change_requests")
    return log.filter(is_kind(kind)) if kind else log


def load_read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_log(spark, data_dir, "read_requests")


def resolve_output_path(spark: SparkSession, out_dir: str | None) -> str:
    return str(out_dir) if out_dir else new_scratch_path(spark, "output")


def get_output_store(spark: SparkSession, out_dir: str | None) -> Store:
    return Store(spark, resolve_output_path(spark, out_dir))


def get_inventory_store(spark: SparkSession, out_dir: str | None) -> InventoryStore:
    return InventoryStore(spark, resolve_output_path(spark, out_dir))


def get_target_store(
    spark: SparkSession, data_dir: str | OnStore, out_dir: str | None
) -> InventoryStore:
    """Return a ``OnStore``'s store, or else the one at ``out_dir``, which may not exist yet."""
    return get_inventory_store(
        spark, data_dir.store if isinstance(data_dir, OnStore) else out_dir
    )


def publish_table(df: DataFrame, table_name: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` as a table, overwriting any previous run's output, and read it back."""
    return (
        get_output_store(df.sparkSession, out_dir)
        .publish({table_name: df})
        .read(table_name)
    )


def all_rows(inventory: Inventory) -> DataFrame:
    """Union all five inventory tables, tagging each row with its ``table_name``."""
    tables = inventory.tables().items()
    combined = union_all(
        table.withColumn("table_name", F.lit(name)) for name, table in tables
    )
    return combined.select("table_name", *RECORD_COLUMNS)


def load_sql_definitions() -> dict[str, str]:
    """Return the reference SQL query for each job that has one, keyed by job name."""
    scripts = (resources.files(__package__) / "sql").iterdir()
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }
