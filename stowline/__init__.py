"""Stowline: store, update and analyze an inventory of files, disks and RAM modules with Spark."""

from stowline.model import BatchResult, Change, Inventory, TableSpec
from stowline.session import build_session
from stowline.sources.inventory_store import InventoryStore
from stowline.sources.parquet import read_inventory, read_table

__all__ = [
    "BatchResult",
    "Change",
    "Inventory",
    "InventoryStore",
    "TableSpec",
    "build_session",
    "read_inventory",
    "read_table",
]
