"""Read a data directory containing one Parquet file or directory ``<table>.parquet`` per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline import model
from stowline.model import Inventory
from stowline.session import get_shuffle_partitions, get_streaming_session

BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024
RESTORED_PREFIX = "restored_"

SCHEMAS = {
    **{spec.name: spec.schema for spec in (*model.INVENTORY_TABLES, model.USERS)},
    "change_requests": model.CHANGE_REQUESTS,
    "read_requests": model.READ_REQUESTS,
    "user_requests": model.USER_REQUESTS,
    "import_lines": model.DUMP_LINES,
    **{f"{RESTORED_PREFIX}{spec.name}": spec.schema for spec in model.INVENTORY_TABLES},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    return Inventory(partial(read_table, spark, data_dir))


def read_restored_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    """Read the inventory restored from a backup, which may violate any constraint."""
    return Inventory(lambda name: read_table(spark, data_dir, RESTORED_PREFIX + name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream that picks up every file added to it.

    A backlog is split into separately committed micro-batches, sized according to the session's
    shuffle partition count.
    """
    spark = get_streaming_session(spark)
    batch_bytes = BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
