"""Materialize intermediate results as Parquet in the shared ``spark.checkpoint.dir`` directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimizer accurate size statistics and column pruning for downstream reads.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.session import run_concurrently
from stowline.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Most columns are ids and sequence numbers, which rarely repeat but leave many of their 64 bits
# unused, so they benefit from compression but not from dictionary encoding.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

_current_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="stowline-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/stowline/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back in ``spark``, by default their own session.

    The files are kept until the enclosing ``scratch_scope`` or the application ends.
    """
    spark = spark or rows.sparkSession
    return spark.read.schema(rows.schema).parquet(_write(rows, spark))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


class AppendableScratchTable:
    """An append-only intermediate result that is read in a single scan."""

    def __init__(self):
        self._paths: list[str] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return the materialized part. All parts must have the same schema."""
        self._paths.append(_write(rows, rows.sparkSession))
        self._reader = rows.sparkSession.read.schema(rows.schema)
        return self._reader.parquet(self._paths[-1])

    def read(self) -> DataFrame:
        return self._reader.parquet(*self._paths)


def _write(rows: DataFrame, spark: SparkSession) -> str:
    scope = _current_scope.get()
    path = (
        scope.child(uuid.uuid4().hex).path
        if scope
        else new_scratch_path(spark, "scratch")
    )
    rows.write.options(**WRITE_OPTIONS).parquet(path)
    if scope is None:
        Folder(spark, path).remove_at_exit()
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized data on exit, so long-running jobs do not accumulate it."""
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()
