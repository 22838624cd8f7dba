"""Session defaults, the library's only tuning setting, and concurrent Spark job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
GROUP_ROWS_KEY = "spark.stowline.groupRows"
DEFAULT_GROUP_ROWS = 500_000

SESSION_DEFAULTS = {
    # A sum that overflows 64 bits must fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams keep every seq they have seen in state, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows down building long plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Regenerating the full plan description after every AQE update is also slow.
    "spark.sql.ui.explainMode": "simple",
    # The library adds no JARs, so per-session class loaders would only recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Every sort and hash table allocates at least one page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("stowline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a session for running a streaming query, without modifying ``spark``.

    Every micro-batch commits one state store per shuffle partition regardless of its row count, and
    the partition count is fixed when the query first starts. In local mode, more than one partition
    per core only adds overhead.
    """
    cores = spark.sparkContext.defaultParallelism
    if not is_local_mode(spark) or get_shuffle_partitions(spark) <= cores:
        return spark
    return _session_with_conf(spark, {SHUFFLE_PARTITIONS_KEY: cores})


def session_with_min_partitions(
    spark: SparkSession, min_partitions: int
) -> SparkSession:
    """Return a session with at least ``min_partitions`` shuffle partitions.

    Intended for jobs that explode their rows, whose tasks Spark would size by their small input.
    For the same reason, a new session does not combine small files into one task. ``spark`` itself
    is never modified.
    """
    if min_partitions <= get_shuffle_partitions(spark):
        return spark
    split_bytes = spark.conf.get("spark.sql.files.openCostInBytes")
    settings = {
        SHUFFLE_PARTITIONS_KEY: min_partitions,
        "spark.sql.files.maxPartitionBytes": split_bytes,
    }
    return _session_with_conf(spark, settings)


def _session_with_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.get(name, None) != value:
            session.conf.set(name, value)
    return session


def get_group_row_limit(spark: SparkSession) -> int:
    """Return the row count that one task can safely process. Smaller groups are never split."""
    return int(spark.conf.get(GROUP_ROWS_KEY, str(DEFAULT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps that submit Spark jobs concurrently, and wait for all of them."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
