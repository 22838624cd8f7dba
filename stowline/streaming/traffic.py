"""Streaming analytics over the request logs: hourly counts, bursts, and reads after deletes.

Requests are processed by event time with no watermark, so late data is never dropped.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.rules import is_kind
from stowline.functions.times import to_micros, period_number, utc_hour
from stowline.model import INSTANT, LONG, Change, schema
from stowline.operators.frames import lookup_join, union_all
from stowline.sources.store import Snapshot, Store
from stowline.streaming.runner import maintain, once_each, seed, start

HOURLY_TRAFFIC_TABLE = "hourly_traffic"
HOUR_KEY = ("hour_start", "log_name", "kind")
BURSTS_TABLE = "bursts"
BURST_SCHEMA = schema(
    disk_id=LONG,
    first_at=INSTANT,
    last_at=INSTANT,
    request_count=LONG,
    requested_size=LONG,
)
MATCH_SCHEMA = schema(read_seq=LONG, delete_seq=LONG, file_id=LONG, delay_micros=LONG)
TEN_MINUTES = timedelta(minutes=10)


def start_hourly_traffic_stream(
    store: Store,
    changes: DataFrame,
    reads: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count requests per UTC hour, log and kind, upserting past hours when late data arrives."""

    def prepare_events(log_df: DataFrame, log_name: str) -> DataFrame:
        events = log_df.dropna(subset=["requested_at"])
        events = once_each(
            events.select("seq", "kind", utc_hour("requested_at").alias("hour_start"))
        )
        return events.withColumn("log_name", F.lit(log_name))

    hourly_counts = (
        union_all([prepare_events(changes, "change"), prepare_events(reads, "read")])
        .groupBy(*HOUR_KEY)
        .agg(
            F.count("*").alias("request_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    seed(store, {HOURLY_TRAFFIC_TABLE: hourly_counts.schema})
    return maintain(
        store,
        hourly_counts,
        lambda batch_df, _: {HOURLY_TRAFFIC_TABLE: Change.upsert(batch_df, *HOUR_KEY)},
        trigger_interval,
    )


def start_bursts_stream(
    store: Store,
    files: DataFrame,
    changes: DataFrame,
    gap: timedelta = TEN_MINUTES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each disk's placement requests into bursts, split by pauses longer than ``gap``."""
    requests = _deduplicated_requests(changes, "place_file", "disk_id", "file_id")
    seed(store, {BURSTS_TABLE: BURST_SCHEMA})
    return maintain(
        store, requests, partial(_merge_bursts, files, gap), trigger_interval
    )


def _merge_bursts(
    files: DataFrame, gap: timedelta, requests: DataFrame, tables: Snapshot
) -> dict[str, Change]:
    """Sessionize new requests and merge them with the stored bursts they overlap or extend.

    Requests in the same time bucket of length ``gap`` always belong to one burst, so they are
    pre-aggregated. This limits skew: even the busiest disk has at most one row per bucket.
    """
    partial_bursts = (
        lookup_join(requests, files, "file_id")
        .groupBy("disk_id", period_number("requested_at", gap))
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
            F.count("*").alias("request_count"),
            F.zeroifnull(F.sum("file_size")).alias("requested_size"),
        )
        .select(*BURST_SCHEMA.fieldNames())
    )
    earliest_per_disk = requests.groupBy("disk_id").agg(
        F.min("requested_at").alias("earliest")
    )
    expiry_micros = F.unix_micros("last_at") + to_micros(gap)
    reopened_bursts = tables.read(BURSTS_TABLE).join(earliest_per_disk, "disk_id")
    reopened_bursts = reopened_bursts.filter(
        expiry_micros >= F.unix_micros("earliest")
    ).drop("earliest")

    disk_window = Window.partitionBy("disk_id").orderBy("first_at")
    prev_expiry = F.max(expiry_micros).over(
        disk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    burst_start = F.when(
        prev_expiry.isNull() | (prev_expiry < F.unix_micros("first_at")),
        F.col("first_at"),
    )
    bursts = (
        partial_bursts.unionByName(reopened_bursts)
        .withColumn("begins", burst_start)
        .withColumn("first_at", F.max("begins").over(disk_window))
        .groupBy("disk_id", "first_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("request_count").alias("request_count"),
            F.sum("requested_size").alias("requested_size"),
        )
    )
    return {
        BURSTS_TABLE: Change(
            removed=reopened_bursts.select("disk_id", "first_at"), added=bursts
        )
    }


def start_reads_after_delete_stream(
    changes: DataFrame,
    reads: DataFrame,
    root: str,
    max_delay: timedelta = TEN_MINUTES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each lookup of a file made at most ``max_delay`` after a request to delete it.

    The stream-stream join key is the file and the time bucket, which spreads a hot file's state
    across buckets. A matching lookup can only fall in the delete's bucket or the next one, so each
    delete is exploded into both.
    """
    period = period_number("requested_at", max_delay)
    event_micros = F.unix_micros("requested_at")
    lookups = _deduplicated_requests(reads, "get_file", "file_id").select(
        "file_id", period, "seq", event_micros
    )
    deletes = _deduplicated_requests(changes, "delete_file", "file_id").select(
        "file_id", F.explode(F.array(period, period + 1)), "seq", event_micros
    )
    matches = (
        lookups.toDF("file_id", "period", "read_seq", "read_at")
        .join(
            deletes.toDF("file_id", "period", "delete_seq", "deleted_at"),
            ["file_id", "period"],
        )
        .withColumn("delay_micros", F.col("read_at") - F.col("deleted_at"))
        .filter(F.col("delay_micros").between(0, to_micros(max_delay)))
        .select(*MATCH_SCHEMA.fieldNames())
    )
    writer = matches.writeStream.format("parquet").option("path", f"{root}/matches")
    return start(writer, f"{root}/progress", trigger_interval)


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{root}/matches")


def _deduplicated_requests(
    log_df: DataFrame, kind: str, key_col: str, *extra_cols: str
) -> DataFrame:
    requests = log_df.filter(is_kind(kind)).dropna(subset=[key_col, "requested_at"])
    return once_each(requests.select("seq", "requested_at", key_col, *extra_cols))
