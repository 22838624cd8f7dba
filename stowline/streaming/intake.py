"""Ingest change requests, deduplicating redeliveries and quarantining malformed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stowline.changes.checks import rejection_reason
from stowline.model import CHANGE_REQUESTS
from stowline.operators.frames import union_all
from stowline.streaming.runner import once_each, start

ACCEPTED_ROUTE = "accepted"
QUARANTINE_ROUTE = "quarantine"


def start_intake_streams(
    requests: DataFrame, root: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append each request once, to ``<root>/accepted`` (partitioned by kind) or ``<root>/quarantine``."""
    validated = requests.withColumn("reason", rejection_reason())

    def start_sink(
        route: str, condition: str, *partition_columns: str
    ) -> StreamingQuery:
        writer = once_each(validated.filter(condition)).writeStream.format("parquet")
        writer = writer.partitionBy(*partition_columns).option(
            "path", f"{root}/{route}"
        )
        return start(writer, f"{root}/progress/{route}", trigger_interval)

    return [
        start_sink(ACCEPTED_ROUTE, "reason IS NULL", "kind"),
        start_sink(QUARANTINE_ROUTE, "reason IS NOT NULL"),
    ]


def read_intake(spark: SparkSession, root: str) -> DataFrame:
    """Read all ingested requests with their ``route`` and rejection ``reason``."""
    sink_schema = StructType(list(CHANGE_REQUESTS)).add("reason", "string")
    return union_all(
        spark.read.schema(sink_schema)
        .parquet(f"{root}/{route}")
        .withColumn("route", F.lit(route))
        for route in (ACCEPTED_ROUTE, QUARANTINE_ROUTE)
    )
