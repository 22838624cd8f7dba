"""Bulk export and import of the inventory to and from a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from stowline.model import INVENTORY_TABLES, Inventory, TableSpec
from stowline.session import run_concurrently, is_local_mode

JDBC_CONF_PREFIX = "spark.stowline.jdbc."
MAX_EXPORT_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` limits the number of concurrent tasks per table."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Build from the ``url`` and ``connections`` settings; any others become JDBC properties."""
        settings = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        if "url" not in settings:
            return None
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        return cls(url, settings, connections)

    def export_inventory(self, spark: SparkSession, inventory: Inventory) -> None:
        """Write all five inventory tables, overwriting any previous export."""
        steps = [
            partial(self._write, inventory.table(spec), spec)
            for spec in INVENTORY_TABLES
        ]
        run_concurrently(spark, steps)

    def import_inventory(self, spark: SparkSession) -> Inventory:
        steps = {
            spec.name: partial(self._read, spark, spec) for spec in INVENTORY_TABLES
        }
        return Inventory.of(
            **dict(zip(steps, run_concurrently(spark, list(steps.values()))))
        )

    def _write(self, df: DataFrame, spec: TableSpec) -> None:
        """Overwrite the table and verify its row count, retrying on a mismatch.

        A task lost just after committing is rerun and inserts its rows twice.
        """
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.properties,
        }
        expected_count = df.count()
        for _ in range(MAX_EXPORT_ATTEMPTS):
            df.to(spec.schema).write.jdbc(self.url, spec.name, "overwrite", options)
            if self._row_count(df.sparkSession, spec) == expected_count:
                self._index(df.sparkSession, spec)
                return
        raise RuntimeError(
            f"The database table {spec.name} does not hold {expected_count} rows"
        )

    def _index(self, spark: SparkSession, spec: TableSpec) -> None:
        """Index the key columns. Range reads need an index, and Spark does not create one."""
        java = spark._jvm.java
        columns = ", ".join(f'"{column}"' for column in spec.key)
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            statement = f"CREATE INDEX {spec.name}_key ON {spec.name} ({columns})"
            connection.createStatement().execute(statement)

    def _read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read the table in parallel. Ids are sparse, so partition bounds are key quantiles."""
        key = f'"{spec.key[0]}"'
        row_count = self._row_count(spark, spec)
        sorted_keys_query = (
            f"SELECT {key} FROM {spec.name} WHERE {key} IS NOT NULL ORDER BY {key}"
        )
        offsets = {
            row_count * index // self.connections
            for index in range(1, self.connections)
        }
        bound_queries = (
            f"{sorted_keys_query} OFFSET {offset} ROWS FETCH NEXT 1 ROW ONLY"
            for offset in offsets
        )
        bounds = sorted(
            {self._value(spark, query) for query in bound_queries} - {None}
        ) or [0]
        predicates = [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *(f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)),
            f"{key} >= {bounds[-1]}",
        ]
        df = spark.read.jdbc(
            self.url, spec.name, predicates=predicates, properties=self.properties
        )
        return df.select(*spec.columns).to(spec.schema)

    def _row_count(self, spark: SparkSession, spec: TableSpec) -> int:
        return self._value(spark, f"SELECT COUNT(*) AS row_count FROM {spec.name}")

    def _value(self, spark: SparkSession, query: str) -> int | None:
        row = spark.read.jdbc(
            self.url, f"({query}) answer", properties=self.properties
        ).first()
        return row[0] if row else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create a temporary in-memory Derby database that needs no server or port.

    Executors in other processes cannot access it, so it only works in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
        )
    java = spark._jvm.java
    null_log_stream = "java.io.OutputStream.nullOutputStream"
    java.lang.System.setProperty("derby.stream.error.method", null_log_stream)
    url = f"jdbc:derby:memory:inventory-{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        # Derby reports a successful drop with an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
