"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def literal_frame(
    spark: SparkSession, rows: Sequence[dict], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size known to the optimizer."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed partition only when both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. That rules out the usual
    "aggregate by key, then join back" pattern. The null-safe comparison partitions on its own
    derived expressions, so this join stays eligible for skew splitting anywhere in the plan.
    Null keys match each other. ``condition`` is an additional SQL join predicate.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_predicates = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    join_expr = F.expr(" AND ".join([*key_predicates, condition]))
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row has a match in ``lookup_df`` (must be unique on ``keys``)."""
    flagged_keys = lookup_df.select(*keys, F.lit(True).alias(flag_col))
    return lookup_join(rows, flagged_keys, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so large groups are not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = rows.withColumn("rank", rank).where(F.col("rank") <= limit)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def explode_with_rank(
    rows: DataFrame, keys: Sequence[str], array_col: str, output_col: str
) -> DataFrame:
    """Explode ``array_col`` into rows of ``keys``, a 1-based ``rank`` and ``output_col``."""
    exploded = rows.select(*keys, F.posexplode(array_col).alias("rank", output_col))
    return exploded.withColumn("rank", F.col("rank").cast("long") + 1)
