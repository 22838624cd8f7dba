"""Parse and look up caller-supplied keys, whose type may differ from that of the key column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from stowline.functions.text import parse_integer
from stowline.model import LONG
from stowline.operators.frames import lookup_join


def parse_distinct_keys(
    keys: DataFrame, name: str, data_type: DataType = LONG
) -> DataFrame:
    """Return the distinct parseable values of the single-column ``keys``, aliased as ``name``."""
    return (
        _add_typed_key(keys, data_type)
        .select(F.col("_typed").alias(name))
        .dropna()
        .distinct()
    )


def lookup_with_defaults(
    keys: DataFrame, lookup_df: DataFrame, unknown: float, mistyped: float
) -> DataFrame:
    """Left join ``keys`` to ``lookup_df (key, value)``, with defaults for unknown or mistyped keys."""
    (key_field, value_field), raw_key = lookup_df.schema, F.col(keys.columns[0])
    joined = lookup_join(
        _add_typed_key(keys, key_field.dataType),
        lookup_df.toDF("_typed", value_field.name),
        "_typed",
    )
    default = F.when(
        raw_key.isNotNull() & F.col("_typed").isNull(), mistyped
    ).otherwise(unknown)
    return joined.select(
        raw_key, F.coalesce(value_field.name, default).alias(value_field.name)
    )


def _add_typed_key(keys: DataFrame, data_type: DataType) -> DataFrame:
    """Add the key as ``_typed``. Numeric strings parse as ids, but numbers are not cast to text."""
    key_col = F.col(keys.columns[0])
    if keys.schema[0].dataType != data_type:
        key_col = (
            parse_integer(key_col.cast("string")) if data_type == LONG else F.lit(None)
        )
    return keys.withColumn("_typed", key_col.cast(data_type))
