"""Helpers for reading documents in size-bounded chunks, by id, or as a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.llm.arrays import lengths_to_offsets, run_offsets, to_numpy

# Target size of the text a task processes at once. A longer document starts a new chunk, unsplit.
CHUNK_BYTES = 2 << 20
# Arrow batch size. Spark's 64 MB default is buffered in both the JVM and Python, for every core.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3_900_000
# Maximum number of ids to broadcast to the executors (about 16 MB).
MAX_BROADCAST_IDS = 1_000_000


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text() -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def set_default_batch_size(spark: SparkSession) -> None:
    """Set ``BATCH_SETTING`` unless the session already has a value. Does not affect results."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    ends = lengths_to_offsets(to_numpy(pc.binary_length(texts)))[1:]
    yield from (
        slice(*bounds) for bounds in pairwise(run_offsets(ends // chunk_bytes).tolist())
    )
    # Python workers are reused across tasks, so the pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def map_documents(
    docs: DataFrame,
    kernel: Callable[[pa.Array, pa.Array], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel(ids, texts)`` to each chunk. It must return one array per output column."""
    set_default_batch_size(docs.sparkSession)
    schema = arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for chunk in iter_chunks(texts, chunk_bytes):
                yield pa.record_batch(
                    list(kernel(ids[chunk], texts[chunk])), schema=schema
                )

    return docs.select(doc_id().alias("doc_id"), text().alias("text")).mapInArrow(
        apply, schema_ddl
    )


def map_text_column(kernel: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Return a column with one value per document, computed by ``kernel(texts)`` on each chunk."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts):
                yield kernel(texts[chunk])

    return F.arrow_udf(apply, return_type)(text())


def filter_by_ids(
    docs: DataFrame, ids_df: DataFrame, num_ids: int, how: str
) -> DataFrame:
    """Semi- or anti-join ``docs`` with ``ids_df``, which has ``num_ids`` rows.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast. Beyond that, both sides are shuffled.
    """
    ids_df = ids_df.select(F.col("doc_id").alias("listed"))
    lookup_df = F.broadcast(ids_df) if num_ids <= MAX_BROADCAST_IDS else ids_df
    return docs.join(lookup_df, docs["doc_id"] == ids_df["listed"], how)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` narrow rows for model fitting, based only on their values."""
    return df.orderBy(F.xxhash64(*df.columns), *df.columns).limit(max_rows)


def add_row_numbers(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers from 0 within each group, even for heavily skewed groups.

    Each group is split into buckets by a hash of ``order_cols``. Buckets are numbered independently
    and offset by the row count of the preceding buckets. Both the rows per bucket and the buckets
    per group stay within about the square root of the total row count. ``df`` is read three times,
    so it should be materialized.
    """
    keys = [group_col, "_stripe"]
    num_buckets = isqrt(df.count()) + 1
    bucketed_df = df.withColumn(
        "_stripe", F.pmod(F.xxhash64(*order_cols), F.lit(num_buckets))
    )
    running_total = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_stripe")
    )
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .count()
        .select(*keys, (running_total - F.col("count")).alias("_first"))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) - 1
    )
    numbered_df = bucketed_df.join(offsets_df, keys).withColumn(
        output_col, F.col("_first") + local_index
    )
    return numbered_df.drop("_stripe", "_first")
