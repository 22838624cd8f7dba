"""Exact deduplication by a tree merge of sorted digests. Finding duplicates shuffles no text.

Each partition sorts its digests into a *run* with one entry per distinct text. Each round then
merges ``fan_in`` adjacent runs into one and range-partitions it by digest into ``fan_in`` times as
many *lanes*. As a result, every lane has its own merge tree, each merge handles about as many
entries as one input partition, and a text contributes at most ``fan_in`` entries to any merge, no
matter how many duplicates it has.

Runs are sorted by a 64-bit digest. At every level, entries with equal digests are compared by
SHA-256 to rule out collisions before they are combined into one with the smallest identifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.arrays import run_offsets, to_numpy
from stowline.llm.documents import doc_id, filter_by_ids, text_or_empty
from stowline.llm.words import utf8_bytes
from stowline.operators.frames import lookup_join
from stowline.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

ENTRY_DTYPE = np.dtype(
    [("digest", "<u8"), ("proof", "S32"), ("identifier", "<i8"), ("rows", "<i8")]
)
RUN_COLUMNS = "run int, lane int, entries binary"
RUN_SCHEMA = pa.schema({"run": pa.int32(), "lane": pa.int32(), "entries": pa.binary()})
# Placeholder for null ids that sorts after all other ids.
NULL_ID_SENTINEL = 2**63 - 1


def lower_ascii(column: Column) -> Column:
    """Lowercase A-Z in ``column``, leaving all other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.octet_length(column) == F.length(column)
    translated = F.translate(column, letters.upper(), letters)
    return F.when(is_ascii, F.lower(column)).otherwise(translated)


def find_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    keep: KeepStrategy = "smallest",
    fan_in: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, group ``keep_id``, ``group_size``, ``kept`` and ``sha256``.

    Rows are duplicates if their ``content`` (the text by default) is equal; null counts as empty.
    The row with the smallest or largest id is kept, according to ``keep``. Rows with the same id
    and content each count towards ``group_size`` and get the same ``kept`` flag. A row with a null
    id is kept only if all of its duplicates also have null ids.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    # Bitwise NOT reverses the sort order of ids, and applying it again restores them.
    flip_if_largest = F.bitwise_not if keep == "largest" else lambda column: column
    content_df = docs.select(
        doc_id().alias("doc_id"), _content_or_default(content).alias("content")
    )
    digests_df = materialize(
        content_df.select(
            "doc_id",
            F.xxhash64("content").alias("digest"),
            _sha256_bytes("content").alias("sha256"),
        )
    )
    sort_key = F.coalesce(flip_if_largest(F.col("doc_id")), F.lit(NULL_ID_SENTINEL))
    groups_df = merge_digests(
        digests_df.select("digest", "sha256", sort_key.alias("id")), fan_in
    )
    group_keep_id = flip_if_largest(F.nullif("identifier", F.lit(NULL_ID_SENTINEL)))
    keep_id = F.coalesce(group_keep_id, "doc_id")
    return lookup_join(digests_df, groups_df, "sha256").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("rows", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "sha256",
    )


def drop_duplicates(
    docs: DataFrame, content: Column | None = None, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return exactly one row of ``docs`` per distinct content, even if ids repeat or are null."""
    flagged_df = materialize(find_duplicates(docs, content, keep))
    ids_df = flagged_df.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("kept").alias("kept")
    )
    is_ambiguous = F.expr("rows > 1 OR doc_id IS NULL")
    excluded_df = materialize(
        ids_df.filter(is_ambiguous | ~F.col("kept")).select("doc_id", "rows")
    )
    num_excluded, num_ambiguous = excluded_df.agg(
        F.count("*"), F.count_if(is_ambiguous)
    ).first()
    deduped_df = filter_by_ids(
        docs.filter("doc_id IS NOT NULL"), excluded_df, num_excluded, "left_anti"
    )
    if not num_ambiguous:
        return deduped_df

    # Repeated or null ids do not identify a single row, so add the content hash to the join key.
    ambiguous_df = filter_by_ids(
        docs, excluded_df.filter(is_ambiguous), num_ambiguous, "left_semi"
    )
    keyed_df = ambiguous_df.union(docs.filter("doc_id IS NULL")).select(
        doc_id().alias("doc_id"),
        _sha256_bytes(_content_or_default(content)).alias("sha256"),
        F.struct("*").alias("row"),
    )
    candidates_df = lookup_join(
        keyed_df, flagged_df.filter("kept"), ["doc_id", "sha256"], "left_semi"
    )
    row_num = F.row_number().over(
        Window.partitionBy("sha256").orderBy(F.to_json("row"))
    )
    return deduped_df.union(
        candidates_df.withColumn("place", row_num).filter("place = 1").select("row.*")
    )


def merge_digests(entries_df: DataFrame, fan_in: int) -> DataFrame:
    """Return each duplicated ``sha256`` with its smallest ``identifier`` and its count, ``rows``.

    ``entries_df`` must hold a 64-bit digest, a 32-byte SHA-256 and an identifier, all non-null.
    """
    num_partitions = entries_df.rdd.getNumPartitions()
    leaves_df = entries_df.withColumn("partition", F.spark_partition_id())
    lanes = fan_in
    runs_df = leaves_df.mapInArrow(
        partial(_build_initial_runs, fan_in=fan_in), RUN_COLUMNS
    )
    while lanes < num_partitions:
        lanes *= fan_in
        runs_df = runs_df.groupBy("run", "lane").applyInArrow(
            _make_merge_round(fan_in, lanes), RUN_COLUMNS
        )
    schema_ddl = "sha256 binary, identifier long, rows long"
    return runs_df.groupBy("lane").applyInArrow(_find_duplicate_entries, schema_ddl)


def _content_or_default(content: Column | None) -> Column:
    return text_or_empty() if content is None else F.coalesce(content, F.lit(""))


def _sha256_bytes(content: Column | str) -> Column:
    return F.unhex(F.sha2(content, 256))


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], fan_in: int
) -> Iterator[pa.RecordBatch]:
    runs, partition_id = [], 0
    for batch in batches:
        digests, sha256_hashes, identifiers, partition_ids = batch.columns
        entries = np.empty(len(batch), ENTRY_DTYPE)
        entries["digest"] = to_numpy(digests).view(np.uint64)
        entries["proof"] = utf8_bytes(sha256_hashes)[0].view("S32")
        entries["identifier"], entries["rows"] = to_numpy(identifiers), 1
        runs.append(_merge_runs([entries]))
        partition_id = partition_ids[0].as_py()
    if runs:
        yield from _partition_run(
            _merge_runs(runs), partition_id // fan_in, lanes=fan_in
        ).to_batches()


def _make_merge_round(fan_in: int, lanes: int):
    def merge_and_partition(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(_decode_runs(received)),
            received["run"][0].as_py() // fan_in,
            lanes,
        )

    return merge_and_partition


def _find_duplicate_entries(received: pa.Table) -> pa.Table:
    entries = _merge_runs(_decode_runs(received))
    entries = entries[entries["rows"] > 1]
    buffer = pa.py_buffer(entries["proof"].tobytes())
    hashes = pa.Array.from_buffers(pa.binary(32), len(entries), [None, buffer]).cast(
        pa.binary()
    )
    return pa.table(
        {"sha256": hashes} | {name: entries[name] for name in ("identifier", "rows")}
    )


def _decode_runs(received: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in received["entries"]]


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted, deduplicated run. The stable sort exploits presorted input."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    starts = run_offsets(entries["digest"], entries["proof"])[:-1]
    if len(starts) > len(run_offsets(entries["digest"])) - 1:
        # Hash collision: different texts share a digest, so their entries may be interleaved.
        entries = np.sort(entries, order=["digest", "proof"])
        starts = run_offsets(entries["digest"], entries["proof"])[:-1]
    merged = entries[starts]
    merged["identifier"] = np.minimum.reduceat(entries["identifier"], starts)
    merged["rows"] = np.add.reduceat(entries["rows"], starts)
    return merged


def _partition_run(entries: np.ndarray, run_id: int, lanes: int) -> pa.Table:
    """Partition a run into ``lanes`` equal digest ranges, keyed for the next merge round."""
    lane_ids = (entries["digest"] >> np.uint64(32)) * np.uint64(lanes) >> np.uint64(32)
    rows = [
        {
            "run": run_id,
            "lane": int(lane_ids[start]),
            "entries": entries[start:end].tobytes(),
        }
        for start, end in pairwise(run_offsets(lane_ids))
    ]
    return pa.Table.from_pylist(rows, RUN_SCHEMA)
