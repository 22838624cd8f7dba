"""Point-in-time queries for fitting and close files, evaluated as of each query's log position.

No historical snapshots are rebuilt. Files and copies are indexed by the periods that their validity
intervals cover, each period is evaluated as a small independent inventory, and each query merges
the results of the periods that contain it.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.analytics.questions import LIST_KINDS, format_list_answers
from stowline.analytics.time_travel import (
    compute_metric_deltas,
    join_running_totals,
    with_disk,
)
from stowline.changes.calls import select_requests
from stowline.changes.replay import History
from stowline.functions.rules import is_kind
from stowline.operators.frames import (
    lookup_join,
    literal_frame,
    union_all,
    top_n_per_group,
)
from stowline.operators.pairs import tiled_join
from stowline.operators.periods import EXISTS_AT_SEQ, PERIOD_KEY, PeriodIndex
from stowline.operators.search import OverlapSearch
from stowline.operators.sets import with_frequency_rank
from stowline.operators.thresholds import bottom_k_up_to_limits
from stowline.scratch import materialize, materialize_all
from stowline.session import run_concurrently

HIGHEST_FIRST = "files_fitting_disk"
WITHIN_RAM = "files_fitting_disk_and_ram"
# Join key used to find close-file candidates for a query.
LOCATION_KEY = ["disk_id", "pool"]
IS_ALWAYS_PRESENT = "from_seq IS NULL AND to_seq IS NULL"


def answer_lists_as_of(
    history: History, reads: DataFrame, fitting_count: int = 5, close_count: int = 10
) -> DataFrame:
    """Return each query's ``file_ids`` as of its ``seq``, empty if its key did not exist then."""
    queries = materialize(
        select_requests(reads, LIST_KINDS, "kind", "disk_id", "file_id")
    )
    periods = PeriodIndex.spanning(queries)
    disk_queries = queries.filter(~is_kind("close_files")).drop("file_id").dropna()
    file_queries = queries.filter(is_kind("close_files")).drop("disk_id").dropna()
    results = run_concurrently(
        reads.sparkSession,
        [
            lambda: _find_fitting_files_as_of(
                history, disk_queries, periods, fitting_count
            ),
            lambda: _find_close_files_as_of(
                history, file_queries, periods, close_count
            ),
        ],
    )
    return format_list_answers(queries.join(union_all(results), "seq", "left"))


def _find_fitting_files_as_of(
    history: History, queries: DataFrame, periods: PeriodIndex, count: int
) -> DataFrame:
    ram_deltas = compute_metric_deltas(
        history.attachments, "disk_id", ram=F.col("ram_size")
    )
    queries = with_disk(
        materialize(join_running_totals(queries, ram_deltas, "disk_id")), history
    )
    queries = queries.filter("record IS NOT NULL").filter(
        is_kind(HIGHEST_FIRST) | (F.col("ram") > 0)
    )
    limit = F.least("record.free_space", F.when(is_kind(WITHIN_RAM), F.col("ram")))
    queries = materialize(queries.select("seq", "kind", limit.alias("limit")))

    group_keys = [*PERIOD_KEY, "kind"]
    sign = F.when(is_kind(HIGHEST_FIRST), -1).otherwise(1)
    files = history.files.withColumn(
        "kind", F.explode(F.lit([HIGHEST_FIRST, WITHIN_RAM]))
    )
    files = _prune_fitting_candidates(
        files.withColumn("score", sign * F.col("file_id")), count
    )
    files = files.select("kind", "file_size", "score", "from_seq", "to_seq")
    queries, files = periods.meeting(queries, files, ["kind"])
    limits = queries.select(*group_keys, "limit")
    top_files = bottom_k_up_to_limits(
        files, "file_size", F.col("score"), limits, count
    ).hint("merge")
    merged_scores = F.slice(F.sort_array(F.flatten(F.collect_list("scores"))), 1, count)
    results = (
        lookup_join(queries, top_files, limits.columns)
        .groupBy("seq", "kind")
        .agg(merged_scores.alias("scores"))
    )
    file_ids = F.transform("scores", lambda score: sign * score)
    return materialize(results.select("seq", file_ids.alias("file_ids")))


def _prune_fitting_candidates(files: DataFrame, count: int) -> DataFrame:
    """Prune files that are outranked by ``count`` always-present files of equal or smaller size.

    Sizes are bucketed by bit length, so at most ``64 * count`` scores per kind are collected to
    the driver.
    """
    size = F.col("file_size")
    files = files.withColumn(
        "bits", F.when(size > 0, F.length(F.bin(size))).when(size == 0, 0)
    )
    always_present = (
        files.filter(IS_ALWAYS_PRESENT).select("kind", "bits", "score").dropna()
    )
    top_rows = top_n_per_group(
        always_present, ["kind", "bits"], ["score"], count
    ).collect()

    def get_score_cutoff(kind: str, bits: int) -> int | None:
        scores = sorted(
            row.score
            for row in top_rows
            if row.kind == kind and row.bits < max(bits, 1)
        )
        return scores[count - 1] if 0 < count <= len(scores) else None

    buckets = product((HIGHEST_FIRST, WITHIN_RAM), range(64))
    cutoffs = [
        {"kind": kind, "bits": bits, "bar": get_score_cutoff(kind, bits)}
        for kind, bits in buckets
    ]
    cutoffs = literal_frame(
        files.sparkSession, cutoffs, "kind string, bits int, bar long"
    )
    return lookup_join(files, F.broadcast(cutoffs), ["kind", "bits"]).filter(
        "(score > bar) IS NOT TRUE"
    )


def _find_close_files_as_of(
    history: History, queries: DataFrame, periods: PeriodIndex, count: int
) -> DataFrame:
    copies = history.copies.select("file_id", "disk_id", "from_seq", "to_seq")
    deltas = [
        compute_metric_deltas(history.files, "file_id", stored=F.lit(1)),
        compute_metric_deltas(copies, "file_id", copies=F.lit(1)),
    ]
    queries = join_running_totals(queries, union_all(deltas), "file_id").filter(
        "stored > 0"
    )
    disk_counts = copies.groupBy("file_id").agg(
        F.count_distinct("disk_id").alias("reach")
    )
    queries, copies = materialize_all(
        queries.selectExpr("seq", "file_id", "(copies + 1) DIV 2 AS needed"),
        lookup_join(copies, disk_counts, "file_id"),
    )
    # A query cannot match if its required overlap exceeds the second-highest all-time disk count.
    max_overlap = (
        disk_counts.orderBy(F.desc("reach")).limit(2).agg(F.min("reach")).first()[0]
        or 0
    )
    placed_queries = queries.filter(F.col("needed").between(1, max_overlap))
    query_copies = tiled_join(placed_queries, copies, ["file_id"]).filter(EXISTS_AT_SEQ)
    query_copies = materialize(
        query_copies.select("seq", "file_id", "needed", "disk_id")
    )

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        query_disks = query_copies.selectExpr("seq", "seq AS set_id", "disk_id")
        other_copies = copies.withColumnRenamed("file_id", "other_id")
        pair_disks = lookup_join(query_disks, pairs.hint("merge"), "set_id", "inner")
        shared_disks = lookup_join(
            pair_disks,
            other_copies,
            ["other_id", "disk_id"],
            "left_semi",
            EXISTS_AT_SEQ,
        )
        return (
            shared_disks.groupBy(*pairs.columns)
            .count()
            .filter("count >= needed")
            .drop("count")
        )

    lowest_id_files = _prune_to_lowest_ids(history.files, count + 1)
    probe_side, index_side = _build_close_file_join_sides(
        query_copies, queries.filter("needed = 0"), copies, lowest_id_files, periods
    )
    search = OverlapSearch(
        probe_side,
        index_side,
        [*LOCATION_KEY, *PERIOD_KEY],
        verify_candidates,
        count + 1,
    )
    matches = search.lowest_matches().withColumnRenamed("set_id", "seq")
    other_ids = F.slice(F.array_remove("others", F.col("file_id")), 1, count)
    return queries.join(matches, "seq").select("seq", other_ids.alias("file_ids"))


def _prune_to_lowest_ids(files: DataFrame, count: int) -> DataFrame:
    """Prune files that are outranked by ``count`` always-present files with lower ids."""
    always_present = files.filter(IS_ALWAYS_PRESENT).select("file_id").dropna()
    lowest_rows = always_present.orderBy("file_id").limit(count).collect()
    return (
        files.filter(F.col("file_id") <= lowest_rows[-1][0])
        if len(set(lowest_rows)) == count
        else files
    )


def _build_close_file_join_sides(
    query_copies: DataFrame,
    unplaced_queries: DataFrame,
    copies: DataFrame,
    files: DataFrame,
    periods: PeriodIndex,
) -> list[DataFrame]:
    """Build the probe and index sides of the close-file similarity join.

    With prefix filtering, each query probes only the less frequent half of its file's disks. It
    searches the ``pool`` of files that have been on enough disks, bucketed by powers of two. Every
    candidate in pool 1 is a guaranteed match. Queries for unplaced files probe pool 0, which puts
    all files on a single dummy disk.
    """
    query_copies = query_copies.withColumn("pool", F.length(F.bin("needed")))
    copies = copies.withColumn(
        "pool", F.explode(F.sequence(F.lit(1), F.length(F.bin("reach"))))
    )
    frequencies = copies.groupBy(*LOCATION_KEY).agg(F.count("*").alias("frequency"))
    query_copies = lookup_join(query_copies, frequencies, LOCATION_KEY).selectExpr(
        "*", "seq AS set_id", "disk_id AS element"
    )
    prefixes = with_frequency_rank(query_copies).filter("commoner + 1 >= needed")
    probe_side = materialize(
        union_all([prefixes, unplaced_queries])
        .select("seq", "needed", *LOCATION_KEY)
        .fillna(0)
    )
    index_side = union_all([copies, files.select("file_id", "from_seq", "to_seq")])
    index_side = index_side.fillna(0, [*LOCATION_KEY, "reach"]).withColumnRenamed(
        "file_id", "other_id"
    )

    probe_side, index_side = periods.meeting(probe_side, index_side, LOCATION_KEY)
    probe_side = probe_side.withColumnRenamed("seq", "set_id").hint("merge")
    index_side = index_side.withColumn("holds_seekers", F.lit(False))
    return [
        df.withColumn("is_certain", F.col("pool") <= 1)
        for df in (probe_side, index_side)
    ]
