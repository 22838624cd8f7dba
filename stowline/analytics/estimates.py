"""Single-pass approximate aggregations using mergeable, fixed-size sketches.

Each scan task builds a sketch of its own partition. A group's sketches are then merged with a
two-level tree aggregation, so no single task receives a sketch from every other task.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stowline.functions.rules import is_kind
from stowline.functions.times import utc_day
from stowline.model import Inventory
from stowline.operators.ordered import count_at_most

# KLL sketches of this size have a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_000
# 2 ** 14 HLL registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Number of equal-frequency buckets used to summarize the file size distribution.
SIZE_QUANTILE_STEPS = 500
# Per-group fan-in of the second merge level. The first level has the same at one million tasks.
PARTIAL_SKETCH_COUNT = 1_000


def _build_partial_sketches(
    df: DataFrame, keys: list[str], sketch: Column
) -> GroupedData:
    """Build partial ``sketch`` and ``rows`` aggregates, grouped by ``keys`` for the final merge."""
    bucket = F.spark_partition_id() % PARTIAL_SKETCH_COUNT
    grouped = df.withColumn("part", bucket).groupBy(*keys, "part")
    return grouped.agg(sketch.alias("sketch"), F.count("*").alias("rows")).groupBy(
        *keys
    )


def _build_size_sketches(files: DataFrame, keys: list[str]) -> DataFrame:
    sketch_size = F.lit(QUANTILE_SKETCH_SIZE)
    return _build_partial_sketches(
        files, keys, F.kll_sketch_agg_bigint("file_size", sketch_size)
    ).agg(
        F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        F.sum("rows").alias("file_count"),
    )


def estimate_size_quantiles(
    files: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the file count and approximate size percentiles (``p50`` etc.) per file type."""
    percentile_cols = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in percentiles
    ]
    return _build_size_sketches(files, ["file_type"]).select(
        "file_type", "file_count", *percentile_cols
    )


def estimate_distinct_files_placed(log: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct files in placement requests, per day and over a rolling ``days`` window."""
    placements = log.filter(is_kind("place_file")).dropna(
        subset=["file_id", "requested_at"]
    )
    dated_placements = placements.withColumn("day", utc_day("requested_at"))
    partial_sketches = _build_partial_sketches(
        dated_placements, ["day"], F.hll_sketch_agg("file_id", DISTINCT_SKETCH_BITS)
    )
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("files"))
    return (
        partial_sketches.agg(F.hll_union_agg("sketch").alias("files"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", "age").alias("request_day"))
        .agg(
            F.max(daily_estimate).alias("files_that_day"),
            F.hll_sketch_estimate(F.hll_union_agg("files")).alias(
                f"files_last_{days}_days"
            ),
        )
        .filter("files_that_day IS NOT NULL")
    )


def find_frequent_disks(log: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the heavy-hitter disks among log rows with a non-null ``disk_id``.

    Every disk with a frequency of at least ``share`` is returned, and none below half of that.
    A frequent-items sketch that tracks ``n`` items has an error of at most ``3.5 / n`` of the rows,
    here under a quarter of ``share``. The threshold is the midpoint of the two guarantees.
    """
    max_tracked = ceil(16 / share)
    top_k = ceil(2 / share)
    sketch = F.expr(f"approx_top_k_accumulate(disk_id, {max_tracked})")
    # Group by a constant key so empty input yields no rows, as an empty sketch cannot be read.
    disk_requests = log.filter("disk_id IS NOT NULL").withColumn("all", F.lit(0))
    summary = _build_partial_sketches(disk_requests, ["all"], sketch).agg(
        F.sum("rows").alias("all_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k}) top"
        ),
    )
    disks = summary.select(
        "all_rows", F.inline("top").alias("disk_id", "estimated_rows")
    )
    return disks.filter(
        F.col("estimated_rows") >= 0.75 * share * F.col("all_rows")
    ).drop("all_rows")


def estimate_fitting_counts(inventory: Inventory) -> DataFrame:
    """Estimate how many files fit each disk from size quantiles, without shuffling the disks."""
    midpoints = F.lit((np.arange(SIZE_QUANTILE_STEPS) + 0.5) / SIZE_QUANTILE_STEPS)
    sketch = _build_size_sketches(inventory.files, []).filter("file_count > 0")
    summary = sketch.select(
        "file_count", F.kll_sketch_get_quantile_bigint("sketch", midpoints)
    )
    file_count, quantiles = summary.first() or (0, [0])
    quantiles = F.lit(np.array(quantiles, np.int64))
    disks = count_at_most(
        inventory.disks, quantiles, F.col("free_space"), SIZE_QUANTILE_STEPS, "steps"
    )
    estimate = F.rint(F.col("steps") / SIZE_QUANTILE_STEPS * file_count).cast("long")
    return disks.select("disk_id", "free_space", estimate.alias("estimated_files"))
