"""Aggregate the items whose value is at most a given limit, for many limits at once.

A join would be a nested loop over items and limits. Instead, the distinct values and limits are
merged onto one ascending axis and scanned once, so the cost is that of a sort. Results have one row
per distinct limit and can be joined back to the caller's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all, top_n_per_group
from stowline.operators.ordered import (
    IS_SLICED_COLUMN,
    SLICE_COLUMN,
    as_single_group,
    max_before,
    min_before,
    preceding_rows_window,
    with_running_aggregates,
    sum_before,
)

# Limits are inclusive, so an item sorts before a limit of the same value.
AXIS_COLUMNS = ("_point", "_is_limit")


def _union_items_and_limits(items: DataFrame, limits: DataFrame) -> DataFrame:
    distinct_limits = limits.toDF(*limits.columns[:-1], "_point").dropna().distinct()
    return union_all(
        [
            items.withColumn("_is_limit", F.lit(False)),
            distinct_limits.withColumn("_is_limit", F.lit(True)),
        ]
    )


def aggregate_up_to_limits(
    items: DataFrame, value_col: str, id_col: str, limits: DataFrame
) -> DataFrame:
    """Return the ``item_count``, ``lowest_id`` and ``highest_id`` of the items within each limit.

    ``limits`` must have a single column.
    """
    histogram = items.groupBy(F.col(value_col).alias("_point")).agg(
        F.count("*").alias("_items"),
        F.min(id_col).alias("_low"),
        F.max(id_col).alias("_high"),
    )
    cumulative = with_running_aggregates(
        _union_items_and_limits(histogram, limits),
        AXIS_COLUMNS,
        item_count=sum_before("_items"),
        lowest_id=min_before("_low"),
        highest_id=max_before("_high"),
    )
    limit = F.col("_point").alias(limits.columns[0])
    return cumulative.filter("_is_limit").select(
        limit, "item_count", "lowest_id", "highest_id"
    )


def bottom_k_up_to_limits(
    items: DataFrame, value_col: str, score: Column, limits: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` lowest ``scores`` of the items within each limit, in ascending order.

    The last column of ``limits`` is the limit. Any preceding columns are grouping keys.
    """
    *group_cols, limit_col = limits.columns
    scored = items.select(
        *group_cols, F.col(value_col).alias("_point"), score.alias("_score")
    )
    candidates = top_n_per_group(scored, [*group_cols, "_point"], ["_score"], k).drop(
        "rank"
    )
    axis, slicing = as_single_group(
        _union_items_and_limits(candidates, limits), AXIS_COLUMNS, within=group_cols
    )
    axis = slicing.label(axis)
    partition_cols = [*slicing.keys, SLICE_COLUMN]
    result = _running_bottom_k(axis, partition_cols, AXIS_COLUMNS, k).filter(
        "_is_limit"
    )
    if slicing.cuts is not None:
        # Carry scores across slices by repeating the scan on each slice's lowest ``k`` rows.
        slice_bottom_k = top_n_per_group(
            axis.filter(IS_SLICED_COLUMN),
            partition_cols,
            [F.asc_nulls_last("_score")],
            k,
        )
        carried = _running_bottom_k(
            slice_bottom_k, slicing.keys, [SLICE_COLUMN, "rank"], k
        ).filter("rank = 1")
        carried = carried.select(*partition_cols, F.col("scores").alias("_carried"))
        all_scores = F.coalesce(F.concat("scores", "_carried"), "scores")
        merged = F.slice(F.sort_array(all_scores), 1, k)
        result = lookup_join(result, F.broadcast(carried), partition_cols).withColumn(
            "scores", merged
        )
    return result.select(*group_cols, F.col("_point").alias(limit_col), "scores")


def _running_bottom_k(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str], k: int
) -> DataFrame:
    """Compute the running ``k`` lowest scores using only running minimums, which share one sort.

    Each rank keeps the lowest score it has seen and passes the larger value of every comparison to
    the next rank, like an insertion sort unrolled over columns.
    """
    window = preceding_rows_window(partition_cols, order_cols)
    rank_cols = [f"_place_{index}" for index in range(k)]
    df = df.withColumn("_offered", F.col("_score"))
    for rank_col in rank_cols:
        df = df.withColumn(rank_col, F.min("_offered").over(window))
        both_non_null = F.col(rank_col).isNotNull() & F.col("_offered").isNotNull()
        df = df.withColumn(
            "_offered", F.when(both_non_null, F.greatest(rank_col, "_offered"))
        )
    return df.withColumn("scores", F.array_compact(F.array(*rank_cols))).drop(
        "_offered", *rank_cols
    )
