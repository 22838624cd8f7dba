"""Answer point-in-time queries in bulk with an equi-join instead of a range join.

The ``seq`` range is divided into *periods* (dyadic intervals) whose lengths are powers of two, on
as many levels as needed. An interval is the disjoint union of at most two periods per level, and a
query point (a *moment*) falls in one period per level. A row is therefore valid at a moment if and
only if the two share a period, in which case they share exactly one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all, top_n_per_group
from stowline.scratch import materialize, materialize_all

PERIOD_KEY = ["level", "period"]
# Up to this many moments, testing an interval directly is cheaper than exploding it into periods.
FEW_MOMENTS_THRESHOLD = 16
# Whether a row with ``from_seq`` and ``to_seq`` is visible to a query at ``seq``.
EXISTS_AT_SEQ = (
    "(from_seq IS NULL OR from_seq < seq) AND (to_seq IS NULL OR seq <= to_seq)"
)


@dataclass(frozen=True)
class PeriodIndex:
    """An index of the periods between the ``first`` and ``last`` queried ``seq``."""

    first: int
    last: int

    @classmethod
    def spanning(cls, moments: DataFrame) -> PeriodIndex:
        return cls(
            *(seq or 0 for seq in moments.agg(F.min("seq"), F.max("seq")).first())
        )

    @property
    def _top(self) -> int:
        """The lowest level at which two periods cover all moments."""
        return next(
            level
            for level in count(1)
            if self.last >> level <= (self.first >> level) + 1
        )

    def of_moments(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``PERIOD_KEY`` that contains its ``seq``."""
        return self._on_all_levels(df).withColumn(
            "period", F.expr("shiftright(seq, level)")
        )

    def of_intervals(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``PERIOD_KEY`` that makes up ``(from_seq, to_seq]``."""
        start, end = F.col("from_seq"), F.col("to_seq")
        overlapping = df.filter(start.isNull() | (start < self.last))
        overlapping = overlapping.filter(end.isNull() | (end >= self.first))
        # Treat bounds outside the queried range as unbounded, since those need no short periods.
        overlapping = overlapping.withColumns(
            {
                "from_seq": F.when(start >= self.first, start),
                "to_seq": F.when(end < self.last, end),
            }
        )
        lower = F.expr("shiftright(from_seq, level) + 1")
        upper = F.expr("shiftright(to_seq + 1, level)")
        boundary_periods = F.array(
            F.when(lower % 2 != 0, lower), F.when(upper % 2 != 0, upper - 1)
        )
        top_periods = F.lit(
            sorted({self.first >> self._top, self.last >> self._top})
        ).cast("array<long>")
        candidates = F.array_compact(
            F.when(F.col("level") < self._top, boundary_periods).otherwise(top_periods)
        )
        periods = self._on_all_levels(overlapping).withColumn(
            "period", F.explode(candidates)
        )
        period = F.col("period")
        in_range = (lower.isNull() | (period >= lower)) & (
            upper.isNull() | (period < upper)
        )
        return periods.filter(in_range).drop("from_seq", "to_seq")

    def meeting(
        self, moments: DataFrame, intervals: DataFrame, keys: Sequence[str]
    ) -> list[DataFrame]:
        """Return ``moments`` and ``intervals``, each keyed by the periods shared with the other.

        Rows match only on equal ``keys``. Keys with few moments use only level 0 periods.
        """
        first_moments = top_n_per_group(
            moments.select(*keys, "seq").distinct(),
            keys,
            ["seq"],
            FEW_MOMENTS_THRESHOLD + 1,
        )
        sparse_seqs = F.when(
            F.count("*") <= FEW_MOMENTS_THRESHOLD, F.collect_list("seq")
        )
        query_keys = materialize(
            first_moments.groupBy(*keys).agg(sparse_seqs.alias("_few"))
        )
        moments = lookup_join(moments, query_keys, keys)
        intervals = lookup_join(intervals, query_keys, keys, "inner")
        moments, intervals = materialize_all(moments, intervals)
        is_dense = F.col("_few").isNull()
        join_keys = [*keys, *PERIOD_KEY]
        leaf_period = {"level": F.lit(0), "period": F.col("seq")}

        def semi_join(df: DataFrame, other_df: DataFrame) -> DataFrame:
            return lookup_join(
                df, other_df.select(*join_keys).distinct(), join_keys, "left_semi"
            )

        dense_moments = self.of_moments(moments.filter(is_dense))
        dense_intervals = semi_join(
            self.of_intervals(intervals.filter(is_dense)), dense_moments
        )
        sparse_intervals = intervals.withColumn("seq", F.explode("_few")).filter(
            EXISTS_AT_SEQ
        )
        sparse_intervals = sparse_intervals.withColumns(leaf_period).select(
            *dense_intervals.columns
        )
        intervals = materialize(
            union_all([dense_intervals, sparse_intervals]).drop("_few")
        )
        moments = union_all(
            [
                semi_join(dense_moments, intervals),
                moments.filter(~is_dense).withColumns(leaf_period),
            ]
        )
        return [materialize(moments.drop("_few")), intervals]

    def _on_all_levels(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per level.

        Spark estimates the result to be no larger than ``df`` and might broadcast it, so the hint
        requests a sort-merge join.
        """
        levels = F.explode(F.sequence(F.lit(0), F.lit(self._top)))
        return df.withColumn("level", levels).hint("merge")
