"""Skew-resistant running aggregates and as-of joins.

A window function processes each group in a single task, which fails when one disk or file accounts
for a large share of all rows. This module splits such groups into slices of consecutive rows. Each
slice is its own window partition, and a broadcast join adds the aggregates of the preceding
slices. When no group is oversized, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stowline.operators.frames import lookup_join, union_all
from stowline.scratch import materialize
from stowline.session import get_group_row_limit, get_shuffle_partitions

SLICE_COLUMN = "_slice"
IS_SLICED_COLUMN = "_is_sliced"
SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows before the current one, or after it if ``ahead``."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    ahead: bool = False
    default: int | None = None


def sum_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), default=0
    )


def count_before() -> RunningAggregate:
    return sum_before(F.lit(1))


def min_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def max_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, ahead=True)


@dataclass(frozen=True)
class OrderedGroups:
    """A grouping by ``keys``, ascending by ``order``, with slice boundaries for oversized groups.

    The boundaries (``cuts``) only affect load balancing, never the results. A plan can therefore be
    built from a cheap proxy, such as a request log, and reused for every table derived from it.
    Rows that tie on ``order`` stay in one slice, so ``order`` should be nearly unique per group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    max_slices: int = 1
    row_count: int | None = None

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        least_rows: int | None = None,
    ) -> OrderedGroups:
        """Plan slices for groups larger than both ``least_rows`` and an average shuffle partition.

        Regardless of input size, the sample has about ``SAMPLES_PER_SLICE`` rows per shuffle
        partition and yields at most about one boundary for each, so the boundaries can be
        broadcast. Pass ``row_count`` to skip the count when it, or a bound on it, is known.
        ``least_rows`` defaults to the session's ``get_group_row_limit``.
        """
        spark = rows.sparkSession
        keys = tuple(keys)
        order = tuple(order)
        row_count = rows.count() if row_count is None else row_count
        avg_partition_rows = ceil(row_count / get_shuffle_partitions(spark))
        rows_per_slice = max(
            least_rows or get_group_row_limit(spark), avg_partition_rows
        )
        if row_count <= rows_per_slice:
            return cls(keys, order)
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        sorted_samples = F.sort_array(F.collect_list(F.struct(*order)))
        every_nth = F.filter(
            sorted_samples, lambda _, index: (index > 0) & (index % stride == 0)
        )
        cuts_df = (
            rows.select(*keys, *order)
            .sample(stride / rows_per_slice, seed=0)
            .groupBy(*keys)
            .agg(F.array_distinct(every_nth).alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )
        cuts_table = cuts_df.toArrow()
        if not cuts_table.num_rows:
            return cls(keys, order)
        max_cuts = pc.max(pc.list_value_length(cuts_table["_cuts"])).as_py()
        return cls(
            keys,
            order,
            spark.createDataFrame(cuts_table, cuts_df.schema),
            max_cuts + 1,
            row_count,
        )

    def refined(self, rows: DataFrame, *keys: str) -> OrderedGroups:
        """Return a plan with additional grouping ``keys`` for a subset of the original rows."""
        keys = (*self.keys, *keys)
        if self.cuts is None:
            return OrderedGroups(keys, self.order)
        return self.plan(rows, keys, self.order)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, the zero-based slice within the group, and ``IS_SLICED_COLUMN``."""
        if self.cuts is None:
            return rows.withColumns(
                {SLICE_COLUMN: F.lit(0), IS_SLICED_COLUMN: F.lit(False)}
            )
        rows = lookup_join(rows, F.broadcast(self.cuts), self.keys)
        rows = count_at_most(
            rows, F.col("_cuts"), F.struct(*self.order), self.max_slices, SLICE_COLUMN
        )
        return rows.withColumn(IS_SLICED_COLUMN, F.col("_cuts").isNotNull()).drop(
            "_cuts"
        )

    def split(self, rows: DataFrame) -> list[DataFrame]:
        """Return two DataFrames: the rows of unsliced groups and the rows of sliced groups."""
        if self.cuts is None:
            return [rows, rows.limit(0)]
        sliced_keys = F.broadcast(self.cuts.select(*self.keys))
        return [
            lookup_join(rows, sliced_keys, self.keys, how)
            for how in ("left_anti", "left_semi")
        ]

    def scan(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        return self.scan_stored(
            rows if self.cuts is None else materialize(rows), **columns
        )

    def scan_stored(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Like ``scan``, for ``rows`` that are already materialized and can be read twice."""
        if self.cuts is None:
            totals = self._within(self.keys, columns)
        else:
            rows = self.label(rows)
            slice_totals = self._within((*self.keys, SLICE_COLUMN), columns)
            rows = lookup_join(
                rows,
                F.broadcast(self._carried(rows, columns)),
                [*self.keys, SLICE_COLUMN],
            )
            totals = {
                name: agg.combine(slice_totals[name], F.col(f"_carried_{name}"))
                for name, agg in columns.items()
            }
        for name, agg in columns.items():
            if agg.default is not None:
                totals[name] = F.coalesce(totals[name], F.lit(agg.default))
        temp_columns = [
            SLICE_COLUMN,
            IS_SLICED_COLUMN,
            *(f"_carried_{name}" for name in columns),
        ]
        return rows.withColumns(totals).drop(*temp_columns)

    def _within(
        self, partition_by: Sequence[str], columns: dict[str, RunningAggregate]
    ) -> dict[str, Column]:
        return {
            name: agg.aggregate(agg.value).over(
                preceding_rows_window(partition_by, self.order, agg.ahead)
            )
            for name, agg in columns.items()
        }

    def _carried(
        self, labelled_df: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice of each sliced group, aggregating the slices scanned before it."""
        slice_totals = (
            labelled_df.filter(IS_SLICED_COLUMN)
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
            )
        )
        carried_columns = [
            agg.aggregate(name)
            .over(preceding_rows_window(self.keys, [SLICE_COLUMN], agg.ahead))
            .alias(f"_carried_{name}")
            for name, agg in columns.items()
        ]
        return slice_totals.select(*self.keys, SLICE_COLUMN, *carried_columns)


def preceding_rows_window(
    partition_by: Sequence[str], order: Sequence[str], descending: bool = False
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row.

    Use ``descending`` to look ahead, since an unbounded following frame takes quadratic time.
    """
    sort_columns = [F.desc(column) if descending else F.asc(column) for column in order]
    window = Window.partitionBy(*partition_by).orderBy(*sort_columns)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def count_at_most(
    rows: DataFrame,
    sorted_array: Column,
    value: Column,
    max_length: int,
    output_column: str,
) -> DataFrame:
    """Add the number of ``sorted_array`` elements that are at most ``value``, by binary search."""
    rows = rows.withColumn(output_column, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        probe_index = F.col(output_column) + (1 << bit)
        is_at_most = F.try_element_at(sorted_array, probe_index) <= value
        rows = rows.withColumn(
            output_column,
            F.when(is_at_most, probe_index).otherwise(F.col(output_column)),
        )
    return rows


def as_single_group(
    rows: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> tuple[DataFrame, OrderedGroups]:
    """Add a constant key and plan the table as one group, or as one group per ``within`` key."""
    rows = materialize(rows.withColumn("_table", F.lit(0)))
    return rows, OrderedGroups.plan(rows, ["_table", *within], order)


def with_running_aggregates(
    rows: DataFrame, order: Sequence[str], **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the whole table."""
    rows, groups = as_single_group(rows, order)
    return groups.scan_stored(rows, **columns).drop(*groups.keys)


def with_grouped_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    least_rows: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group, planning the slice boundaries from ``rows``."""
    rows = materialize(rows)
    return OrderedGroups.plan(rows, keys, order, least_rows=least_rows).scan_stored(
        rows, **columns
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    groups: OrderedGroups,
    output_column: str,
    stored: bool = False,
    **extra_aggregates: RunningAggregate,
) -> DataFrame:
    """Add the struct ``output_column`` with the version of the key valid at each event's ``seq``.

    ``versions`` has the keys of ``groups``, ``from_seq``, ``to_seq`` (null if open-ended) and the
    value columns to attach. The struct is null where no version is valid. ``extra_aggregates`` are
    computed over the events in the same shuffle. Set ``stored`` to skip materialization when both
    inputs are already materialized and therefore cheap to read twice.
    """
    value_columns = [
        column
        for column in versions.columns
        if column not in (*groups.keys, "from_seq")
    ]
    version_starts = versions.select(
        *groups.keys,
        F.col("from_seq").alias("seq"),
        F.struct("from_seq", *value_columns).alias("_opens"),
    )
    scan = groups.scan_stored if stored else groups.scan
    scanned = scan(
        union_all([events, version_starts]),
        **{output_column: max_before("_opens")},
        **extra_aggregates,
    )
    is_expired = F.coalesce(
        F.col(f"{output_column}.to_seq") < F.col("seq"), F.lit(False)
    )
    matched = scanned.filter(F.col("_opens").isNull()).drop("_opens")
    return matched.withColumn(output_column, F.when(~is_expired, F.col(output_column)))
