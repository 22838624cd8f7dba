"""Table constraints as column expressions, since Parquet does not enforce constraints."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.model import TableSpec


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_kind(*kinds: str) -> Column:
    """Check whether ``kind`` exactly matches one of ``kinds``. The result is never null."""
    return F.col("kind").isNotNull() & F.col("kind").isin(*kinds)


def has_missing_value(spec: TableSpec) -> Column:
    return _any_sql_condition(f"`{column}` IS NULL" for column in spec.required)


def is_below_minimum(spec: TableSpec) -> Column:
    minimums = spec.minimums.items()
    return _any_sql_condition(
        f"(`{column}` < {minimum:d}) IS TRUE" for column, minimum in minimums
    )


def is_valid(spec: TableSpec) -> Column:
    return ~(has_missing_value(spec) | is_below_minimum(spec))


def _any_sql_condition(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")


def any_column_differs(columns: Iterable[str], struct_col: str) -> Column:
    """Check whether any column differs from the same-named field of ``struct_col`` (null-safe)."""
    return any_of(
        ~F.col(column).eqNullSafe(F.col(struct_col)[column]) for column in columns
    )
