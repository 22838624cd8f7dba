"""Incrementally maintain a table of sums from signed deltas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.model import Change


def add_to_totals(
    totals: DataFrame, key: str, deltas: DataFrame, **amounts: Column
) -> Change:
    """Return an upsert that adds ``sum(sign * amount)`` per ``key`` to each named column."""
    sums = [
        F.sum(F.col("sign") * amount).alias(f"_{name}")
        for name, amount in amounts.items()
    ]
    affected_totals = totals.join(deltas.groupBy(key).agg(*sums), key)
    updated_columns = {name: F.col(name) + F.zeroifnull(f"_{name}") for name in amounts}
    return Change.upsert(
        affected_totals.withColumns(updated_columns).select(*totals.columns), key
    )
