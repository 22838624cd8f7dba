"""Deduplicate raw requests and cast their arguments to the declared types."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stowline.functions.rules import any_of, is_kind
from stowline.functions.text import parse_integer
from stowline.model import ERROR, LONG, BatchResult, Change
from stowline.operators.frames import union_all


def select_requests(
    log: DataFrame, kinds: str | Iterable[str], *columns: str
) -> DataFrame:
    """Select ``seq`` and ``columns`` for requests of the given kinds, deduplicating redeliveries."""
    kinds = [kinds] if isinstance(kinds, str) else kinds
    return log.filter(is_kind(*kinds)).select("seq", *columns).distinct()


@dataclass(frozen=True)
class RequestBatch:
    """A batch split into well-typed ``calls`` and ``mistyped`` requests, e.g. a non-numeric id."""

    calls: DataFrame
    mistyped: DataFrame

    @classmethod
    def of(cls, requests: DataFrame, fields: Iterable[StructField]) -> RequestBatch:
        typed_cols, cast_failures = [], []
        for field in fields:
            raw_value = value = F.col(field.name)
            if requests.schema[field.name].dataType != field.dataType:
                value = raw_value.try_cast(field.dataType)
                if field.dataType == LONG:
                    value = parse_integer(raw_value.cast("string"))
                cast_failures.append(raw_value.isNotNull() & value.isNull())
            typed_cols.append(value.alias(field.name))
        is_mistyped = any_of(cast_failures)
        return cls(
            requests.filter(~is_mistyped).select("seq", *typed_cols).distinct(),
            requests.filter(is_mistyped).select("seq", *typed_cols).distinct(),
        )

    def result(self, outcomes: DataFrame, **changes: Change) -> BatchResult:
        """Build the batch result from ``outcomes`` plus an ``ERROR`` row per mistyped request."""
        errors = self.mistyped.withColumns(
            {"status": F.lit(ERROR), "reason": F.lit("type")}
        )
        return BatchResult(
            union_all([outcomes, errors]).select(*outcomes.columns), changes
        )
