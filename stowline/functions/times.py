"""UTC day and hour bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``timestamp``; negative before the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    hour = timedelta(hours=1)
    return F.timestamp_micros(period_number(timestamp, hour) * to_micros(hour))
