"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive integer with full 64-bit precision."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_bucket_index(instant: Column | str, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a timestamp."""
    return floor_div(unix_micros(instant), to_micros(bucket_width))


def time_bucket_start(bucket_index: Column, bucket_width: timedelta) -> Column:
    return timestamp_micros(bucket_index.cast("bigint") * to_micros(bucket_width))


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))
