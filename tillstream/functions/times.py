"""Timestamp arithmetic in epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``duration`` that contains ``ts``."""
    step = to_micros(duration)
    return call_function("div", floor_to_multiple(unix_micros(ts), step), lit(step))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(floor_to_multiple(unix_micros(ts), to_micros(duration)))


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """Return the Monday of the UTC week that contains ``ts``."""
    return trunc(utc_date(ts), "week")


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return micros_between(start, end) / to_micros(SECOND)


def is_within_duration(
    start: Column | str, end: Column | str, limit: timedelta
) -> Column:
    """Check whether ``end`` is at most ``limit`` after ``start``; false if either is null."""
    return coalesce(micros_between(start, end) <= to_micros(limit), lit(False))
