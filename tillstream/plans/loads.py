"""Split a table into loads for an incremental job."""

from collections.abc import Iterator
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.functions.times import WEEK, utc_week_start


def iter_weekly_loads(
    df: DataFrame, timestamp_col: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the load name and rows for each non-empty UTC week of ``timestamp_col``, oldest first.

    Only the week start dates are collected, and each load's time filter is pushed down to the scan.
    """
    for (monday,) in sorted(
        df.select(utc_week_start(timestamp_col)).distinct().collect()
    ):
        start = datetime.combine(monday, time(), UTC)
        in_week = (col(timestamp_col) >= start) & (col(timestamp_col) < start + WEEK)
        yield monday.isoformat(), df.filter(in_week)
