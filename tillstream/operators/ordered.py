"""Skew-resistant ordered operations per key that never send a whole key to one task.

``Window.partitionBy("user_id")`` would send a third of the data to one task if one account sent a
third of the events. The operators here split each key's rows into time or offset blocks, and pass
only one summary row per block through a window over the whole key. If a key is skewed within a
single time block, the rows are sorted globally and split into equal-sized blocks instead.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lag,
    last,
    lit,
    log1p,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.times import MINUTE, period_index, is_within_duration
from tillstream.operators.joins import LookupTable
from tillstream.operators.skew import find_heavy_hitters
from tillstream.workspace import materialize

# About 50,000 blocks per year: enough to distribute one key across a cluster, but few enough for
# a key's block summaries to fit in one task.
TIME_BLOCK = 10 * MINUTE

# Offsets and row numbers are grouped into blocks of 8,192.
_NUMBER_BLOCK_BITS = 13

# A user with this many events in one time block is a hot key. Typical causes are a retry storm,
# a scripted burst, or a high-volume account in a single micro-batch.
FLOOD_ROWS = 10_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def time_block(ts: Column | str = "ts") -> Column:
    return period_index(ts, TIME_BLOCK)


def offset_block(offset: Column | str = "record_offset") -> Column:
    """Return the first offset of the block containing ``offset``."""
    return shiftleft(shiftright(offset, _NUMBER_BLOCK_BITS), _NUMBER_BLOCK_BITS)


def _user_and_block() -> Column:
    return xxhash64("user_id", time_block())


def has_hot_users(events: DataFrame) -> bool:
    """Return whether any user's events are too concentrated to partition by time block."""
    return bool(find_heavy_hitters(events, _user_and_block(), FLOOD_ROWS))


def choose_event_block(events: DataFrame, backwards: bool = False) -> Column | None:
    """Return the block expression for per-user scans: ``time_block``, or None if any user is hot."""
    if has_hot_users(events):
        return None
    return -time_block() if backwards else time_block()


def apply_with_skew_isolation(
    events: DataFrame, operator: Callable[[DataFrame, Column | None], DataFrame]
) -> DataFrame:
    """Apply a per-user ``operator(events, block)`` separately to hot users and all other users.

    Only the hot users' events incur the global sort that equal-sized blocks require.
    """
    hot_keys = find_heavy_hitters(events, _user_and_block(), FLOOD_ROWS)
    if not hot_keys:
        return operator(events, time_block())
    hot_events = events.filter(_user_and_block().isin(hot_keys))
    hot_users = LookupTable(hot_events.select("user_id").distinct(), "user_id")
    return union_by_name(
        operator(hot_users.join(events, "left_anti"), time_block()),
        operator(hot_users.join(events, "left_semi"), None),
    )


def with_block(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
) -> DataFrame:
    """Add a ``_block`` column from ``block``, or assign equal-sized blocks in sort order if None."""
    if block is not None:
        return rows.withColumn("_block", block)
    # The generated ids are non-deterministic. Materialize them so every reader sees the same blocks.
    sorted_df = rows.orderBy(*keys, *order)
    return materialize(
        sorted_df.withColumn("_block", offset_block(monotonically_increasing_id()))
    )


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A cumulative aggregate of ``value`` over a key's rows, ignoring nulls.

    If ``before`` is true, the current row is excluded.
    """

    value: Column
    before: bool = False

    @abstractmethod
    def over(self, values: Column, frame: WindowSpec) -> Column:
        """Return the aggregate as a window expression."""

    @abstractmethod
    def summarize(self, values: Column, sort_key: Column) -> Column:
        """Return the aggregate for a group whose rows are ordered by ``sort_key``."""


class RunningSum(RunningAggregate):
    """Running sum, or 0 for an empty frame."""

    def over(self, values: Column, frame: WindowSpec) -> Column:
        return coalesce(F.sum(values).over(frame), lit(0))

    def summarize(self, values: Column, sort_key: Column) -> Column:
        return F.sum(values)


class RunningMax(RunningAggregate):
    """Running maximum."""

    def over(self, values: Column, frame: WindowSpec) -> Column:
        return F.max(values).over(frame)

    def summarize(self, values: Column, sort_key: Column) -> Column:
        return F.max(values)


class RunningMin(RunningAggregate):
    """Running minimum."""

    def over(self, values: Column, frame: WindowSpec) -> Column:
        return F.min(values).over(frame)

    def summarize(self, values: Column, sort_key: Column) -> Column:
        return F.min(values)


class RunningLast(RunningAggregate):
    """Last non-null value in sort order."""

    def over(self, values: Column, frame: WindowSpec) -> Column:
        return last(values, ignorenulls=True).over(frame)

    def summarize(self, values: Column, sort_key: Column) -> Column:
        return max_by(values, when(values.isNotNull(), sort_key))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, per key in ascending ``order``. Null is a valid key.

    ``block`` must be non-decreasing in ``order``. Pass None to use equal-sized blocks, which handle
    any skew at the cost of an extra shuffle. Each block is seeded with a carry-in row holding the
    aggregates of all preceding blocks, and is then scanned independently. ``rows`` is read twice,
    so materialize it first if it is expensive to compute.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    data_rows = with_block(rows, keys, order, block).withColumns(
        {**values, "_own": lit(True)}
    )

    # Put the block before the keys: Spark sorts fastest on an 8-byte prefix, which ids often share.
    sort_key = struct(*order)
    block_summaries = data_rows.groupBy("_block", *keys).agg(
        *(
            agg.summarize(col(name), sort_key).alias(name)
            for name, agg in aggregates.items()
        )
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = block_summaries.withColumns(
        {
            name: agg.over(col(name), preceding_blocks)
            for name, agg in aggregates.items()
        }
    ).withColumn("_own", lit(False))

    block_window = Window.partitionBy("_block", *keys).orderBy("_own", *order)
    inclusive_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exclusive_frame = block_window.rowsBetween(Window.unboundedPreceding, -1)
    running_columns = {
        name: agg.over(col(name), exclusive_frame if agg.before else inclusive_frame)
        for name, agg in aggregates.items()
    }
    scanned = union_by_name(data_rows, carry_in_rows).withColumns(running_columns)
    return scanned.filter("_own").drop("_block", "_own")


def with_user_running_aggregates(
    events: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Deduplicate events and add running aggregates per user, ordered by ``ts`` and ``seq``."""

    def scan(df: DataFrame, block: Column | None) -> DataFrame:
        return with_running_aggregates(
            df.distinct(), ["user_id"], ["ts", "seq"], block, **aggregates
        )

    return apply_with_skew_isolation(events, scan)


def sessionize_by_gap(
    rows: DataFrame, keys: Sequence[str], gap: timedelta, **aggregates: RunningAggregate
) -> DataFrame:
    """Return one row per key and session, splitting where ``ts`` advances by more than ``gap``.

    Each row has ``started_at``, ``ended_at`` and the session's aggregates. Rows in one period of
    length ``gap`` always belong to the same session, so they are pre-aggregated before the shuffle.
    """
    periods = rows.groupBy(period_index("ts", gap).alias("_period"), *keys).agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        *(
            agg.summarize(agg.value, col("ts")).alias(name)
            for name, agg in aggregates.items()
        ),
    )
    period_window = Window.partitionBy(*keys).orderBy("_period")
    is_session_start = ~is_within_duration(
        lag("_last").over(period_window), "_first", gap
    )
    return (
        periods.withColumn("_opening", when(is_session_start, col("_first")))
        .withColumn("started_at", F.max("_opening").over(period_window))
        .groupBy(*keys, "started_at")
        .agg(
            F.max("_last").alias("ended_at"),
            *(
                agg.summarize(col(name), col("_period")).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def exact_median(rows: DataFrame, keys: Sequence[str], column_name: str) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the two middle values for an even count.

    Spark's built-in ``median`` holds all of a key's values in one task's memory. This ranks the
    distinct values in logarithmic blocks, each about 0.1% wide.
    """
    value = col(column_name)
    counts = (
        rows.filter(value.isNotNull())
        .groupBy(*keys, column_name)
        .agg(count("*").alias("_n"))
    )
    # Each key gets a null-valued seed row, which sorts first and starts the running count at minus
    # half the total. The middle values are then those whose step reaches, crosses or leaves zero.
    # All counts are doubled so that half the total is an integer.
    seed_rows = counts.groupBy(*keys).agg((-F.sum("_n")).alias("_step"))
    steps = union_by_name(counts.withColumn("_step", 2 * col("_n")), seed_rows)
    block = floor(signum(value) * log1p(F.abs(value)) * 1000)
    ranked = with_running_aggregates(
        steps, keys, [column_name], block, _above=RunningSum(col("_step"))
    )
    middle_rows = ranked.filter(col("_above").between(0, col("_step")))
    return middle_rows.groupBy(*keys).agg(avg(column_name).alias("median"))
