"""Exact rolling count of the distinct items a user has added to the cart, computed at every add.

Item sets are never materialized. Each add emits a +1 delta unless the item is already in the user's
lookback window, and a -1 delta is emitted when the item expires without having been added again.
The running sum of the deltas is the distinct count, at the cost of a sort.

Short lookbacks are counted within overlapping time slices, in a single shuffle. A long lookback or
a skewed user would make a slice too large for one task. In those cases each item's adds are first
reduced to deltas, and the running sum is carried across blocks.
"""

import math
from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    window,
)

from tillstream.functions.times import (
    MICROSECOND,
    MINUTE,
    to_interval_string,
    period_index,
    period_start,
    shift_timestamp,
    is_within_duration,
)
from tillstream.operators.ordered import (
    RunningSum,
    apply_with_skew_isolation,
    with_running_aggregates,
    union_by_name,
)

_MAX_SLICED_LOOKBACK = MINUTE

# Slice length in lookbacks, excluding overlap. One in this many adds is copied to the next slice.
_LOOKBACKS_PER_SLICE = 6

# Target number of (add, sliding window) pairs per task, at roughly 500 bytes each.
_WINDOW_ADDS_PER_TASK = 400_000


def with_item_counts(adds: DataFrame, **lookbacks: timedelta) -> DataFrame:
    """Add one column per lookback with the user's distinct item count as of each add.

    The window's lower bound is inclusive. Timestamp ties are broken by ``seq``, and rows with the
    same ``seq`` are deduplicated. ``adds`` is scanned more than once.
    """
    return apply_with_skew_isolation(
        adds, partial(_with_item_counts, lookbacks=lookbacks)
    )


def _with_item_counts(
    adds: DataFrame, block: Column | None, lookbacks: Mapping[str, timedelta]
) -> DataFrame:
    max_sliced = timedelta(0) if block is None else _MAX_SLICED_LOOKBACK
    short_lookbacks = {
        name: span for name, span in lookbacks.items() if span <= max_sliced
    }
    long_lookbacks = {
        name: span for name, span in lookbacks.items() if span > max_sliced
    }
    counted = adds if short_lookbacks else adds.distinct()
    if long_lookbacks:
        counted = _count_across_blocks(counted, adds, long_lookbacks, block)
    if short_lookbacks:
        sliced = counted.withColumn(
            "window", overlapping_slices(max(short_lookbacks.values()))
        )
        counted = _count_in_slices(sliced, short_lookbacks)
    return counted.select(*adds.columns, *lookbacks)


def overlapping_slices(lookback: timedelta) -> Column:
    """Return time windows that each overlap the previous one by ``lookback``, for context."""
    slide = _LOOKBACKS_PER_SLICE * lookback
    return window("ts", to_interval_string(slide + lookback), to_interval_string(slide))


def is_overlap_row(lookback: timedelta, slice_start: str = "window.start") -> Column:
    """Return whether a row falls in its slice's overlap with the previous slice."""
    return col("ts") < shift_timestamp(slice_start, lookback)


def count_sliced_adds(sliced: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute ``n_items`` for adds that a stream has already assigned to ``overlapping_slices``."""
    lookbacks = {"n_items": lookback}

    def count_items(subset: DataFrame, block: Column | None) -> DataFrame:
        if block is not None and lookback <= _MAX_SLICED_LOOKBACK:
            return _count_in_slices(subset, lookbacks)
        non_overlap_rows = subset.filter(~is_overlap_row(lookback)).drop("window")
        return _count_across_blocks(non_overlap_rows, subset, lookbacks, block)

    return apply_with_skew_isolation(sliced, count_items)


def _count_in_slices(
    sliced: DataFrame, lookbacks: Mapping[str, timedelta]
) -> DataFrame:
    # A timestamp as the leading sort key is much faster than a struct or a user id.
    adds = sliced.withColumn("_slice", col("window.start")).drop("window")
    item_window = Window.partitionBy("_slice", "user_id", "item_url").orderBy(
        "ts", "seq"
    )
    with_neighbors = adds.repartition("_slice", "user_id").withColumns(
        {
            "_before": lag("ts").over(item_window),
            "_after": lead("ts").over(item_window),
            "_is_copy": lag("seq").over(item_window).eqNullSafe(col("seq")),
        }
    )

    def build_delta_row(
        ts: Column, is_add: bool, changes: Mapping[str, Column]
    ) -> Column:
        deltas = (
            changes.get(name, lit(0)).cast("int").alias(name) for name in lookbacks
        )
        return struct(ts.alias("_at"), lit(is_add).alias("_is_add"), *deltas)

    increments = {
        name: ~is_within_duration("_before", "ts", span)
        for name, span in lookbacks.items()
    }
    delta_rows = [build_delta_row(col("ts"), True, increments)]
    for name, span in lookbacks.items():
        decrement = when(is_within_duration("ts", "_after", span), 0).otherwise(-1)
        delta_rows.append(
            build_delta_row(
                shift_timestamp("ts", span + MICROSECOND), False, {name: decrement}
            )
        )

    running_window = (
        Window.partitionBy("_slice", "user_id")
        .orderBy("_at", "_is_add", "seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_original = ~col("_is_copy") & ~is_overlap_row(max(lookbacks.values()), "_slice")
    return (
        with_neighbors.select(*adds.columns, "_is_copy", inline(array(*delta_rows)))
        .withColumns({name: F.sum(name).over(running_window) for name in lookbacks})
        .filter(col("_is_add") & is_original)
        .drop("_slice", "_at", "_is_add", "_is_copy")
    )


def _count_across_blocks(
    output_rows: DataFrame,
    adds: DataFrame,
    lookbacks: Mapping[str, timedelta],
    block: Column | None,
) -> DataFrame:
    """Add one count column per lookback to ``output_rows``, which are some or all of ``adds``."""
    deltas = (
        _steps(adds, span).withColumnRenamed("step", name)
        for name, span in lookbacks.items()
    )
    # A -1 delta has a null ``seq`` and sorts first at its timestamp; a +1 sorts just before its add.
    counted = with_running_aggregates(
        union_by_name(output_rows.withColumn("_is_add", lit(True)), *deltas),
        ["user_id"],
        ["ts", "seq", "_is_add"],
        block,
        **{name: RunningSum(col(name)) for name in lookbacks},
    )
    return counted.filter("_is_add").drop("_is_add")


def _steps(adds: DataFrame, lookback: timedelta) -> DataFrame:
    """Emit a ``step`` of +1 when an item enters its user's lookback, and -1 when it expires."""
    # An item cannot expire between adds in the same period, so only the first and last matter.
    period_bounds = adds.groupBy(
        period_index("ts", lookback).alias("period"), "user_id", "item_url"
    ).agg(F.min(struct("ts", "seq")).alias("first"), F.max("ts").alias("last_ts"))
    item_window = Window.partitionBy("user_id", "item_url").orderBy("period")
    enters = ~is_within_duration(lag("last_ts").over(item_window), "first.ts", lookback)
    expires = ~is_within_duration(
        "last_ts", lead("first.ts").over(item_window), lookback
    )
    entry_delta = struct(
        "first.ts", "first.seq", col("enters").cast("int").alias("step")
    )
    expiry_delta = struct(
        shift_timestamp("last_ts", lookback + MICROSECOND).alias("ts"),
        lit(None).cast("bigint").alias("seq"),
        (-col("leaves").cast("int")).alias("step"),
    )
    return (
        period_bounds.withColumns({"enters": enters, "leaves": expires})
        .select("user_id", inline(array(entry_delta, expiry_delta)))
        .filter(col("step") != 0)
    )


def count_in_sliding_windows(
    sliced: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Count distinct items and adds per user and sliding window.

    ``sliced`` must be windowed by ``overlapping_slices(length)`` and is scanned more than once.
    Each window is counted in the last slice starting at or before it, which contains all its adds.

    Adds are shuffled once, by slice, before being exploded into windows. Spark would size the
    partitions without that fan-out, so the partition count is set explicitly. Skewed users are not
    repartitioned by slice: Spark's partial aggregation distributes their adds by item.
    """
    adds = sliced.select("ts", "user_id", "item_url", "window.start", "window.end")
    required_tasks = math.ceil(
        adds.count() * math.ceil(length / slide) / _WINDOW_ADDS_PER_TASK
    )
    n_tasks = max(required_tasks, adds.sparkSession.sparkContext.defaultParallelism)
    count_fn = partial(_count_in_windows, length=length, slide=slide, n_tasks=n_tasks)
    return apply_with_skew_isolation(adds, count_fn)


def _count_in_windows(
    adds: DataFrame,
    block: Column | None,
    length: timedelta,
    slide: timedelta,
    n_tasks: int,
) -> DataFrame:
    if block is not None:
        adds = adds.repartition(n_tasks, "start", "user_id")
    return (
        adds.withColumn("window_start", explode(_window_starts(length, slide)))
        .withColumn("window_end", shift_timestamp("window_start", length))
        .filter(col("ts") < col("window_end"))
        .filter(
            (col("window_start") >= col("start")) & (col("window_end") < col("end"))
        )
        .groupBy("start", "user_id", "window_start", "window_end")
        .agg(count_distinct("item_url").alias("n_items"), count("*").alias("n_adds"))
        .drop("start")
    )


def _window_starts(length: timedelta, slide: timedelta) -> Column:
    """Return an array of candidate sliding window start times for each row.

    Unlike ``F.window``, exploding this array preserves partitioning and avoids another shuffle.
    """
    latest_start = period_start("ts", slide)
    return array(
        *(
            shift_timestamp(latest_start, -i * slide)
            for i in range(math.ceil(length / slide))
        )
    )
