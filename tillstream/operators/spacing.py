"""Per-user event throttling, for cooldowns and deduplication with a TTL.

Whether an event is kept depends on the previously kept event. For a typical user this is a short
sequential scan. A hot user's events must not all go to one task, so their chain of kept events is
resolved by pointer doubling.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from tillstream.functions.times import MICROSECOND, shift_timestamp, is_within_duration
from tillstream.operators.joins import find_hot_keys
from tillstream.operators.ordered import (
    RunningLast,
    sessionize_by_gap,
    choose_event_block,
    with_running_aggregates,
    union_by_name,
)
from tillstream.workspace import has_rows, materialize


def throttle_events(
    events: DataFrame, cooldown: timedelta, hot_key_threshold: int = 10_000
) -> DataFrame:
    """Keep each user's first event, then each event at least ``cooldown`` after the last one kept.

    Events are ordered by ``ts`` and ``seq``, and are read several times. Users with more than
    ``hot_key_threshold`` events are treated as hot keys, which changes the plan but not the result.
    """
    hot_users = find_hot_keys(
        hot_key_threshold, events, "user_id", first_ts=F.min("ts")
    )
    if hot_users is None:
        return _throttle_by_scan(events, cooldown)
    # Most micro-batches are shorter than the cooldown, so this leaves one timestamp per hot user.
    is_in_cooldown = (col("ts") > col("first_ts")) & is_within_duration(
        "first_ts", "ts", cooldown - MICROSECOND
    )
    return union_by_name(
        _throttle_by_scan(hot_users.join(events, "left_anti"), cooldown),
        _throttle_by_pointer_doubling(
            hot_users.join(events, "left_semi", ~is_in_cooldown), cooldown
        ),
    )


def _event_struct(events: DataFrame) -> Column:
    """Pack all columns except ``user_id`` into a struct that sorts by ``ts`` and ``seq``."""
    other_columns = (
        name for name in events.columns if name not in ("user_id", "ts", "seq")
    )
    return struct("ts", "seq", *other_columns)


def _throttle_by_scan(events: DataFrame, cooldown: timedelta) -> DataFrame:
    def append_unless_throttled(acc: Column, event: Column) -> Column:
        last_kept = try_element_at(acc, lit(-1))
        is_in_cooldown = is_within_duration(
            last_kept["ts"], event["ts"], cooldown - MICROSECOND
        )
        return when(is_in_cooldown, acc).otherwise(array_append(acc, event))

    timeline = sort_array(collect_list(_event_struct(events))).alias("timeline")
    kept_events = aggregate(
        "timeline", F.slice("timeline", 1, 0), append_unless_throttled
    )
    user_timelines = events.groupBy("user_id").agg(timeline)
    return user_timelines.select("user_id", inline(kept_events)).select(*events.columns)


def _throttle_by_pointer_doubling(events: DataFrame, cooldown: timedelta) -> DataFrame:
    """Throttle like ``_throttle_by_scan``, without sending all of a user's events to one task.

    Each distinct timestamp is a node that points to the one that would be kept after it. A node
    preceded by a gap of at least ``cooldown`` is always kept. Each iteration follows the pointers
    of the kept nodes and doubles the reach of all pointers, so a chain of n kept events takes
    log2(n) iterations.
    """
    first_events = materialize(
        events.groupBy("user_id", "ts").agg(F.min(_event_struct(events)).alias("first"))
    )
    nodes = materialize(_build_pointers(first_events.drop("first"), cooldown))
    while has_rows(nodes.filter(col("kept") & col("next_ts").isNotNull())):
        nodes = materialize(_double_pointers(nodes))

    kept_keys = nodes.filter("kept").select(struct("user_id", "ts").alias("instant"))
    kept_events = first_events.join(
        kept_keys, struct("user_id", "ts") == col("instant"), "left_semi"
    )
    return kept_events.select("user_id", "first.*").select(*events.columns)


def _build_pointers(nodes: DataFrame, cooldown: timedelta) -> DataFrame:
    """Flag session starts as ``kept`` and set ``next_ts`` to each node's undecided successor."""
    session_starts = sessionize_by_gap(
        nodes, ["user_id"], cooldown - MICROSECOND
    ).select("user_id", col("started_at").alias("ts"), lit(True).alias("kept"))
    cooldown_ends = nodes.select(
        "user_id",
        col("ts").alias("pause_start"),
        shift_timestamp("ts", cooldown).alias("ts"),
    )
    # Scan in reverse time order to match each cooldown end to the nearest node at or after it. Nulls
    # sort first, so ties are ordered: node, then its session-start marker, then the cooldown end.
    is_node = col("pause_start").isNull()
    reverse_scan = with_running_aggregates(
        union_by_name(nodes, session_starts, cooldown_ends),
        ["user_id"],
        [-unix_micros("ts"), "pause_start", "kept"],
        choose_event_block(nodes, backwards=True),
        nearest=RunningLast(when(is_node, struct("ts", "kept"))),
    )
    next_undecided_ts = when(col("nearest.kept").isNull(), col("nearest.ts"))
    return _merge_by_timestamp(
        reverse_scan.select(
            "user_id",
            coalesce("pause_start", "ts").alias("ts"),
            "kept",
            when(~is_node, next_undecided_ts).alias("next_ts"),
        )
    )


def _double_pointers(nodes: DataFrame) -> DataFrame:
    """Run one pointer-doubling iteration, pruning unreachable nodes since they can never be kept."""
    pointers = nodes.filter(col("next_ts").isNotNull())
    targets = pointers.select(
        struct("user_id", "ts").alias("target"), col("next_ts").alias("beyond")
    )
    join_condition = struct("user_id", col("next_ts").alias("ts")) == col("target")
    doubled_pointers = pointers.join(targets, join_condition).select(
        "user_id", "ts", col("beyond").alias("next_ts")
    )
    reachable_timestamps = array_compact(array(when(col("kept"), col("ts")), "next_ts"))
    reachable_nodes = nodes.select(
        "user_id",
        explode(reachable_timestamps).alias("ts"),
        coalesce("kept", lit(False)).alias("kept"),
    )
    return _merge_by_timestamp(union_by_name(reachable_nodes, doubled_pointers)).filter(
        col("kept").isNotNull()
    )


def _merge_by_timestamp(node_updates: DataFrame) -> DataFrame:
    """Merge to one row per user and timestamp, retaining nodes that are kept or have a pointer."""
    return (
        node_updates.groupBy("user_id", "ts")
        .agg(F.max("kept").alias("kept"), F.max("next_ts").alias("next_ts"))
        .filter(col("kept") | col("next_ts").isNotNull())
    )
