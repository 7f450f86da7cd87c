"""Audience metrics: conversion funnel, cohort retention, active users and channel overlap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    flatten,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    transform,
    when,
)

from tillstream.functions.events import (
    ADD_TO_CART,
    has_event_name,
    is_order,
    is_visit,
    event_channel,
    is_non_empty,
)
from tillstream.functions.times import seconds_between, utc_date, utc_week_start
from tillstream.operators.attribution import first_visits
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import (
    RunningSum,
    exact_median,
    with_running_aggregates,
    union_by_name,
)
from tillstream.workspace import materialize

# A theta sketch keeps the 2**14 smallest user hashes (128 kB). It is exact up to that many users
# and within 0.8% (one standard error) beyond. Input order and duplicates do not affect it.
_SKETCH_LG_NOM_ENTRIES = 14

# A tile of this many sketches takes at most 4 MB.
_CHANNELS_PER_TILE = 32


def _event_sort_key() -> Column:
    return struct("ts", "seq")


def _get_user_acquisitions(events: DataFrame) -> DataFrame:
    """Return each identified user's first channel, with that visit's sort key as ``reached``."""
    return first_visits(events.filter(is_non_empty("user_id"))).select(
        "user_id",
        col("first_channel").alias("marketing_channel"),
        "first_ts",
        struct(col("first_ts").alias("ts"), col("first_seq").alias("seq")).alias(
            "reached"
        ),
    )


def compute_funnel(events: DataFrame) -> DataFrame:
    """Compute the visit, add-to-cart, order funnel and median time to order per first channel."""

    def get_next_stage(users: LookupTable, is_stage_event: Column) -> DataFrame:
        stage_events = events.filter(is_non_empty("user_id") & is_stage_event).select(
            "user_id", "ts", "seq"
        )
        return (
            users.join(stage_events, where=_event_sort_key() > col("reached"))
            .groupBy("user_id", "marketing_channel", "first_ts")
            .agg(F.min(_event_sort_key()).alias("reached"))
        )

    visited = LookupTable(_get_user_acquisitions(events), "user_id")
    carted = LookupTable(
        get_next_stage(visited, has_event_name(ADD_TO_CART)), "user_id"
    )
    ordered = materialize(
        get_next_stage(carted, is_order()).select(
            "marketing_channel",
            seconds_between("first_ts", "reached.ts").alias("seconds"),
        )
    )
    stages = {
        "n_visited": visited.table,
        "n_carted": carted.table,
        "n_ordered": ordered,
    }
    stage_flags = (
        users.select("marketing_channel", lit(1).alias(name))
        for name, users in stages.items()
    )
    return (
        union_by_name(
            *stage_flags, exact_median(ordered, ["marketing_channel"], "seconds")
        )
        .groupBy("marketing_channel")
        .agg(
            *(count(stage).alias(stage) for stage in stages),
            F.max("median").alias("median_seconds_to_order"),
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Count weekly active users and buyers per cohort (first channel and first-visit week)."""
    # Pre-aggregate to one row per user and week so that high-volume users cannot skew the join.
    weekly_activity = (
        events.filter(is_non_empty("user_id"))
        .groupBy("user_id", utc_week_start("ts").alias("week"))
        .agg(
            F.max(_event_sort_key()).alias("last_event"),
            F.max(when(is_order(), _event_sort_key())).alias("last_order"),
        )
    )
    cohort_keys = ("marketing_channel", "cohort_week")
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        weekly_activity.join(_get_user_acquisitions(events), "user_id")
        .filter(col("last_event") >= col("reached"))
        .withColumn("cohort_week", utc_week_start("first_ts"))
        .groupBy(*cohort_keys, week_no.alias("week_no"))
        .agg(
            count("*").alias("n_active"),
            count_if(col("last_order") > col("reached")).alias("n_buyers"),
        )
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy(*cohort_keys))
        )
        .select(*cohort_keys, "week_no", "cohort_size", "n_active", "n_buyers")
    )


def _users_sketch() -> Column:
    return theta_sketch_agg("user_id", _SKETCH_LG_NOM_ENTRIES).alias("users")


def estimate_active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users in the trailing windows ending on each day, from daily sketches."""
    identified_events = events.filter(is_non_empty("user_id"))
    daily_sketches = identified_events.groupBy(utc_date("ts").alias("day")).agg(
        _users_sketch()
    )
    age = col("age")

    def estimate_window_users(days: int) -> Column:
        union = theta_union_agg(when(age < days, col("users")), _SKETCH_LG_NOM_ENTRIES)
        return theta_sketch_estimate(union).alias(f"users_{days}d")

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(F.min(age).alias("age"), *map(estimate_window_users, window_days))
        .filter(age == 0)
        .drop("age")
    )


def estimate_channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of users for each pair of channels.

    There is no self-join on users: each channel is aggregated to one sketch, and each result row
    merges two. Sketches are grouped into tiles, so each is shuffled once per tile it is compared
    with rather than once per channel pair.
    """
    channel_sketches = materialize(
        events.filter(is_non_empty("user_id") & is_visit())
        .groupBy(event_channel().alias("channel"))
        .agg(_users_sketch())
    )
    numbered = with_running_aggregates(
        channel_sketches,
        [],
        ["channel"],
        substring("channel", 1, 1),
        number=RunningSum(lit(1)),
    )
    members = sort_array(collect_list(struct("channel", "users"))).alias("members")
    tile = floor((col("number") - 1) / _CHANNELS_PER_TILE).alias("tile")
    tiles = materialize(numbered.groupBy(tile).agg(members))
    paired_tile = explode(sequence(lit(0).cast("bigint"), "tile"))
    tile_pairs = (
        tiles.select(paired_tile, "members").toDF("tile", "later").join(tiles, "tile")
    )

    def estimate_overlap(a: Column, b: Column) -> Column:
        union = theta_union(a["users"], b["users"], _SKETCH_LG_NOM_ENTRIES)
        return struct(
            a["channel"].alias("channel_a"),
            b["channel"].alias("channel_b"),
            theta_sketch_estimate(union).alias("n_either"),
            theta_sketch_estimate(theta_intersection(a["users"], b["users"])).alias(
                "n_both"
            ),
        )

    def compare_with_later_channels(a: Column) -> Column:
        later_channels = F.filter("later", lambda b: a["channel"] < b["channel"])
        return transform(later_channels, lambda b: estimate_overlap(a, b))

    return tile_pairs.select(
        inline(flatten(transform("members", compare_with_later_channels)))
    )
