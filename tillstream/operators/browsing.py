"""Clickstream analysis: sessionization and page transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    session_window,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.events import (
    ADD_TO_CART,
    has_event_name,
    is_order,
    is_visit,
    event_channel,
    is_non_empty,
    url_path,
)
from tillstream.functions.times import MINUTE, to_interval_string, is_within_duration
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import (
    RunningLast,
    choose_event_block,
    with_running_aggregates,
)
from tillstream.workspace import materialize

# Inactivity longer than this ends a session.
SESSION_GAP = 30 * MINUTE


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate batch or streaming events into one row per user session."""
    entry_visit = F.min(
        when(is_visit(), struct("ts", "seq", event_channel().alias("channel")))
    )
    return (
        events.groupBy("user_id", session_window("ts", to_interval_string(gap)))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_events"),
            count_if(has_event_name(ADD_TO_CART)).alias("n_adds"),
            count_if(is_order()).alias("n_orders"),
            entry_visit["channel"].alias("entry_channel"),
        )
        .drop("session_window")
    )


def count_page_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions between URL paths, with each one's share of the source path's views.

    A null ``to_page`` is an exit. Duplicate events are counted once.
    """
    views = events.select(
        "user_id", "ts", "seq", url_path("page").alias("path")
    ).filter(is_non_empty("user_id") & is_non_empty("path"))
    # In reverse time order, the preceding row is the user's next page view.
    views_with_next = with_running_aggregates(
        views.distinct(),
        ["user_id"],
        [-unix_micros("ts"), bitwise_not("seq")],
        choose_event_block(views, backwards=True),
        following=RunningLast(struct("ts", "path"), before=True),
    )
    to_page = when(is_within_duration("ts", "following.ts", gap), col("following.path"))
    transitions = materialize(
        views_with_next.groupBy(
            col("path").alias("from_page"), to_page.alias("to_page")
        ).agg(count("*").alias("n_moves"))
    )
    view_counts = LookupTable(
        transitions.groupBy("from_page").agg(F.sum("n_moves").alias("n_views")),
        "from_page",
    )
    share = col("n_moves") / col("n_views")
    return view_counts.join(transitions).withColumn("share", share).drop("n_views")
