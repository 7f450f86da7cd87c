"""Streaming jobs for shopper behavior: sessions, abandoned carts, top items and heavy hitters."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, lit, pmod, when, window
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.events import (
    ADD_TO_CART,
    ORDER_CONFIRMED,
    is_cart_add,
    is_non_empty,
)
from tillstream.functions.times import (
    DAY,
    to_interval_string,
    utc_date,
    is_within_duration,
)
from tillstream.operators.browsing import SESSION_GAP, sessionize
from tillstream.operators.carts import (
    CART_GAP,
    is_cart_step,
    top_items,
    find_abandoned_items,
)
from tillstream.operators.fraud import parse_cart_adds
from tillstream.operators.ordered import union_by_name
from tillstream.operators.payloads import mask_irrelevant_payloads, decode
from tillstream.operators.skew import approx_top_values
from tillstream.sinks import Sink
from tillstream.sinks.folders import KeyedTable
from tillstream.sources.schemas import FRAUD_FIELDS
from tillstream.streaming.app import MicroBatch, StreamApp, to_event_time
from tillstream.streaming.event_time import Carry, frontier, settled
from tillstream.workspace import materialize

# Cart adds are first deduplicated per salt bucket, so a hot (user, item) key cannot skew one task.
_DEDUP_SALT_BUCKETS = 64


def start_sessionization(
    app: StreamApp, table: Sink, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize identified users' events, writing each session once no late event can extend it."""
    events = app.events(("user_id", "event_name", "channel"))
    sessions = sessionize(
        app.in_event_time(events.filter(is_non_empty("user_id"))), gap
    )
    time_cols = {name: to_event_time(name) for name in ("started_at", "ended_at")}
    return app.forward(
        "sessions", sessions.withColumns(time_cols), table, drops_late=True
    )


def start_abandoned_cart_detection(
    app: StreamApp, target: Sink, gap: timedelta = CART_GAP
) -> StreamingQuery:
    """Publish a notification for each cart whose user has no cart adds or orders for ``gap``.

    Every record advances event time, so the notification does not wait for that user's next event.
    """
    job_name = "abandoned-carts"
    open_carts = Carry(
        app, job_name, "seq bigint, ts timestamp, user_id string, item_url string"
    )

    # Non-cart records keep only their timestamps, so they share one state row per minute.
    records = mask_irrelevant_payloads(app.records(), [ADD_TO_CART, ORDER_CONFIRMED])
    events = decode(records, FRAUD_FIELDS).select(
        "ts",
        "arrived_at",
        when(is_cart_step(), col("seq")).alias("seq"),
        when(is_cart_step(), col("user_id")).alias("user_id"),
        when(is_cart_add(), col("item_url")).alias("item_url"),
    )

    def process_batch(batch: MicroBatch) -> None:
        cart_steps = batch.rows.filter(col("seq").isNotNull()).drop("window")
        items = materialize(
            find_abandoned_items(union_by_name(cart_steps, open_carts.read(batch)), gap)
        )
        is_open = is_within_duration("ts", frontier(batch.rows), gap)
        notifications = (
            items.filter(~is_open)
            .groupBy(
                col("seq").alias("last_seq"), "user_id", col("ts").alias("last_ts")
            )
            .agg(count("*").alias("n_items"))
        )
        batch.send(notifications, target)
        open_carts.write(batch, items.filter(is_open))

    return app.start(job_name, settled(app, events), process_batch, drops_late=True)


def _daily_window() -> Column:
    return window("ts", to_interval_string(DAY))


def _event_date() -> Column:
    return utc_date(to_event_time("window.start")).alias("event_date")


def open_top_items_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "event_date date, item_rank int, item_url string, n_users bigint, n_adds bigint"
    )
    return KeyedTable(spark, path, schema, ["event_date", "item_rank"])


def start_top_items(
    app: StreamApp, table: KeyedTable, places: int = 10
) -> StreamingQuery:
    """Upsert each day's top items, ranked by the exact count of distinct users who added them.

    ``table`` comes from ``open_top_items_table``. Counts only increase, so each batch only needs to
    rank the previous top items and the items whose counts just changed.
    """
    watermarked_adds = app.watermarked(
        parse_cart_adds(app.records(), keep=["arrived_at"])
    )
    salt = pmod(F.hash("seq"), lit(_DEDUP_SALT_BUCKETS)).alias("salt")
    adds = watermarked_adds.select(_daily_window(), "item_url", "user_id", salt)
    distinct_adds = adds.dropDuplicates().drop("salt").dropDuplicates()
    counts = (
        union_by_name(distinct_adds.withColumn("is_first", lit(True)), adds)
        .groupBy("window", "item_url")
        .agg(
            count("is_first").alias("n_users"),
            count_if(col("is_first").isNull()).alias("n_adds"),
        )
        .select(_event_date(), "item_url", "n_users", "n_adds")
    )

    def process_batch(batch: MicroBatch) -> None:
        updated_dates = batch.rows.select("event_date").distinct()
        candidates = (
            union_by_name(batch.rows, table.read().join(updated_dates, "event_date"))
            .groupBy("event_date", "item_url")
            .agg(F.max("n_users").alias("n_users"), F.max("n_adds").alias("n_adds"))
        )
        table.upsert(top_items(candidates, places))

    return app.start("top-items", counts, process_batch, mode="update", drops_late=True)


def open_heavy_hitters_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "event_date date, n_day bigint, users array<struct<item: string, count: bigint>>"
    return KeyedTable(spark, path, schema, ["event_date"])


def heavy_users(table: KeyedTable) -> DataFrame:
    """Read the heavy hitters table, exploded to one row per day and user."""
    users = inline("users").alias("user_id", "n_estimate")
    return table.read().select("event_date", users, "n_day")


def start_heavy_hitters(
    app: StreamApp, table: KeyedTable, share: float = 0.01
) -> StreamingQuery:
    """Upsert the users who account for at least ``share`` of each day's records.

    ``table`` comes from ``open_heavy_hitters_table``. Each day's state is one fixed-size
    frequent-items sketch with a count error below ``share / 5`` of the day's records. There are
    therefore no false negatives, and no user below ``share / 2`` is reported.
    """
    top_users = approx_top_values(
        col("user_id"), math.ceil(2 / share), math.ceil(20 / share)
    )
    heavy_hitters = F.filter(
        "users", lambda user: user["count"] >= 0.75 * share * col("n_day")
    )
    daily_stats = (
        app.watermarked(app.events(["user_id"]).filter(is_non_empty("user_id")))
        .groupBy(_daily_window())
        .agg(count("*").alias("n_day"), top_users.alias("users"))
        .select(_event_date(), "n_day", heavy_hitters.alias("users"))
    )

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows)

    return app.start(
        "heavy-users", daily_stats, process_batch, mode="update", drops_late=True
    )
