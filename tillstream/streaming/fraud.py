"""Streaming fraud jobs that detect users adding distinct items to the cart at bot-like rates."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.events import ADD_TO_CART, ORDER_CONFIRMED, is_order
from tillstream.functions.times import MINUTE, SECOND, is_within_duration
from tillstream.operators.carts import is_cart_step
from tillstream.operators.fraud import (
    CartRule,
    to_alert_messages,
    filter_cart_adds,
    find_orders_after_alerts,
    parse_cart_adds,
)
from tillstream.operators.ordered import (
    RunningSum,
    choose_event_block,
    with_running_aggregates,
    union_by_name,
)
from tillstream.operators.spacing import throttle_events
from tillstream.operators.velocity import (
    count_in_sliding_windows,
    count_sliced_adds,
    is_overlap_row,
    overlapping_slices,
)
from tillstream.sinks import Sink
from tillstream.sources.schemas import FRAUD_FIELDS
from tillstream.streaming.app import MicroBatch, StreamApp
from tillstream.streaming.event_time import (
    Carry,
    frontier,
    settled,
    time_of,
    with_neighbors,
)
from tillstream.workspace import has_rows, materialize


def _read_cart_adds(app: StreamApp) -> DataFrame:
    return parse_cart_adds(app.records(), keep=["arrived_at"])


def _get_finalized_slices(
    app: StreamApp, events: DataFrame, rule: CartRule
) -> DataFrame:
    return settled(app, events, overlapping_slices(rule.lookback))


def _count_cart_adds(slices: DataFrame, rule: CartRule) -> DataFrame:
    return count_sliced_adds(slices, rule.lookback).select(
        "seq", "ts", "user_id", "n_items"
    )


def _detect_fraud_alerts(slices: DataFrame, rule: CartRule) -> DataFrame:
    return _count_cart_adds(slices, rule).filter(rule.is_broken())


def start_fraud_alerts(app: StreamApp, target: Sink, rule: CartRule) -> StreamingQuery:
    """Publish an alert for every cart add that violates the rule, evaluated in event time.

    Each add is buffered in the state store until its time slice is finalized, and is evicted once
    it can no longer fall within another add's lookback window.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.send(to_alert_messages(_detect_fraud_alerts(batch.rows, rule)), target)

    return app.start(
        "fraud",
        _get_finalized_slices(app, _read_cart_adds(app), rule),
        process_batch,
        drops_late=True,
    )


def start_low_latency_fraud_alerts(
    app: StreamApp, target: Sink, rule: CartRule, lanes: int = 4
) -> StreamingQuery:
    """Alert once per cart add, in the first batch that shows it violates the rule in event time.

    Later records can only increase a count, so alerting early never causes a false positive. Adds
    stay in state for the full watermark delay, so this eventually flags the same adds as
    ``start_fraud_alerts``; ``n_items`` is the count at alert time. Increase ``lanes`` if a single
    account sends more adds in 30 seconds than that many tasks can hold.
    """

    def process_batch(batch: MicroBatch) -> None:
        alerts = _detect_fraud_alerts(batch.rows, rule)
        previous_adds = batch.rows.filter(~col("is_new"))
        if has_rows(previous_adds):
            alerts = alerts.join(
                _detect_fraud_alerts(previous_adds, rule), "seq", "left_anti"
            )
        batch.send(to_alert_messages(alerts), target)

    cart_adds = with_neighbors(
        app, _read_cart_adds(app), overlapping_slices(rule.lookback), lanes
    )
    return app.start(
        "fraud-prompt", cart_adds, process_batch, mode="update", drops_late=True
    )


def start_fraud_alerts_with_cooldown(
    app: StreamApp, target: Sink, rule: CartRule, cooldown: timedelta = 10 * MINUTE
) -> StreamingQuery:
    """Publish fraud alerts, throttled so that each user's alerts are at least ``cooldown`` apart."""
    job_name = "fraud-cooldown"
    cooldown_state = Carry(app, job_name, "user_id string, ts timestamp")

    def process_batch(batch: MicroBatch) -> None:
        candidates = materialize(
            union_by_name(
                _detect_fraud_alerts(batch.rows, rule), cooldown_state.read(batch)
            )
        )
        throttled = materialize(throttle_events(candidates, cooldown))
        batch.send(to_alert_messages(throttled.filter(col("seq").isNotNull())), target)
        active_cooldowns = throttled.filter(
            is_within_duration("ts", frontier(batch.rows), cooldown)
        )
        cooldown_state.write(batch, active_cooldowns.select("user_id", "ts"))

    return app.start(
        job_name,
        _get_finalized_slices(app, _read_cart_adds(app), rule),
        process_batch,
        drops_late=True,
    )


def start_on_time_fraud_alerts(
    app: StreamApp,
    target: Sink,
    rule: CartRule,
    late_sink: Sink,
    cleared_sink: Sink | None = None,
    allowance: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Evaluate cart adds that arrived within ``allowance`` and route the rest to ``late_sink``.

    Late adds bypass the watermark, so the application's lateness only needs to cover the allowance
    and the lag between partitions. ``cleared_sink`` receives on-time adds that raised no alert.
    """
    cart_adds = _read_cart_adds(app)
    is_on_time = is_within_duration("ts", "arrived_at", allowance)
    app_with_allowance = replace(app, lateness=max(app.lateness, allowance))
    slices = _get_finalized_slices(
        app_with_allowance, cart_adds.filter(is_on_time), rule
    )

    def process_batch(batch: MicroBatch) -> None:
        has_window = col("window").isNotNull()
        late_adds = batch.rows.filter(~has_window)
        on_time_adds = batch.rows.filter(has_window)
        if has_rows(late_adds):
            batch.send(late_adds.drop("window"), late_sink)
        if has_rows(on_time_adds):
            item_counts = materialize(_count_cart_adds(on_time_adds, rule))
            batch.send(to_alert_messages(item_counts.filter(rule.is_broken())), target)
            if cleared_sink is not None:
                batch.send(item_counts.filter(~rule.is_broken()), cleared_sink)

    stream_df = union_by_name(slices, cart_adds.filter(~is_on_time))
    return app.start("fraud-timely", stream_df, process_batch, drops_late=True)


def start_sliding_cart_windows(
    app: StreamApp, target: Sink, rule: CartRule, slide: timedelta = SECOND
) -> StreamingQuery:
    """Publish each sliding window in which a user violated the rule once, then evict its state."""

    def process_batch(batch: MicroBatch) -> None:
        windows = count_in_sliding_windows(batch.rows, rule.lookback, slide)
        batch.send(windows.filter(rule.is_broken()), target)

    slices = _get_finalized_slices(app, _read_cart_adds(app), rule)
    return app.start("cart-windows", slices, process_batch, drops_late=True)


def start_order_holds(
    app: StreamApp, review_sink: Sink, rule: CartRule, span: timedelta = 30 * MINUTE
) -> StreamingQuery:
    """Write orders placed at most ``span`` after an alert for the same user to ``review_sink``."""
    job_name = "hold-orders"
    alert_state = Carry(app, job_name, "user_id string, ts timestamp, n_alerts bigint")
    events = app.events(
        (*FRAUD_FIELDS, "order_id"), named=[ADD_TO_CART, ORDER_CONFIRMED]
    )

    def process_batch(batch: MicroBatch) -> None:
        new_alerts = _detect_fraud_alerts(
            filter_cart_adds(batch.rows, keep=["window"]), rule
        )
        alert_counts = new_alerts.groupBy("user_id", "ts").agg(
            count("*").alias("n_alerts")
        )
        alerts = materialize(union_by_name(alert_counts, alert_state.read(batch)))
        orders = batch.rows.filter(is_order() & ~is_overlap_row(rule.lookback)).select(
            "seq", "ts", "user_id", "order_id"
        )
        batch.send(find_orders_after_alerts(orders, alerts, span), review_sink)
        alert_state.write(
            batch, alerts.filter(is_within_duration("ts", frontier(batch.rows), span))
        )

    slices = _get_finalized_slices(app, events.filter(is_cart_step()), rule)
    return app.start(job_name, slices, process_batch, drops_late=True)


def start_processing_time_fraud_alerts(
    app: StreamApp, target: Sink, rule: CartRule
) -> StreamingQuery:
    """Alert in the batch that reads a cart add, using the batch start time as the add's time.

    This does not wait for late records, but results depend on batch boundaries: all adds in a
    backlog appear simultaneous. Spark checkpoints each batch's timestamp, so a replayed batch
    produces the same alerts.
    """
    job_name = "fraud-wall-clock"
    item_state = Carry(
        app, job_name, "user_id string, item_url string, seen_at timestamp"
    )
    cart_adds = parse_cart_adds(app.records()).withColumn(
        "seen_at", current_timestamp()
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_time = time_of(batch.rows, F.max("seen_at"))
        recent_items = item_state.read(batch).filter(
            is_within_duration("seen_at", batch_time, rule.lookback)
        )
        # Items from state have a null ts and seq, so they sort before every add in this batch.
        items = materialize(
            union_by_name(batch.rows, recent_items)
            .groupBy("user_id", "item_url")
            .agg(
                F.max("seen_at").alias("seen_at"),
                F.min(struct("ts", "seq")).alias("first"),
            )
        )
        is_cart_add = col("new_item").isNull()
        item_counts = with_running_aggregates(
            union_by_name(
                batch.rows, items.select("user_id", "first.*", lit(1).alias("new_item"))
            ),
            ["user_id"],
            ["ts", "seq", is_cart_add],
            choose_event_block(batch.rows),
            n_items=RunningSum(col("new_item")),
        )
        alerts = to_alert_messages(item_counts.filter(is_cart_add & rule.is_broken()))
        batch.send(alerts.withColumn("processed_at", batch_time), target)
        item_state.write(batch, items.drop("first"))

    return app.start(job_name, cart_adds, process_batch)
