"""Cart velocity fraud rule, its alerts, and metrics for rule tuning and capacity planning."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from tillstream.functions.events import (
    ADD_TO_CART,
    account_id,
    is_cart_add,
    json_message,
    is_non_empty,
)
from tillstream.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    period_start,
    shift_timestamp,
)
from tillstream.operators.ordered import (
    RunningMax,
    RunningSum,
    sessionize_by_gap,
    choose_event_block,
    with_running_aggregates,
    union_by_name,
)
from tillstream.operators.payloads import parse_events
from tillstream.operators.velocity import with_item_counts
from tillstream.sources.schemas import FRAUD_FIELDS

# Alert message text and default lookback window.
ALERT_TEXT = "potential fraud detected"
LOOKBACK = 5 * SECOND


@dataclass(frozen=True)
class CartRule:
    """Flag each cart add whose user added at least ``min_items`` distinct items within ``lookback``."""

    min_items: int
    lookback: timedelta = LOOKBACK

    def __post_init__(self):
        if self.min_items < 1 or self.lookback <= timedelta(0):
            raise ValueError(
                "a cart rule needs at least one item and a positive look-back"
            )

    def is_broken(self) -> Column:
        return col("n_items") >= self.min_items


def filter_cart_adds(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return events.filter(is_cart_add()).select(
        "seq", "ts", "user_id", "item_url", *keep
    )


def parse_cart_adds(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return filter_cart_adds(
        parse_events(records, FRAUD_FIELDS, named=[ADD_TO_CART], keep=keep), keep
    )


def find_alerts(cart_adds: DataFrame, rule: CartRule) -> DataFrame:
    """Return the cart adds that violate the rule, with their distinct item count ``n_items``."""
    return (
        with_item_counts(cart_adds, n_items=rule.lookback)
        .filter(rule.is_broken())
        .drop("item_url")
    )


def to_alert_messages(alerts: DataFrame) -> DataFrame:
    """Return the alerts with a JSON ``value`` column for publishing."""
    message = json_message("user_id", lit(ALERT_TEXT).alias("alert"))
    return alerts.select("seq", "ts", "user_id", "n_items", message.alias("value"))


def group_alerts_into_incidents(
    alerts: DataFrame, gap: timedelta = MINUTE
) -> DataFrame:
    """Sessionize each user's alerts into one row per incident, splitting on gaps longer than ``gap``."""
    return sessionize_by_gap(
        alerts,
        ["user_id"],
        gap,
        n_alerts=RunningSum(lit(1)),
        peak_items=RunningMax(col("n_items")),
    )


def find_orders_after_alerts(
    orders: DataFrame, alerts: DataFrame, window: timedelta
) -> DataFrame:
    """Return orders placed within ``window`` after an alert for the same user, with the alert count.

    ``alerts`` holds ``n_alerts`` per user and timestamp. Alerts are added to a running sum when
    raised and subtracted on expiry, because a join would pair every order of a high-volume user
    with every one of their alerts. These delta rows have a null ``seq``, so they sort before an
    order with the same timestamp.
    """
    alert_count = col("n_alerts")
    raised = struct("ts", alert_count.alias("change"))
    expired = struct(
        shift_timestamp("ts", window + MICROSECOND).alias("ts"),
        (-alert_count).alias("change"),
    )
    timeline = with_running_aggregates(
        union_by_name(orders, alerts.select("user_id", inline(array(raised, expired)))),
        ["user_id"],
        ["ts", "seq"],
        choose_event_block(union_by_name(orders, alerts)),
        n_alerts=RunningSum(col("change")),
        last_alert_ts=RunningMax(when(col("change") > 0, col("ts"))),
    )
    return timeline.filter(col("change").isNull() & (col("n_alerts") > 0)).drop(
        "change"
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the ``verdict`` and ``reviewed_at`` of each account's latest decided review."""
    latest_review = F.max(struct("reviewed_at", "review_id", "is_fraud")).alias("last")
    return (
        reviews.filter(is_non_empty("user_id") & col("is_fraud").isNotNull())
        .groupBy("user_id")
        .agg(latest_review)
        .select("user_id", col("last.is_fraud").alias("verdict"), "last.reviewed_at")
    )


def backtest(
    cart_adds: DataFrame, reviews: DataFrame, rules: Sequence[CartRule]
) -> DataFrame:
    """Evaluate all rules against the review verdicts in a single pass."""
    lookbacks = sorted({rule.lookback for rule in rules})
    count_cols = {
        lookback: f"items_{index}" for index, lookback in enumerate(lookbacks)
    }
    item_counts = with_item_counts(
        cart_adds, **{name: lookback for lookback, name in count_cols.items()}
    )
    alert_counts = (
        count_if(col(count_cols[rule.lookback]) >= rule.min_items) for rule in rules
    )
    users = (
        item_counts.groupBy("user_id")
        .agg(array(*alert_counts).alias("n_alerts"))
        .join(get_latest_verdicts(reviews), "user_id", "full")
    )

    def score_rule(index: int, rule: CartRule) -> Column:
        n_alerts = coalesce(col("n_alerts")[index], lit(0))
        verdict = col("verdict")
        return struct(
            lit(rule.lookback // SECOND).alias("lookback_seconds"),
            lit(rule.min_items).alias("min_items"),
            coalesce(F.sum(n_alerts), lit(0)).alias("n_alerts"),
            count_if(n_alerts > 0).alias("n_flagged"),
            count_if((n_alerts > 0) & verdict).alias("n_caught"),
            count_if((n_alerts > 0) & ~verdict).alias("n_false"),
            count_if((n_alerts == 0) & verdict).alias("n_missed"),
        )

    scores = array(*(score_rule(index, rule) for index, rule in enumerate(rules)))
    return users.agg(scores.alias("scores")).select(inline("scores"))


def compute_peaks_by_window_type(
    cart_adds: DataFrame, length: timedelta = LOOKBACK, slide: timedelta = SECOND
) -> DataFrame:
    """Return each user's peak distinct item count over tumbling, sliding and trailing windows."""
    tumbling = cart_adds.groupBy("user_id", period_start("ts", length).alias("ts")).agg(
        count_distinct("item_url").alias("peak_fixed")
    )
    # With timestamps truncated to the slide interval, the sliding and trailing peaks are equal.
    truncated_adds = cart_adds.withColumn("ts", period_start("ts", slide))
    sliding = with_item_counts(truncated_adds, peak_sliding=length - MICROSECOND)
    trailing = with_item_counts(cart_adds, peak_trailing=length)
    peaks = (
        F.max(name).alias(name)
        for name in ("peak_fixed", "peak_sliding", "peak_trailing")
    )
    return union_by_name(tumbling, sliding, trailing).groupBy("user_id").agg(*peaks)


def compute_tracker_sizes(
    cart_adds: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return hourly peak users and items left in tracker state, with eviction every ``lookback``."""
    last_sweep = period_start("ts", lookback)
    # A cart add survives the next eviction sweep, plus any sweep at exactly its own timestamp.
    sweeps = array(
        shift_timestamp(last_sweep, lookback), when(last_sweep == col("ts"), last_sweep)
    )
    return (
        cart_adds.select(explode(sweeps).alias("sweep"), "user_id", "item_url")
        .filter(col("sweep").isNotNull())
        .groupBy("sweep", "user_id")
        .agg(count_distinct("item_url").alias("n_entries"))
        .groupBy("sweep")
        .agg(count("*").alias("n_users"), F.sum("n_entries").alias("n_entries"))
        .groupBy(period_start("sweep", HOUR).alias("sweep_hour"))
        .agg(
            count("*").alias("n_sweeps"),
            F.max("n_users").alias("peak_users"),
            F.max("n_entries").alias("peak_entries"),
        )
    )


def count_alerts_by_profile(
    cart_adds: DataFrame, users: DataFrame, rule: CartRule
) -> DataFrame:
    """Count cart adds and alerts by country and browser family, aggregating per account before the join."""
    account_totals = (
        with_item_counts(cart_adds, n_items=rule.lookback)
        .groupBy(account_id().alias("id"))
        .agg(count("*").alias("adds"), count_if(rule.is_broken()).alias("alerts"))
    )
    agent_family = substring_index("web_user_agent", "/", 1).alias("agent_family")
    return (
        account_totals.join(users, "id")
        .groupBy("country_code", agent_family)
        .agg(
            F.sum("adds").alias("n_adds"),
            F.sum("alerts").alias("n_alerts"),
            count("*").alias("n_users"),
            count_if(col("alerts") > 0).alias("n_alerted_users"),
        )
    )
