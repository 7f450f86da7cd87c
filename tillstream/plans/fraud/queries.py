"""Cart alerts, rule tuning, fraud ring detection, and model-based scoring.

For each cart add, the cart rule counts the distinct items the user added in the last five seconds.
The add raises an alert if that count, ``n_items``, is at least ``min_items``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit

from tillstream.functions.times import DAY, SECOND
from tillstream.models import scoring
from tillstream.models.fraud import FraudModel, aggregate_account_behavior, with_labels
from tillstream.models.outliers import score_account_outliers
from tillstream.operators import fraud, links, rings
from tillstream.operators.fraud import LOOKBACK, CartRule
from tillstream.operators.ordered import union_by_name
from tillstream.operators.velocity import with_item_counts
from tillstream.sinks.folders import SnapshotTable, write_table
from tillstream.sources.shop import Shop
from tillstream.streaming import fraud as jobs
from tillstream.streaming.replay import Replay
from tillstream.workspace import materialize, new_temp_path

_ALERT_SCHEMA = "seq bigint, ts timestamp, user_id string, n_items bigint"


def _load_stored_adds(shop: Shop) -> DataFrame:
    """Load stored cart adds with replay duplicates, which every operator here merges or ignores."""
    return fraud.filter_cart_adds(shop.raw_history())


def _load_address_links(shop: Shop) -> DataFrame:
    return links.address_links(shop.raw_history())


def fraud_alert_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Publish an alert for each add that reaches ``min_items`` distinct items in five seconds.

    Bots fill carts faster than people do. Adds are evaluated in event-time order, so the alerts do
    not depend on batching, delays or restarts.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    alerts = replay.table("fraud-detection")
    replay.play(lambda app: jobs.start_fraud_alerts(app, alerts, CartRule(min_items)))
    return alerts.read(f"{_ALERT_SCHEMA}, value string")


def fraud_prompt_alert_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Publish each cart alert as soon as the rule is met, without waiting for late records.

    Use this to stop a bot before it orders. Adds are evaluated by event time, so a backlog causes
    no false positives and a late add still counts toward its burst.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    alerts = replay.table("fraud-detection")
    replay.play(
        lambda app: jobs.start_low_latency_fraud_alerts(
            app, alerts, CartRule(min_items)
        )
    )
    return alerts.read("seq bigint, ts timestamp, user_id string, value string")


def fraud_alerts(spark: SparkSession, data_dir: str, min_items: int = 2) -> DataFrame:
    """Compute in batch the alerts that the stream is expected to publish for the topic.

    Use this to audit the stream and to find alerts missed on records beyond its allowed lateness.
    """
    adds = materialize(fraud.parse_cart_adds(Shop(spark, data_dir).records()))
    return fraud.to_alert_messages(fraud.find_alerts(adds, CartRule(min_items)))


def fraud_alert_cooldown_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Publish cart alerts, rate-limited to one per user in any ten-minute period.

    Otherwise a single bot would page an analyst on every add. The cooldown starts at the last
    published alert; suppressed alerts do not extend it.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    alerts = replay.table("fraud-detection")
    replay.play(
        lambda app: jobs.start_fraud_alerts_with_cooldown(
            app, alerts, CartRule(min_items)
        )
    )
    return alerts.read(_ALERT_SCHEMA)


def fraud_late_records_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Evaluate adds that arrived within ten minutes and route later ones to a separate sink.

    This trades completeness for timely alerts. No add is dropped: each gets the ``status`` 'alert',
    'clear' or 'late', and late adds are excluded from the item counts.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    sinks = {status: replay.table(status) for status in ("alert", "late", "clear")}
    replay.play(
        lambda app: jobs.start_on_time_fraud_alerts(
            app, sinks["alert"], CartRule(min_items), sinks["late"], sinks["clear"]
        )
    )
    schema = "seq bigint, user_id string, n_items bigint"
    return union_by_name(
        *(
            sink.read(schema).withColumn("status", lit(status))
            for status, sink in sinks.items()
        )
    )


def fraud_wall_clock_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Publish cart alerts based on processing time, each with its batch's processing timestamp.

    This variant has the lowest latency because it does not wait for late records. A replay is one
    large backlog whose adds all appear simultaneous, so it shows worst-case alerting after downtime.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    alerts = replay.table("fraud-detection")
    replay.play(
        lambda app: jobs.start_processing_time_fraud_alerts(
            app, alerts, CartRule(min_items)
        )
    )
    return alerts.read(f"{_ALERT_SCHEMA}, processed_at timestamp, value string")


def sliding_cart_windows_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Publish the five-second windows, sliding by one second, in which a user triggered the rule.

    Sliding windows catch bursts that tumbling windows would split. They emit one message per second
    of a burst, whereas the cart rule emits one per add.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    windows = replay.table("cart-windows")
    replay.play(
        lambda app: jobs.start_sliding_cart_windows(app, windows, CartRule(min_items))
    )
    return windows.read(
        "user_id string, window_start timestamp, window_end timestamp, "
        "n_items bigint, n_adds bigint"
    )


def orders_after_alert_stream(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Hold orders placed within 30 minutes after an alert for the same user.

    A flagged cart causes no loss until it is ordered. Each held order includes the number of
    matching alerts and the timestamp of the latest one.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    held_orders = replay.table("held-orders")
    replay.play(
        lambda app: jobs.start_order_holds(app, held_orders, CartRule(min_items))
    )
    return held_orders.read(
        "seq bigint, user_id string, order_id string, n_alerts bigint, last_alert_ts timestamp"
    )


def cart_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's distinct items in the last 5 seconds and 24 hours for each add in the topic.

    These are the raw counts behind the rule, for choosing a threshold or for use as model features.
    """
    adds = materialize(fraud.parse_cart_adds(Shop(spark, data_dir).records()))
    return with_item_counts(adds, n_items=LOOKBACK, n_items_24h=DAY).drop("item_url")


def cart_tracker_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly peak number of users and items in state, with eviction every five seconds.

    Use this to size the state of an alert job that does not wait for late records.
    """
    return fraud.compute_tracker_sizes(
        fraud.parse_cart_adds(Shop(spark, data_dir).records())
    )


def fraud_backfill_five_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill alerts for five items in five seconds over all stored events.

    This applies the strict rule to events that predate the stream. Rerunning it overwrites the
    entire previous output.
    """
    alerts = fraud.find_alerts(
        _load_stored_adds(Shop(spark, data_dir)), CartRule(min_items=5)
    )
    table = SnapshotTable(spark, target or new_temp_path(spark, "fraud-backfill"))
    table.replace(fraud.to_alert_messages(alerts))
    stored_alerts = table.read(f"{_ALERT_SCHEMA}, value string")
    return stored_alerts.withColumn("alert", get_json_object("value", "$.alert")).drop(
        "value"
    )


def fraud_incidents(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Sessionize alerts on stored events into incidents, using a one-minute inactivity gap.

    Analysts can then review each burst once, by duration and peak, instead of alert by alert.
    """
    adds = _load_stored_adds(Shop(spark, data_dir))
    return fraud.group_alerts_into_incidents(
        fraud.find_alerts(adds, CartRule(min_items))
    )


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives for 16 cart rule variants.

    Use this to tune the lookback and threshold. Each account is labeled with its latest analyst
    verdict.
    """
    shop = Shop(spark, data_dir)
    rules = [
        CartRule(min_items, seconds * SECOND)
        for seconds in (2, 5, 10, 60)
        for min_items in (2, 3, 4, 5)
    ]
    return fraud.backtest(_load_stored_adds(shop), shop.fraud_reviews(), rules)


def fraud_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak item counts across three five-second window types for each user with a burst.

    Shows what the cheaper window types miss: tumbling windows detect the least, windows sliding by
    one second detect more, and a trailing window at each add detects everything.
    """
    peaks = fraud.compute_peaks_by_window_type(_load_stored_adds(Shop(spark, data_dir)))
    return peaks.filter(col("peak_trailing") >= 2)


def fraud_by_country_and_agent(
    spark: SparkSession, data_dir: str, min_items: int = 2
) -> DataFrame:
    """Count cart adds, alerts and the associated accounts by country and browser family.

    Shows where alerts cluster and whether the rule is biased against any user segment.
    """
    shop = Shop(spark, data_dir)
    return fraud.count_alerts_by_profile(
        _load_stored_adds(shop), shop.users(), CartRule(min_items)
    )


def coordinated_cart_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that added three or more of the same items within seconds of each other.

    A bot that spreads its activity over many accounts keeps each one below the cart rule's
    threshold, but their adds remain synchronized.
    """
    return rings.find_coordinated_pairs(_load_stored_adds(Shop(spark, data_dir)))


def similar_cart_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs that added nearly the same items, regardless of timing.

    This catches accounts working through the same item list at different times. Each account must
    have at least five items, and the pair must have a Jaccard similarity of at least 0.75.
    """
    return rings.find_similar_pairs(_load_stored_adds(Shop(spark, data_dir)))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts and guests linked by shared order emails.

    Each group is most likely one buyer, a household or a fraud ring, and is best reviewed together.
    """
    return links.find_account_groups(_load_address_links(Shop(spark, data_dir)))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's distance to the nearest confirmed fraud, in shared order email hops.

    Use this to prioritize the review queue, nearest first. Unreachable accounts are excluded.
    """
    shop = Shop(spark, data_dir)
    confirmed_fraud = fraud.get_latest_verdicts(shop.fraud_reviews()).filter("verdict")
    return links.compute_shortest_distances(confirmed_fraud, _load_address_links(shop))


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: datetime = datetime(2024, 2, 19, tzinfo=UTC),
) -> DataFrame:
    """Train on verdicts before ``test_from``, score all accounts, and evaluate on later verdicts.

    The model also detects bots that are too slow to trigger the cart rule. The model, scores and
    evaluation metrics are saved under ``target``.
    """
    shop = Shop(spark, data_dir)
    target = target or new_temp_path(spark, "fraud-model")
    features = aggregate_account_behavior(shop.raw_history())
    accounts = materialize(with_labels(features, shop.fraud_reviews(), test_from))

    model = FraudModel.train(accounts)
    model.save(f"{target}/model")
    scores = model.score(accounts).select(
        "user_id", "verdict", "data_role", "fraud_score"
    )
    scores = write_table(scores, f"{target}/scores")
    test_scores = scores.filter(col("data_role") == "test")
    scoring.evaluate_scores(test_scores, "fraud_score", "verdict").report(
        spark, f"{target}/quality.json"
    )
    return scores


def unusual_behavior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account from its timing, items, channels and browser.

    Use this to find fraud patterns not yet covered by rules or labels. ``unusual_score`` is about 1
    at the boundary of normal behavior, and ``oddest_trait`` names the most anomalous feature.
    """
    shop = Shop(spark, data_dir)
    return score_account_outliers(shop.raw_history(), shop.users())
