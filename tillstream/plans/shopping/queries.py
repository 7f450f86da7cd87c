"""Session, cart, item and audience analytics, and shopper behavior models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.models import scoring
from tillstream.models.propensity import score_order_propensity
from tillstream.models.recommendations import recommend
from tillstream.models.segments import segment_shoppers
from tillstream.operators import audience, browsing, carts
from tillstream.operators.fraud import filter_cart_adds
from tillstream.sinks.folders import write_table
from tillstream.sources.shop import Shop
from tillstream.streaming import shopping as jobs
from tillstream.streaming.replay import Replay
from tillstream.workspace import new_temp_path

# Default train/test cutoff: models train on earlier events and are evaluated on the rest.
_DEFAULT_CUTOFF = datetime(2024, 1, 29, tzinfo=UTC)


def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream with a 30-minute inactivity gap.

    Returns one row per session with its entry channel and its cart add and order counts, which is
    the basis for most behavioral reports.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    table = replay.table("sessions")
    replay.play(lambda app: jobs.start_sessionization(app, table))
    return table.read(
        "user_id string, started_at timestamp, ended_at timestamp, "
        "n_events bigint, n_adds bigint, n_orders bigint, entry_channel string"
    )


def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a notification for each cart with no add or order for an hour.

    Notifications trigger reminders. Carts that have not timed out when the topic ends get none.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    notifications = replay.table("abandoned-carts")
    replay.play(lambda app: jobs.start_abandoned_cart_detection(app, notifications))
    return notifications.read(
        "last_seq bigint, user_id string, last_ts timestamp, n_items bigint"
    )


def top_cart_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each day's top ten items, ranked by the distinct users who added them to a cart.

    Ranking by distinct users prevents a single high-volume account from skewing the results.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive)
    table = jobs.open_top_items_table(spark, replay.path("top-items"))
    replay.play(lambda app: jobs.start_top_items(app, table))
    return table.read()


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and exits from each page.

    Shows where visitors drop off. Query strings and fragments are ignored, and a null ``to_page``
    means no further page view within 30 minutes.
    """
    return browsing.count_page_transitions(Shop(spark, data_dir).raw_history())


def items_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that co-occur in at least two carts, and compute their lift.

    A ``lift`` well above 1 suggests a bundle. An order or an hour without an add ends a cart.
    """
    cart_steps = carts.get_cart_steps(Shop(spark, data_dir).raw_history())
    return carts.find_item_pairs(carts.with_cart_number(cart_steps))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per day and over trailing 7-day and 28-day windows.

    Exact counts would shuffle each user 28 times; these take one pass and are within a few percent.
    """
    return audience.estimate_active_users(Shop(spark, data_dir).raw_history())


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their visit, browse, cart add and order activity.

    Use it to target one-time visitors, casual browsers and regular buyers separately.
    """
    return segment_shoppers(Shop(spark, data_dir).history("user_id", "event_name"))


def item_recommendations(
    spark: SparkSession, data_dir: str, cut: datetime = _DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new items per user, training on the cart adds before ``cut``.

    Recommendations are based on each user's cart history and fall back to the most popular items.
    """
    return recommend(
        filter_cart_adds(Shop(spark, data_dir).raw_history()).filter(col("ts") < cut)
    )


def order_propensity_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cut: datetime = _DEFAULT_CUTOFF,
) -> DataFrame:
    """Score each user's propensity to order in the two weeks from ``cut``, with the actual outcome.

    Used for campaign targeting. The scores and evaluation metrics are written to ``target``.
    """
    target = target or new_temp_path(spark, "order-propensity")
    events = Shop(spark, data_dir).history("user_id", "event_name", "channel")
    scores = write_table(score_order_propensity(events, cut), f"{target}/scores")
    scoring.evaluate_scores(scores, "order_score", "did_order").report(
        spark, f"{target}/quality.json"
    )
    return scores
