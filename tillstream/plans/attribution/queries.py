"""First-visit attribution as streams and batches, other models beside it, and channel reports.

An order is credited to the channel of its user's first visit, if that visit came before it. Where
there is no such visit, or it names no channel, the order is 'organic'.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.functions.events import ORDER_CONFIRMED, VISIT, is_order, event_channel
from tillstream.operators import (
    attribution,
    audience,
    channel_counts,
    fraud,
    journeys,
    links,
    revenue,
)
from tillstream.operators.attribution import (
    STORED_FIELDS,
    first_visits,
    parse_orders,
    parse_visits,
)
from tillstream.operators.markov import compute_removal_effects
from tillstream.operators.order_book import AttributedOrderTable
from tillstream.operators.ordered import union_by_name
from tillstream.operators.payloads import parse_events
from tillstream.plans.loads import iter_weekly_loads
from tillstream.sources.schemas import ATTRIBUTION_FIELDS, build_string_schema
from tillstream.sources.shop import Shop
from tillstream.streaming.replay import Replay
from tillstream.workspace import new_temp_path

_STORED_SCHEMA = f"seq bigint, {build_string_schema(*STORED_FIELDS)}"
_VISIT_FIELDS = ("user_id", "event_name", "channel")


def _with_stored_flag(stored: DataFrame, rejected: DataFrame) -> DataFrame:
    return union_by_name(
        stored.withColumn("stored", lit(True)),
        rejected.withColumn("stored", lit(False)),
    )


def _attribute_stored_orders(shop: Shop) -> DataFrame:
    visits = first_visits(shop.raw_history())
    return attribution.attribute_orders(shop.history(*ATTRIBUTION_FIELDS), visits)


def _load_stored_and_recent_events(shop: Shop, *names: str) -> DataFrame:
    """Stored events with their copies, and those of the topic that have one of the names."""
    recent = parse_events(shop.records(), ATTRIBUTION_FIELDS, named=names)
    return union_by_name(
        shop.raw_history().withColumn("origin", lit("history")),
        recent.withColumn("origin", lit("topic")),
    )


def _load_completed_journeys(shop: Shop) -> DataFrame:
    return journeys.build_journey_steps(shop.raw_history(), completed_only=True)


def attributed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel that the stream owes each record, worked out as a batch.

    For auditing the stream, and for filling in the orders that came beyond its lateness.
    """
    records = Shop(spark, data_dir).records()
    visits = first_visits(parse_visits(records))
    orders = attribution.attribute_orders(parse_orders(records), visits)
    others = parse_events(records, ATTRIBUTION_FIELDS).filter(~is_order())
    return union_by_name(
        orders.withColumn("is_order", lit(True)),
        attribution.attribute_to_own_channel(others).withColumn("is_order", lit(False)),
    )


def order_attribution_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep one row per order through weekly loads, corrected as late records come in.

    Unlike the stream, this waits for nothing and has no limit on lateness. An order is stored at
    once, and rewritten if an earlier visit or confirmation turns up in a later load.
    """
    book = AttributedOrderTable(spark, target or new_temp_path(spark, "order-book"))
    for week, records in iter_weekly_loads(
        Shop(spark, data_dir).records(), "arrived_at"
    ):
        book.merge(records, week)
    return book.read()


def attribution_arrival_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's channel with events taken as they happened, and as they arrived.

    The orders where the two differ are what waiting for late records is worth.
    """
    records = Shop(spark, data_dir).records()
    return attribution.compare_with_arrival_order(
        parse_visits(records, keep=["arrived_at"]),
        parse_orders(records, keep=["arrived_at"]),
    )


def repeated_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders that the topic confirms more than once, and that attribution so credits again.

    ``kind`` says where to look: 'resent' is a sender's retry at one instant, 'reconfirmed' a later
    confirmation by the same user, and 'conflict' one order id under different users.
    """
    return attribution.find_duplicate_orders(
        parse_orders(Shop(spark, data_dir).records())
    )


def attribution_memory_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each channel's orders come within a day to four weeks of the first visit.

    For choosing how long the expiring attribution job remembers a visit. A short memory takes the
    credit from the channels whose users are slow to buy.
    """
    shop = Shop(spark, data_dir)
    events = shop.history("user_id", "event_name")
    visits = first_visits(shop.raw_history())
    return attribution.count_orders_by_attribution_window(
        events, visits, (1, 3, 7, 14, 28)
    )


def linked_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order under its own user's first channel, and under that of the linked accounts.

    A buyer who orders as a guest and then signs up looks like a new customer won by another
    channel. Shared order e-mails tell that they are one; a large ``group_size`` warns of an
    address that strangers share. Orders without a user are in no group.
    """
    shop = Shop(spark, data_dir)
    groups = links.find_account_groups(links.address_links(shop.raw_history()))
    events = shop.history("user_id", "event_name", "order_id")
    visits = first_visits(shop.raw_history())
    return attribution.compare_with_linked_accounts(events, visits, groups)


def first_touch_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel and time of each user's first stored visit, and their number of visits.

    A first visit without a channel makes its user organic for good. All visits without a user
    count as those of one.
    """
    visits = first_visits(Shop(spark, data_dir).history(*_VISIT_FIELDS))
    return visits.withColumnRenamed("first_channel", "marketing_channel")


def running_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event with its own channel, and its user's first as far as known by then.

    Any behavior can then be split by the channel that won the user, without looking ahead in time.
    """
    shop = Shop(spark, data_dir)
    events = shop.history(*_VISIT_FIELDS)
    stored = shop.raw_history()
    return attribution.with_first_channel(
        events, first_visits(stored), like=stored
    ).select(
        "seq",
        "user_id",
        "event_name",
        event_channel().alias("own_channel"),
        col("known_channel").alias("first_channel"),
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored order's first-visit channel beside its last marketing visit of the week before.

    The first visit favors the channels that find customers, the last those that close sales.
    """
    return attribution.attribute_first_and_last_touch(
        Shop(spark, data_dir).raw_history()
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per channel when each is shared among its visits: evenly, by position and by age.

    An order's visits are those since its user's last order. By position, the first and the last
    get two fifths each; by age, a visit's weight halves with every week before the order.
    """
    return journeys.compute_multi_touch_credit(
        _load_completed_journeys(Shop(spark, data_dir))
    )


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's worth as the share of first orders that would be lost without it.

    Unlike a fixed rule for sharing credit, this also learns from the users who never ordered.
    """
    return compute_removal_effects(
        journeys.build_journey_steps(Shop(spark, data_dir).raw_history())
    )


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequences of channels that led to orders, with their orders and users.

    Shows which channels work together. A path is never shortened, but repeats of a channel merge.
    """
    return journeys.count_channel_paths(_load_completed_journeys(Shop(spark, data_dir)))


def attribution_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed orders and buyers by channel, country and decade of birth, with subtotals.

    Shows whom each channel reaches. ``depth`` says how many of the three a row is grouped by, and
    so tells a subtotal from the orders of users without a profile.
    """
    shop = Shop(spark, data_dir)
    return attribution.count_orders_by_demographics(
        _attribute_stored_orders(shop), shop.users()
    )


def channel_orders_net_of_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's orders, split by whether their user ever added five items in five seconds.

    A channel that is paid by the order should not be paid for scripts.
    """
    shop = Shop(spark, data_dir)
    alerts = fraud.find_alerts(
        fraud.filter_cart_adds(shop.raw_history()), fraud.CartRule(min_items=5)
    )
    return attribution.count_orders_by_alert_status(
        _attribute_stored_orders(shop), alerts
    )


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each channel's orders were worth, net of refunds, against what the channel cost.

    For dividing the marketing budget. Orders of all time count once each, under their user's first
    visit. ``n_unvalued`` tells how many of them the books put no price on.
    """
    shop = Shop(spark, data_dir)
    events = _load_stored_and_recent_events(shop, VISIT, ORDER_CONFIRMED)
    return revenue.compute_channel_revenue(
        events, shop.order_values(), shop.channel_costs()
    )


def reconcile_orders_with_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order id with its first confirmation and its value in the books, or what it lacks.

    'unconfirmed' is money that attribution never sees, such as telephone orders; 'unbooked' and
    'unpriced' are orders without a value. Entries without an id share one row, so all cents add up.
    """
    shop = Shop(spark, data_dir)
    return revenue.reconcile(
        _load_stored_and_recent_events(shop, ORDER_CONFIRMED), shop.order_values()
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first channel, how many users went on to a cart and to an order, and how fast.

    Shows at which step a channel's users give up. A step counts only after the one before it.
    """
    return audience.compute_funnel(Shop(spark, data_dir).raw_history())


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users that a channel won in a week, how many were back and buying in later weeks.

    Tells the channels that bring lasting customers from those that bring one visit.
    """
    return audience.compute_cohort_retention(Shop(spark, data_dir).raw_history())


def channel_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of the joint and the common audience of every two channels.

    Two channels that reach the same users are paid twice for them.
    """
    return audience.estimate_channel_overlap(Shop(spark, data_dir).raw_history())
