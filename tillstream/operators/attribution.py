"""First-touch attribution of orders to marketing channels.

Only the first visit matters, so the as-of lookup is a minimum per user, which Spark partially
aggregates before the shuffle, followed by a join and a comparison. All rows with a null ``user_id``
are treated as one user.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
    year,
)

from tillstream.functions.events import (
    ORDER_CONFIRMED,
    ORGANIC,
    VISIT,
    account_id,
    has_event_name,
    is_order,
    is_visit,
    coalesce_to_organic,
    event_channel,
    is_non_empty,
)
from tillstream.functions.times import DAY, WEEK, floor_to_multiple, is_within_duration
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import (
    RunningLast,
    RunningMin,
    with_user_running_aggregates,
)
from tillstream.operators.payloads import parse_events
from tillstream.sinks.folders import KeyedTable
from tillstream.sources.schemas import ATTRIBUTION_FIELDS
from tillstream.workspace import materialize

# String columns of the attribution table.
STORED_FIELDS = ("user_id", "order_id", "marketing_channel")

FIRST_VISIT_SCHEMA = "user_id string, first_channel string, first_ts timestamp, first_seq bigint, origin string"


def parse_visits(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parse_events(records, ATTRIBUTION_FIELDS, named=[VISIT], keep=keep)


def parse_orders(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return parse_events(records, ATTRIBUTION_FIELDS, named=[ORDER_CONFIRMED], keep=keep)


def first_visit_struct(time_col: str = "ts") -> Column:
    """Build a ``(first_ts, first_seq, first_channel)`` struct whose minimum is the first visit."""
    return struct(
        col(time_col).alias("first_ts"),
        col("seq").alias("first_seq"),
        event_channel().alias("first_channel"),
    )


def _channel_as_of(time_col: str = "ts", visit: str = "") -> Column:
    """Return the first visit's channel, or null if it follows this row by ``time_col`` and seq."""
    first_ts = col(f"{visit}first_ts")
    first_seq = col(f"{visit}first_seq")
    has_visited = (first_ts < col(time_col)) | (
        (first_ts == col(time_col)) & (first_seq <= col("seq"))
    )
    return when(has_visited, col(f"{visit}first_channel"))


def first_visits(events: DataFrame, visit_event_name: str = VISIT) -> DataFrame:
    """Return ``first_channel``, ``first_ts``, ``first_seq`` and ``n_visits`` for each user."""
    return (
        events.filter(has_event_name(visit_event_name))
        .groupBy("user_id")
        .agg(F.min(first_visit_struct()).alias("visit"), count("*").alias("n_visits"))
        .select(
            "user_id",
            "visit.first_channel",
            "visit.first_ts",
            "visit.first_seq",
            "n_visits",
        )
    )


def open_first_visit_table(
    spark: SparkSession, path: str, prefer_history: bool = False
) -> KeyedTable:
    """Open the table of first visits, whose ``origin`` is 'history' or 'topic'.

    A visit replaces the stored one only if it is strictly earlier. With ``prefer_history``, a visit
    from the topic never replaces one from history.
    """
    sort_cols = ("first_ts", "first_seq")
    precedence_cols = (
        ("origin", *sort_cols) if prefer_history else (*sort_cols, "origin")
    )
    return KeyedTable(
        spark, path, FIRST_VISIT_SCHEMA, ["user_id"], least=precedence_cols
    )


def upsert_first_visits(table: KeyedTable, events: DataFrame) -> DataFrame:
    """Upsert visits from the topic and return the users whose first visit is now one of them."""
    new_visits = materialize(first_visits(events).withColumn("origin", lit("topic")))
    table.upsert(new_visits)
    return (
        table.read(keys_of=new_visits)
        .join(new_visits, "first_seq", "left_semi")
        .select("user_id")
    )


def with_first_channel(
    events: DataFrame,
    first_visits: DataFrame,
    like: DataFrame | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Left join each user's first visit and add ``known_channel``, its channel as of the event.

    If ``events`` is expensive to compute, pass a cheaper DataFrame with a similar key distribution
    as ``like`` for hot key detection.
    """
    joined = LookupTable(first_visits.drop("n_visits"), "user_id").join(
        events, "left", like=like
    )
    return joined.withColumn("known_channel", _channel_as_of(time_col))


def attribute_orders(events: DataFrame, first_visits: DataFrame) -> DataFrame:
    """Attribute each order in ``events`` to the channel of its user's first visit.

    An order is organic if its user has no visit, or if the first visit came after the order.
    """
    orders = with_first_channel(events.filter(is_order()), first_visits)
    attributed = orders.withColumn(
        "marketing_channel", coalesce_to_organic("known_channel")
    )
    return attributed.select("seq", "ts", *STORED_FIELDS)


def attribute_to_own_channel(events: DataFrame) -> DataFrame:
    """Attribute each event to its own channel, defaulting to organic."""
    attributed = events.withColumn("marketing_channel", event_channel())
    return attributed.select("seq", "ts", *STORED_FIELDS)


def compare_with_arrival_order(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Attribute each order by event time and by ``arrived_at``, and flag any mismatch."""
    first_visits = visits.groupBy("user_id").agg(
        F.min(first_visit_struct()).alias("sent"),
        F.min(first_visit_struct("arrived_at")).alias("arrived"),
    )
    joined = LookupTable(first_visits, "user_id").join(orders, "left")
    channels = joined.select(
        "seq",
        "user_id",
        "order_id",
        coalesce_to_organic(_channel_as_of("ts", "sent.")).alias("event_time_channel"),
        coalesce_to_organic(_channel_as_of("arrived_at", "arrived.")).alias(
            "arrival_channel"
        ),
    )
    return channels.withColumn(
        "differs", col("event_time_channel") != col("arrival_channel")
    )


def compare_with_linked_accounts(
    events: DataFrame, first_visits: DataFrame, account_groups: DataFrame
) -> DataFrame:
    """Attribute each order by its user's first visit and by the first visit in that user's group.

    An order without a user belongs to no group, so both channels are the same.
    """
    members = materialize(
        account_groups.join(first_visits.drop("n_visits"), "user_id", "full")
    )
    user_visit = struct("first_ts", "first_seq", "first_channel")
    visits_by_group = members.dropna(subset=["group_id", "first_seq"]).groupBy(
        "group_id"
    )
    user_and_group_visits = (
        LookupTable(visits_by_group.agg(F.min(user_visit).alias("shared")), "group_id")
        .join(members, "left")
        .withColumn("shared", coalesce("shared", user_visit))
    )
    orders = LookupTable(user_and_group_visits, "user_id").join(
        events.filter(is_order()), "left"
    )
    return orders.select(
        "seq",
        "user_id",
        "order_id",
        "group_id",
        "group_size",
        coalesce_to_organic(_channel_as_of()).alias("account_channel"),
        coalesce_to_organic(_channel_as_of(visit="shared.")).alias("group_channel"),
    )


def count_orders_by_attribution_window(
    events: DataFrame, first_visits: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Count orders after a first visit per channel, overall and within each attribution window."""

    def count_within_window(days: int) -> Column:
        n_within = count_if(is_within_duration("first_ts", "ts", days * DAY))
        return struct(lit(days).alias("memory_days"), n_within.alias("n_within"))

    orders = with_first_channel(events.filter(is_order()), first_visits)
    return (
        orders.filter(col("known_channel").isNotNull())
        .groupBy(col("known_channel").alias("marketing_channel"))
        .agg(
            count("*").alias("n"),
            array(*map(count_within_window, window_days)).alias("counts"),
        )
        .select("marketing_channel", inline("counts"), col("n").alias("n_orders"))
    )


def find_duplicate_orders(confirmations: DataFrame) -> DataFrame:
    """Return the order ids confirmed more than once, with the ``kind`` of duplicate."""
    user = struct("user_id")
    kind = (
        when(F.min(user) != F.max(user), "conflict")
        .when(F.min("ts") != F.max("ts"), "reconfirmed")
        .otherwise("resent")
    )
    return (
        confirmations.filter(is_non_empty("order_id"))
        .groupBy("order_id")
        .agg(
            kind.alias("kind"),
            count("*").alias("n_confirmations"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .filter(col("n_confirmations") > 1)
    )


def attribute_first_and_last_touch(
    events: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Attribute each order to the first visit and to the last non-organic visit in ``lookback``."""
    visit = when(is_visit(), struct("ts", "seq", event_channel().alias("channel")))
    timeline = with_user_running_aggregates(
        events.filter(is_visit() | is_order()).select("seq", "ts", *ATTRIBUTION_FIELDS),
        first=RunningMin(visit),
        touch=RunningLast(when(event_channel() != ORGANIC, visit)),
    )
    last_touch = when(is_within_duration("touch.ts", "ts", lookback), col("touch"))
    return timeline.filter(is_order()).select(
        "seq",
        "user_id",
        "order_id",
        coalesce_to_organic("first.channel").alias("first_channel"),
        coalesce_to_organic(last_touch["channel"]).alias("last_channel"),
        last_touch["seq"].alias("last_seq"),
    )


def count_orders_by_demographics(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Count attributed orders and buyers by channel, country and birth decade, with subtotals."""
    dimensions = ("marketing_channel", "country_code", "birth_decade")
    depth = len(dimensions) - sum(grouping(dimension) for dimension in dimensions)
    return (
        orders.groupBy("marketing_channel", account_id().alias("account"))
        .agg(count("*").alias("orders"))
        .join(users, col("account") == col("id"), "left")
        .withColumn("birth_decade", floor_to_multiple(year("birthdate"), 10))
        .rollup(*dimensions)
        .agg(
            depth.alias("depth"),
            F.sum("orders").alias("n_orders"),
            count_distinct("id").alias("n_buyers"),
        )
        .select("depth", *dimensions, "n_orders", "n_buyers")
    )


def count_orders_by_alert_status(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count attributed orders per channel for users with and without an alert."""
    flagged_users = alerts.select("user_id", lit(True).alias("is_suspect")).distinct()
    return (
        orders.groupBy("marketing_channel", "user_id")
        .agg(count("*").alias("orders"))
        .join(flagged_users, "user_id", "left")
        .groupBy("marketing_channel")
        .agg(
            F.sum("orders").alias("n_orders"),
            F.sum(when(col("is_suspect"), col("orders")).otherwise(0)).alias(
                "n_suspect"
            ),
        )
        .withColumn("n_clean", col("n_orders") - col("n_suspect"))
        .withColumn("suspect_share", col("n_suspect") / col("n_orders"))
    )
