"""Cart analysis. A cart is a run of a user's add-to-cart events, ended by an order or inactivity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    row_number,
    sequence,
    struct,
    when,
)

from tillstream.functions.events import is_cart_add, is_order, is_non_empty
from tillstream.functions.times import HOUR, period_index
from tillstream.operators.joins import LookupTable, tiled_join
from tillstream.operators.ordered import (
    RunningMax,
    RunningSum,
    sessionize_by_gap,
    choose_event_block,
    with_running_aggregates,
    union_by_name,
)
from tillstream.workspace import materialize

# Inactivity longer than this between two add-to-cart events starts a new cart.
CART_GAP = HOUR


def is_cart_step() -> Column:
    return is_cart_add() | (is_order() & is_non_empty("user_id"))


def get_cart_steps(events: DataFrame) -> DataFrame:
    """Return identified users' add-to-cart and order events. Orders have a null ``item_url``."""
    item_url = when(is_cart_add(), col("item_url")).alias("item_url")
    return events.filter(is_cart_step()).select("seq", "ts", "user_id", item_url)


def with_cart_number(steps: DataFrame, gap: timedelta = CART_GAP) -> DataFrame:
    """Number each user's carts as ``cart_no``. An order is the last step of the preceding cart.

    Duplicate steps need no extra shuffle to remove them: they only leave gaps in the numbering.
    """
    session_starts = sessionize_by_gap(steps, ["user_id"], gap).select(
        "user_id", col("started_at").alias("ts")
    )
    # Orders and session starts both have a null item, and both mark a cart boundary.
    is_cart_boundary = col("item_url").isNull().cast("int")
    block = choose_event_block(steps)
    numbered = with_running_aggregates(
        union_by_name(steps.distinct() if block is None else steps, session_starts),
        ["user_id"],
        ["ts", "seq"],
        block,
        cart_no=RunningSum(is_cart_boundary, before=True),
    )
    return numbered.filter(col("seq").isNotNull())


def find_abandoned_items(steps: DataFrame, gap: timedelta = CART_GAP) -> DataFrame:
    """Return the items of each abandoned cart, with the ``ts`` and ``seq`` of the cart's last add.

    An abandoned cart holds everything added in a session after that session's last order, if any.
    No two sessions of a user share a period of length ``gap``, so user and period form the join key.
    """
    sort_key = struct("ts", "seq")
    is_add = col("item_url").isNotNull()
    sessions = sessionize_by_gap(
        steps,
        ["user_id"],
        gap,
        last=RunningMax(sort_key),
        order=RunningMax(when(~is_add, sort_key)),
    )
    periods = explode(
        sequence(period_index("started_at", gap), period_index("ended_at", gap))
    )
    abandoned_sessions = sessions.filter(~col("last").eqNullSafe(col("order"))).select(
        "user_id", periods.alias("period"), "last", "order"
    )
    cart_adds = steps.filter(is_add).withColumn("period", period_index("ts", gap))
    is_after_last_order = col("order").isNull() | (sort_key > col("order"))
    abandoned_items = LookupTable(abandoned_sessions, "user_id", "period").join(
        cart_adds, where=is_after_last_order
    )
    return abandoned_items.select(
        "last.seq", "last.ts", "user_id", "item_url"
    ).distinct()


def find_item_pairs(numbered_steps: DataFrame) -> DataFrame:
    """Return the item pairs that co-occur in at least two carts, with their cart count and lift.

    Each item's largest cart is excluded from the self-join, so a single huge cart is never expanded
    into pairs. Every pair is still found, because the smaller of two shared carts is not the largest
    for either item. Two items can share at most one excluded cart, which is looked up afterwards.
    """
    cart = struct("user_id", "cart_no").alias("cart")
    cart_items = materialize(
        numbered_steps.filter(is_non_empty("item_url"))
        .select(cart, "item_url")
        .distinct()
    )
    cart_sizes = LookupTable(
        cart_items.groupBy("cart").agg(count("*").alias("size")), "cart"
    )
    item_stats = LookupTable(
        cart_sizes.join(cart_items)
        .groupBy("item_url")
        .agg(
            count("*").alias("n_carts"), F.max(struct("size", "cart")).alias("largest")
        ),
        "item_url",
    )
    pruned_cart_items = item_stats.join(cart_items).filter(
        col("cart") != col("largest.cart")
    )
    item = struct("item_url", "n_carts", "largest")
    candidate_pairs = (
        tiled_join(
            pruned_cart_items.select("cart", item.alias("a")),
            pruned_cart_items.select("cart", item.alias("b")),
            ["cart"],
            col("a.item_url") < col("b.item_url"),
        )
        .groupBy("a", "b")
        .agg(count("*").alias("n_found"))
    )

    smaller_excluded_cart = least("a.largest", "b.largest")["cart"]
    other_item = when(col("a.largest") < col("b.largest"), col("b.item_url")).otherwise(
        col("a.item_url")
    )
    shares_excluded_cart = [
        col("cart") == smaller_excluded_cart,
        col("item_url") == other_item,
    ]
    n_shared = col("n_found") + col("cart").isNotNull().cast("int")
    lift = (
        n_shared.cast("double")
        * cart_sizes.table.count()
        / col("a.n_carts")
        / col("b.n_carts")
    )
    return (
        candidate_pairs.join(cart_items, shares_excluded_cart, "left")
        .filter(n_shared >= 2)
        .select(
            col("a.item_url").alias("item_a"),
            col("b.item_url").alias("item_b"),
            n_shared.alias("n_carts"),
            lift.alias("lift"),
        )
    )


def top_items(counts: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top items by ``n_users``. Spark applies the limit before the shuffle."""
    rank_window = Window.partitionBy("event_date").orderBy(desc("n_users"), "item_url")
    ranked = counts.withColumn("item_rank", row_number().over(rank_window))
    return ranked.filter(col("item_rank") <= top_n)
