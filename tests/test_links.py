"""Tests for graph and pair searches on worst-case inputs: long chains, hubs and hot items.

All accounts and email addresses are fictitious.
"""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql.functions import array, col, concat_ws, explode, greatest, lit

from tests import tapes
from tests.comparing import to_sorted_rows
from tests.tapes import add, order_event
from tillstream.operators.carts import get_cart_steps, find_item_pairs, with_cart_number
from tillstream.operators.fraud import filter_cart_adds
from tillstream.operators.links import (
    find_account_groups,
    address_links,
    compute_shortest_distances,
)
from tillstream.operators.rings import find_coordinated_pairs, find_similar_pairs


def build_address_links(spark, user_emails: list[tuple[str, str | None]]):
    orders = ((0, order_event(user, order_email=email)) for user, email in user_emails)
    return address_links(tapes.events(spark, orders))


def make_address_chain(users: list[str]) -> list[tuple[str, str]]:
    """Return (user, email) pairs in which each user shares an email address with the next."""
    return [
        (user, f"{users[0]}-{index + offset}@shop.example")
        for index, user in enumerate(users)
        for offset in (0, 1)
    ]


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    chain_users = random.Random(1).sample([f"c{i:03d}" for i in range(200)], 200)
    hub_users = [f"h{i:03d}" for i in range(300)]
    user_emails = [
        *make_address_chain(chain_users),
        *((user, "desk@shop.example") for user in hub_users),
    ]
    user_emails += [("x", "no at sign"), ("y", "no at sign"), ("z", None)]
    assert to_sorted_rows(
        find_account_groups(build_address_links(spark, user_emails))
    ) == [
        *((user, "c000", 200) for user in sorted(chain_users)),
        *((user, "h000", 300) for user in hub_users),
        *((user, user, 1) for user in "xyz"),
    ]


def test_shortest_distances_use_nearest_source_on_long_chain(spark):
    users = [f"u{i:03d}" for i in range(201)]
    cycle = [
        (f"r{n}", f"ring{(n + offset) % 3}@shop.example")
        for n in range(3)
        for offset in (0, 1)
    ]
    links_df = build_address_links(
        spark, [*make_address_chain(users), *cycle, ("apart", "apart@shop.example")]
    )
    sources_df = spark.createDataFrame(
        [("u000",), ("u200",), ("without orders",)], "user_id string"
    )
    assert to_sorted_rows(compute_shortest_distances(sources_df, links_df)) == [
        *(
            (user, min(n, 200 - n), "u000" if n <= 100 else "u200")
            for n, user in enumerate(users)
        ),
        ("without orders", 0, "without orders"),
    ]


def test_finds_similar_pairs_with_many_users_and_small_catalog(spark):
    rng = random.Random(0)
    users_by_subset = defaultdict(list)
    carts = {f"{user:05d}": sorted(rng.sample(range(60), 7)) for user in range(20_000)}
    # Two 7-item sets meet the Jaccard threshold if and only if they share at least 6 items.
    for user, cart in carts.items():
        for subset in combinations(cart, 6):
            users_by_subset[subset].append(user)
    expected = {
        pair for users in users_by_subset.values() for pair in combinations(users, 2)
    }
    rows = [
        {"user_id": user, "item_url": str(item)}
        for user in carts
        for item in carts[user]
    ]
    actual = to_sorted_rows(
        find_similar_pairs(spark.createDataFrame(pa.Table.from_pylist(rows)))
    )
    assert {row[:2] for row in actual} <= expected and len(actual) >= 0.98 * len(
        expected
    ) > 100


def make_flash_sale_events(spark, n_users: int):
    """Build simultaneous cart adds of two hot items and three user-specific items per user.

    Users 0 and 1 also share their three user-specific items.
    """
    user_id = col("id")
    user_items = (concat_ws("-", greatest(user_id, lit(1)), lit(n)) for n in range(3))
    return spark.range(n_users).select(
        lit(tapes.START).alias("ts"),
        user_id.cast("string").alias("user_id"),
        explode(array(lit("best"), lit("second"), *user_items)).alias("item_url"),
    )


def test_users_sharing_only_hot_items_are_not_paired(spark):
    adds_df = make_flash_sale_events(spark, 50_000)
    assert to_sorted_rows(find_coordinated_pairs(adds_df)) == [
        ("0", "1", 5, tapes.START, tapes.START)
    ]
    assert to_sorted_rows(find_similar_pairs(adds_df)) == [("0", "1", 5, 1.0)]


def test_similarity_threshold_is_inclusive(spark):
    items_by_user = {
        "six": "abcdef",
        "eight": "abcdefgh",
        "nine": "abcdefghi",
        "small": "abcd",
    }
    events = (
        (0, add(user, item)) for user, items in items_by_user.items() for item in items
    )
    pairs_df = find_similar_pairs(filter_cart_adds(tapes.events(spark, events)))
    assert to_sorted_rows(pairs_df) == [
        ("eight", "nine", 8, 8 / 9),
        ("eight", "six", 6, 0.75),
    ]


def test_large_cart_is_counted_without_pair_explosion(spark):
    large_cart = [(0, add("terminal", f"i{i}")) for i in range(50_000)]
    small_cart = [(0, add("shopper", "i1")), (1, add("shopper", "i2"))]
    pairs_df = find_item_pairs(
        with_cart_number(get_cart_steps(tapes.events(spark, large_cart + small_cart)))
    )
    assert to_sorted_rows(pairs_df) == [("i1", "i2", 2, 1.0)]
