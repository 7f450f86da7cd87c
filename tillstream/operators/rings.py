"""Detection of account pairs with similar cart activity, a sign of scripted fraud rings.

Both searches use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): accounts that share enough
items must share one of their rarer items. Candidates are generated only from those items, which
avoids pairing up all the users of a best-seller.
"""

from datetime import timedelta
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstream.functions.times import SECOND, period_index, shift_timestamp
from tillstream.operators.joins import LookupTable, tiled_join
from tillstream.operators.ordered import (
    RunningSum,
    with_running_aggregates,
    union_by_name,
)
from tillstream.workspace import materialize

# Tolerance for floating-point error that could push a product such as 0.7 * 10 above its true value.
_EPSILON = 1e-6

# MinHash values per LSH band. Two sets collide in a band with probability similarity ** _BAND_WIDTH.
_BAND_WIDTH = 5


def find_coordinated_pairs(
    cart_adds: DataFrame, min_items: int = 3, tolerance: timedelta = 5 * SECOND
) -> DataFrame:
    """Find user pairs who added at least ``min_items`` common items, each within ``tolerance``."""
    co_occurring_adds = materialize(_filter_co_occurring_adds(cart_adds, tolerance))
    hottest_items = LookupTable(
        _get_hottest_items(co_occurring_adds, min_items), "user_id"
    )
    eligible_adds = hottest_items.join(co_occurring_adds)

    prefix_adds = eligible_adds.filter(~array_contains("set_aside", col("item_url")))
    matches = tiled_join(
        prefix_adds,
        _build_presence_intervals(prefix_adds, tolerance),
        ["item_url", "period"],
        _is_partner_match(),
    )
    prefix_matches = materialize(_aggregate_by_pair_and_item(matches))

    # Any remaining match must be on an item excluded from one of the two users' prefixes.
    both_directions = array(
        struct(col("user_a").alias("user_id"), col("user_b").alias("partner")),
        struct(col("user_b").alias("user_id"), col("user_a").alias("partner")),
    )
    candidate_pairs = (
        prefix_matches.select("user_a", "user_b")
        .distinct()
        .select(inline(both_directions))
    )
    candidate_items = hottest_items.join(candidate_pairs).select(
        "user_id", "partner", explode("set_aside").alias("item_url")
    )
    return (
        union_by_name(
            prefix_matches,
            _aggregate_by_pair_and_item(
                _find_candidate_matches(candidate_items, co_occurring_adds, tolerance)
            ),
        )
        .groupBy("user_a", "user_b")
        .agg(
            count("*").alias("n_items"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .filter(col("n_items") >= min_items)
    )


def _explode_adjacent_periods() -> Column:
    return explode(sequence(col("period") - 1, col("period") + 1))


def _filter_co_occurring_adds(cart_adds: DataFrame, tolerance: timedelta) -> DataFrame:
    """Keep cart adds where another user added the same item in the same or an adjacent period."""
    distinct_adds = cart_adds.select("user_id", "item_url", "ts").distinct()
    bucketed_adds = distinct_adds.withColumn("period", period_index("ts", tolerance))
    period_stats = (
        bucketed_adds.withColumn("period", _explode_adjacent_periods())
        .groupBy("item_url", "period")
        .agg(
            count("*").alias("crowd"),
            (F.min("user_id") != F.max("user_id")).alias("shared"),
        )
    )
    return LookupTable(
        period_stats.filter("shared").drop("shared"), "item_url", "period"
    ).join(bucketed_adds)


def _get_hottest_items(co_occurring_adds: DataFrame, min_items: int) -> DataFrame:
    """Collect each user's ``min_items - 1`` hottest items as ``set_aside``.

    Users with fewer than ``min_items`` items are dropped.
    """
    item_weights = co_occurring_adds.groupBy("item_url").agg(
        F.sum(col("crowd") * 1.0).alias("weight")
    )
    user_items = LookupTable(item_weights, "item_url").join(
        co_occurring_adds.select("user_id", "item_url").distinct()
    )
    item_rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("weight"), "item_url")
    )
    top_items = collect_list(when(col("place") < min_items, col("item_url")))
    return (
        user_items.withColumn("place", item_rank)
        .filter(col("place") <= min_items)
        .groupBy("user_id")
        .agg(top_items.alias("set_aside"), count("*").alias("n_items"))
        .filter(col("n_items") == min_items)
        .drop("n_items")
    )


def _build_presence_intervals(cart_adds: DataFrame, tolerance: timedelta) -> DataFrame:
    """Build the match intervals for each ``partner`` and item, replicated to adjacent periods."""
    return (
        cart_adds.groupBy(col("user_id").alias("partner"), "item_url", "period")
        .agg(
            shift_timestamp(F.min("ts"), -tolerance).alias("since"),
            shift_timestamp(F.max("ts"), tolerance).alias("until"),
        )
        .withColumn("period", _explode_adjacent_periods())
    )


def _is_partner_match() -> Column:
    is_in_interval = col("ts").between(col("since"), col("until"))
    return is_in_interval & (col("user_id") != col("partner"))


def _find_candidate_matches(
    candidate_items: DataFrame, cart_adds: DataFrame, tolerance: timedelta
) -> DataFrame:
    """For each candidate pair and item, return either user's adds that match one by the other."""
    add_counts = LookupTable(
        cart_adds.groupBy("user_id", "item_url").count(), "user_id", "item_url"
    )
    both_directions = inline(
        array(
            struct("user_id", "partner"),
            struct(col("partner").alias("user_id"), col("user_id").alias("partner")),
        )
    )
    # Probe only the less active user's periods, so a hot user is not scanned once per partner.
    less_active_users = (
        add_counts.join(candidate_items.select("item_url", both_directions), "left")
        .groupBy("item_url", *_canonical_pair())
        .agg(F.min(struct("count", "user_id", "partner")).alias("quieter"))
        .select("item_url", "quieter.user_id", "quieter.partner")
    )
    probe_periods = (
        tiled_join(cart_adds, less_active_users, ["user_id", "item_url"])
        .withColumn("period", _explode_adjacent_periods())
        .select("item_url", "period", both_directions)
        .distinct()
    )
    presence_intervals = LookupTable(
        _build_presence_intervals(cart_adds, tolerance), "partner", "item_url", "period"
    )
    candidate_intervals = presence_intervals.join(materialize(probe_periods))
    return tiled_join(
        cart_adds,
        candidate_intervals,
        ["user_id", "item_url", "period"],
        _is_partner_match(),
    )


def _canonical_pair() -> tuple[Column, Column]:
    return (
        least("user_id", "partner").alias("user_a"),
        greatest("user_id", "partner").alias("user_b"),
    )


def _aggregate_by_pair_and_item(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_canonical_pair(), "item_url").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def find_similar_pairs(
    cart_adds: DataFrame,
    min_similarity: float = 0.75,
    min_size: int = 5,
    false_negative_rate: float = 0.001,
) -> DataFrame:
    """Find user pairs whose sets of added items have a Jaccard similarity >= ``min_similarity``.

    Candidates must share both a rare item and a MinHash LSH band, which limits their number even in
    a small catalog with no rare items. A pair exactly at the threshold is missed with probability
    ``false_negative_rate``, and more similar pairs far less often. All reported metrics are exact.
    """
    user_items = materialize(cart_adds.select("user_id", "item_url").distinct())
    set_sizes = user_items.groupBy("user_id").agg(count("*").alias("size"))
    item_sets = LookupTable(set_sizes.filter(col("size") >= min_size), "user_id").join(
        user_items
    )
    band_miss_probability = max(1 - min_similarity**_BAND_WIDTH, false_negative_rate)
    bands = _compute_minhash_bands(
        item_sets, ceil(log(false_negative_rate) / log(band_miss_probability))
    )
    blocking_keys = materialize(
        LookupTable(bands, "user_id")
        .join(materialize(_get_prefix_filter_items(item_sets, min_similarity)))
        .withColumn("band", explode("bands"))
        .select(xxhash64("item_url", "band").alias("mark"), "user_id", "size", "rest")
    )

    size_a, size_b = col("size_a"), col("size_b")
    min_overlap = (size_a + size_b) * (min_similarity / (1 + min_similarity)) - _EPSILON
    # Positional filter: if this is the rarest shared item, only it and later items can overlap.
    can_reach_min_overlap = least("rest_a", "rest_b") >= min_overlap
    candidate_pairs = tiled_join(
        blocking_keys.toDF("mark", "a", "size_a", "rest_a"),
        blocking_keys.toDF("mark", "b", "size_b", "rest_b"),
        ["mark"],
        (col("a") < col("b")) & can_reach_min_overlap,
    )
    candidate_pairs = candidate_pairs.select("a", "b", "size_a", "size_b").distinct()

    # Compute intersections with joins, so no item set is ever collected into an array.
    similarity = col("n_common") / (size_a + size_b - col("n_common"))
    return (
        tiled_join(user_items.toDF("a", "item_url"), candidate_pairs, ["a"])
        .join(user_items.toDF("b", "item_url"), ["b", "item_url"])
        .groupBy(col("a").alias("user_a"), col("b").alias("user_b"), "size_a", "size_b")
        .agg(count("*").alias("n_common"))
        .filter(similarity >= min_similarity)
        .select("user_a", "user_b", "n_common", similarity.alias("similarity"))
    )


def _compute_minhash_bands(item_sets: DataFrame, n_bands: int) -> DataFrame:
    """Compute each user's LSH ``bands``, each a hash of that band's MinHash values."""
    min_hashes = (
        F.min(xxhash64("item", "band", lit(seed))) for seed in range(_BAND_WIDTH)
    )
    band = explode(sequence(lit(1), lit(n_bands))).alias("band")
    return (
        item_sets.select("user_id", xxhash64("item_url").alias("item"), band)
        .groupBy("user_id", "band")
        .agg(xxhash64("band", *min_hashes).alias("hash"))
        .groupBy("user_id")
        .agg(collect_list("hash").alias("bands"))
    )


def _get_prefix_filter_items(item_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return each set's prefix: enough of its rarest items that any similar set must contain one."""
    item_popularity = LookupTable(
        item_sets.groupBy("item_url").agg(count("*").alias("n_users")), "item_url"
    )
    # Any consistent item ordering works. Items of equal frequency are hashed into 64 blocks.
    block = col("n_users") * 64 + pmod(xxhash64("item_url"), lit(64))
    ranked_items = with_running_aggregates(
        item_popularity.join(item_sets),
        ["user_id"],
        ["item_url"],
        block,
        n_rarer=RunningSum(lit(1), before=True),
    )
    n_remaining = col("size") - col("n_rarer")
    return ranked_items.filter(
        n_remaining >= col("size") * min_similarity - _EPSILON
    ).select("item_url", "user_id", "size", n_remaining.alias("rest"))
