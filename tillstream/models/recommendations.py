"""Item recommendations for each user, learned from cart adds.

An item's score is the higher of two signals. Association rules capture what other users added
around the same time as the user's items. Category popularity (``appeal``) weights an item's share
of a category by how many items the user added from it. A category (``shelf``) is either a section
of the shop or the whole catalog.

The result is the exact top-k by that score, without scoring any user against the full catalog, so
the cost scales with the number of cart adds.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillstream.functions.events import url_path
from tillstream.functions.times import is_within_duration
from tillstream.operators.browsing import SESSION_GAP
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import (
    RunningSum,
    choose_event_block,
    with_running_aggregates,
    union_by_name,
)
from tillstream.workspace import materialize

# A user's candidate ranks in a category are exploded in batches of this size, spread across tasks.
_RANK_BATCH_SIZE = 1000

# Decimal sums do not depend on summation order, so tied scores stay tied.
_DECIMAL_TYPE = "decimal(8, 7)"


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for mining association rules between items.

    Two of a user's adds are neighbors if they are within ``neighbor_places`` positions and one
    session ``gap`` of each other. A rule requires an item to account for at least
    ``min_confidence`` of another item's neighbors; 0 keeps every neighbor. ``doubt`` is a smoothing
    term added to the total count of an item or category, which downweights rare ones.
    """

    neighbor_places: int = 3
    gap: timedelta = SESSION_GAP
    min_confidence: float = 0.03
    doubt: int = 20


def recommend(
    cart_adds: DataFrame, top_k: int = 10, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return up to ``top_k`` highest-scoring items for each user, excluding items already added."""
    user_items = materialize(
        cart_adds.groupBy("user_id", "item_url").agg(F.min("ts").alias("ts"))
    )
    rule_matches = LookupTable(
        _mine_association_rules(user_items, thresholds), "item_url"
    ).join(user_items)
    rule_candidates = rule_matches.select(
        "user_id", col("neighbor").alias("item_url"), "confidence"
    )

    # A user's own items are unioned with the candidates only so that they can be filtered out.
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "item_url")
    score = greatest(F.sum("confidence").cast("double"), F.max("appeal"))
    return (
        union_by_name(
            rule_candidates,
            _top_items_by_category(user_items, top_k, thresholds.doubt),
            user_items,
        )
        .groupBy("user_id", "item_url")
        .agg(score.alias("score"), count("ts").alias("n_owned"))
        .filter(col("n_owned") == 0)
        .select(
            "user_id", row_number().over(rank_window).alias("item_rank"), "item_url"
        )
        .filter(col("item_rank") <= top_k)
    )


def _mine_association_rules(
    user_items: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Return the ``item_url`` and ``neighbor`` pairs whose ``confidence`` meets the threshold."""
    numbered_df = materialize(
        with_running_aggregates(
            user_items,
            ["user_id"],
            ["ts", "item_url"],
            choose_event_block(user_items),
            place=RunningSum(lit(1)),
        )
    )
    preceding_positions = sequence(
        col("place") - thresholds.neighbor_places, col("place") - 1
    )
    later_adds = numbered_df.select(
        "user_id",
        explode(preceding_positions).alias("place"),
        col("item_url").alias("neighbor"),
        col("ts").alias("later"),
    )
    forward_pair = struct("item_url", "neighbor")
    reverse_pair = struct(
        col("neighbor").alias("item_url"), col("item_url").alias("neighbor")
    )
    pair_counts = (
        numbered_df.join(later_adds, ["user_id", "place"])
        .filter(is_within_duration("ts", "later", thresholds.gap))
        .select(inline(array(forward_pair, reverse_pair)))
        .groupBy("item_url", "neighbor")
        .count()
    )
    shares = _with_smoothed_share(pair_counts, "item_url", thresholds.doubt)
    rules = shares.filter(col("share") >= thresholds.min_confidence)
    return rules.select(
        "item_url", "neighbor", col("share").cast(_DECIMAL_TYPE).alias("confidence")
    )


def _top_items_by_category(
    user_items: DataFrame, top_k: int, smoothing: int
) -> DataFrame:
    """Return the n + ``top_k`` most popular items of each category in which a user has n items.

    Each is scored by ``appeal``. At least ``top_k`` of them are new to the user, so no less popular
    item can reach the top-k.
    """
    categorized_df = user_items.select(
        "user_id", "item_url", _item_categories().alias("shelf")
    )
    popularity = _with_smoothed_share(
        categorized_df.groupBy("shelf", "item_url").count(), "shelf", smoothing
    )
    # Salt equally popular items across blocks to avoid skew, as most items may have a single user.
    block = -col("count") * 1024 + pmod(xxhash64("item_url"), lit(1024))
    ranked_df = with_running_aggregates(
        popularity, ["shelf"], ["item_url"], block, place=RunningSum(lit(1))
    )
    rank_lookup = LookupTable(ranked_df.drop("count"), "shelf", "place")

    max_rank = col("count") + top_k
    batch_starts = sequence(lit(1).cast("bigint"), max_rank, lit(_RANK_BATCH_SIZE))
    batch_ranks = sequence(
        "start", least(col("start") + _RANK_BATCH_SIZE - 1, max_rank)
    )
    candidate_ranks = (
        categorized_df.groupBy("user_id", "shelf")
        .count()
        .withColumn("start", explode(batch_starts))
        .repartition("user_id", "shelf", "start")
        .withColumn("place", explode(batch_ranks))
    )
    popularity_score = (col("count") * col("share")).alias("appeal")
    return rank_lookup.join(candidate_ranks).select(
        "user_id", "item_url", popularity_score
    )


def _item_categories() -> Column:
    """Explode an item into its section (URL path up to the last slash) and null (the whole catalog)."""
    section = regexp_extract(url_path("item_url"), r"(?s)\A.*/", 0)
    return explode(array(section, lit(None)))


def _with_smoothed_share(counts: DataFrame, key: str, smoothing: int) -> DataFrame:
    """Add ``share``, computed as ``count`` / (total for the key + ``smoothing``)."""
    counts = materialize(counts)
    totals = LookupTable(counts.groupBy(key).agg(F.sum("count").alias("total")), key)
    share = col("count") / (col("total") + smoothing)
    return totals.join(counts).withColumn("share", share).drop("total")
