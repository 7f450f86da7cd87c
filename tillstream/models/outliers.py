"""Unsupervised outlier scores for accounts, requiring no rules or labels.

Each feature (the ``trait`` column) is an average over a subset of an account's events. Its absolute
deviation from the median account is shrunk towards zero when there are few observations, then
scaled by the 90th percentile of that deviation. Using medians and quantiles prevents outliers and
very active accounts from skewing the baseline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    log,
    map_from_arrays,
    max_by,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    when,
)

from tillstream.functions.events import (
    ADD_TO_CART,
    account_id,
    is_cart_add,
    has_event_name,
    is_order,
    is_visit,
    event_channel,
    is_non_empty,
)
from tillstream.functions.times import HOUR, period_index
from tillstream.models.fraud import with_log_pause
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import union_by_name
from tillstream.sources.schemas import FRAUD_FIELDS
from tillstream.workspace import materialize, compute_aggregates

FEATURE_GROUPS = {
    "timing": ("add_pace", "hour_rarity"),
    "item": ("add_share", "order_share", "item_rarity"),
    "channel": ("channel_rarity",),
    "profile": ("agent_rarity",),
}

# Number of observations of a feature at which an account's deviation gets half weight.
_SMOOTHING = 5

# Lower bound on the deviation scale, for features with almost no variation across accounts.
_MIN_SCALE = 0.02


def score_account_outliers(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return each identified user's per-group and overall outlier scores and most anomalous feature."""
    user_events = events.filter(is_non_empty("user_id")).select(
        "seq", "ts", *FRAUD_FIELDS, "channel"
    )
    feature_names = [name for group in FEATURE_GROUPS.values() for name in group]
    feature = col("trait")
    total = col("total")
    n = col("n")

    features_df = materialize(
        union_by_name(
            _behavior_features(user_events),
            _rarity_features(user_events.distinct(), users),
        )
    )

    def quantile_by_feature(value: Column, probability: float) -> Column:
        quantiles = {
            name: percentile_approx(when(feature == name, value), probability)
            for name in feature_names
        }
        literals = (
            lit(quantile).cast("double")
            for quantile in compute_aggregates(features_df, **quantiles)
        )
        return map_from_arrays(lit(feature_names), array(*literals))[feature]

    deviation = F.abs(total - n * quantile_by_feature(total / n, 0.5)) / (
        n + _SMOOTHING
    )
    scaled_deviation = deviation / greatest(
        quantile_by_feature(deviation, 0.9), lit(_MIN_SCALE)
    )

    def rms_score(names: Sequence[str]) -> Column:
        sum_of_squares = F.sum(
            when(feature.isin(*names), scaled_deviation**2).otherwise(0.0)
        )
        return F.round(sqrt(sum_of_squares / len(names)), 6)

    return features_df.groupBy("user_id").agg(
        F.max(when(feature == "add_share", n)).alias("n_events"),
        *(
            rms_score(names).alias(f"{group}_score")
            for group, names in FEATURE_GROUPS.items()
        ),
        rms_score(feature_names).alias("unusual_score"),
        max_by(feature, struct(F.round(scaled_deviation, 6), feature)).alias(
            "oddest_trait"
        ),
    )


def _behavior_features(events: DataFrame) -> DataFrame:
    feature_values = {
        "add_pace": when(has_event_name(ADD_TO_CART), col("log_pause")),
        "add_share": has_event_name(ADD_TO_CART).cast("double"),
        "order_share": is_order().cast("double"),
    }
    aggregates = (
        struct(
            lit(name).alias("trait"),
            F.sum(value).alias("total"),
            count(value).alias("n"),
        )
        for name, value in feature_values.items()
    )
    pauses_df = with_log_pause(events.select("seq", "ts", "user_id", "event_name"))
    accounts = pauses_df.groupBy("user_id").agg(array(*aggregates).alias("traits"))
    return accounts.select("user_id", inline("traits")).filter(col("n") > 0)


def _rarity_features(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute how rare each account's hours, items, channels and user agent are across accounts."""
    feature_map = create_map(
        lit("hour_rarity"),
        pmod(period_index("ts", HOUR), lit(24)).cast("string"),
        lit("item_rarity"),
        when(is_cart_add(), col("item_url")),
        lit("channel_rarity"),
        when(is_visit(), event_channel()),
    )
    event_values_df = events.select(
        "user_id", explode(feature_map).alias("trait", "choice")
    )
    user_agents_df = (
        events.select("user_id", account_id().alias("id"))
        .distinct()
        .join(users, "id")
        .select("user_id", lit("agent_rarity"), "web_user_agent")
        .toDF("user_id", "trait", "choice")
    )
    values_df = union_by_name(event_values_df, user_agents_df).filter(
        col("choice").isNotNull()
    )
    counts_df = materialize(values_df.groupBy("user_id", "trait", "choice").count())
    rarity_df = counts_df.groupBy("trait", "choice").agg(
        (-log(count("*"))).alias("rarity")
    )
    return (
        LookupTable(rarity_df, "trait", "choice")
        .join(counts_df)
        .groupBy("user_id", "trait")
        .agg(
            F.sum(col("count") * col("rarity")).alias("total"),
            F.sum("count").alias("n"),
        )
    )
