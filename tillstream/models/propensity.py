"""Order propensity scores, predicted from each user's activity and traffic channels."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p, pmod, when, xxhash64

from tillstream.functions.events import (
    ADD_TO_CART,
    has_event_name,
    is_order,
    is_visit,
    event_channel,
    is_non_empty,
)
from tillstream.functions.times import DAY, WEEK, to_micros, micros_between, utc_date
from tillstream.models import scoring
from tillstream.workspace import materialize

_COUNT_COLUMNS = ("n_events", "n_visits", "n_adds", "n_orders")

# Channels are feature-hashed into fixed slots, so a new channel needs no change to the model.
_SLOT_COLUMNS = tuple(f"n_visits_in_slot_{slot}" for slot in range(16))


def score_order_propensity(
    events: DataFrame, cutoff: datetime, horizon: timedelta = 2 * WEEK
) -> DataFrame:
    """Return an ``order_score`` and the ``did_order`` outcome for each user seen before ``cutoff``.

    The model is trained on the same task one horizon earlier, where the labels are known by the
    cutoff. Events at or after the cutoff therefore never leak into the scores.
    """
    daily_df = materialize(_aggregate_user_days(events, cutoff, horizon))
    train_df = materialize(_build_user_features(daily_df, cutoff - horizon, horizon))
    model = scoring.fit(train_df, _feature_columns(), col("did_order"))
    scored_df = scoring.with_score(
        _build_user_features(daily_df, cutoff, horizon),
        model,
        _feature_columns(),
        "order_score",
    )
    return scored_df.select("user_id", "did_order", "order_score")


def _aggregate_user_days(
    events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Aggregate counts and the latest ``ts`` per user and day, splitting days that span a cutoff."""
    slot = when(is_visit(), pmod(xxhash64(event_channel()), lit(len(_SLOT_COLUMNS))))
    return (
        events.filter(is_non_empty("user_id") & (col("ts") < cutoff + horizon))
        .withColumn("slot", slot)
        .groupBy(
            "user_id", utc_date("ts"), col("ts") < cutoff - horizon, col("ts") < cutoff
        )
        .agg(
            F.max("ts").alias("ts"),
            count("*").alias("n_events"),
            count_if(is_visit()).alias("n_visits"),
            count_if(has_event_name(ADD_TO_CART)).alias("n_adds"),
            count_if(is_order()).alias("n_orders"),
            *(
                count_if(col("slot") == i).alias(name)
                for i, name in enumerate(_SLOT_COLUMNS)
            ),
        )
        .select("user_id", "ts", *_COUNT_COLUMNS, *_SLOT_COLUMNS)
    )


def _build_user_features(
    daily_df: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each user's features as of ``cutoff`` and label whether they ordered within the horizon."""
    before_cutoff = col("ts") < cutoff
    idle_days = micros_between(
        F.max(when(before_cutoff, col("ts"))), lit(cutoff)
    ) / to_micros(DAY)
    return (
        daily_df.filter(col("ts") < cutoff + horizon)
        .groupBy("user_id")
        .agg(
            *(
                F.sum(when(before_cutoff, col(name))).alias(name)
                for name in (*_COUNT_COLUMNS, *_SLOT_COLUMNS)
            ),
            count_if(before_cutoff).alias("n_days"),
            idle_days.alias("idle_days"),
            F.max(~before_cutoff & (col("n_orders") > 0)).alias("did_order"),
        )
        .filter(col("n_days") > 0)
    )


def _feature_columns() -> list[Column]:
    channel_mix = (col(slot) / (col("n_visits") + 2) for slot in _SLOT_COLUMNS)
    return [*map(log1p, (*_COUNT_COLUMNS, "n_days", "idle_days")), *channel_mix]
