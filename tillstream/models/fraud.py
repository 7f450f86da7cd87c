"""Fraud scoring trained on analyst verdicts, for accounts that the cart rule does not flag."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    log1p,
    stddev_pop,
    when,
)

from tillstream.functions.events import (
    ADD_TO_CART,
    has_event_name,
    is_order,
    is_visit,
    is_non_empty,
)
from tillstream.functions.times import seconds_between
from tillstream.models import scoring
from tillstream.operators.fraud import get_latest_verdicts
from tillstream.operators.ordered import (
    RunningLast,
    has_hot_users,
    with_running_aggregates,
    time_block,
)
from tillstream.sources.schemas import FRAUD_FIELDS


def with_log_pause(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``log_pause``, log1p of the seconds since the user's previous event.

    Pauses are computed within time blocks, which measures a user's pace while active and spreads
    hot users across tasks. The value is null for the first event in a block.
    """
    deduped_df = events.distinct()
    order_columns = ["ts", "seq"]
    if has_hot_users(events):
        lagged_df = with_running_aggregates(
            deduped_df,
            ["user_id"],
            order_columns,
            None,
            last_ts=RunningLast(col("ts"), before=True),
        )
    else:
        block_window = Window.partitionBy("user_id", time_block()).orderBy(
            *order_columns
        )
        lagged_df = deduped_df.withColumn("last_ts", lag("ts").over(block_window))
    pause_seconds = when(
        time_block("last_ts") == time_block(), seconds_between("last_ts", "ts")
    )
    return lagged_df.withColumn("log_pause", log1p(pause_seconds)).drop("last_ts")


def aggregate_account_behavior(events: DataFrame) -> DataFrame:
    """Aggregate event counts and timing statistics into one row per identified user."""
    is_add = has_event_name(ADD_TO_CART)
    return (
        with_log_pause(
            events.filter(is_non_empty("user_id")).select("seq", "ts", *FRAUD_FIELDS)
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_events"),
            count_if(is_visit()).alias("n_visits"),
            count_if(is_add).alias("n_adds"),
            count_if(is_order()).alias("n_orders"),
            count_if(col("log_pause").isNull()).alias("n_spells"),
            count("item_url").alias("n_item_events"),
            count_distinct("item_url").alias("n_items"),
            avg("log_pause").alias("pause"),
            avg(when(is_add, col("log_pause"))).alias("add_pause"),
            stddev_pop(when(is_add, col("log_pause"))).alias("add_pause_spread"),
        )
    )


def _feature_columns() -> list[Column]:
    n_events = col("n_events")
    n_adds = col("n_adds")
    n_other = n_events - col("n_visits") - n_adds - col("n_orders")
    counts = (n_other, "n_visits", "n_adds", "n_orders", "n_spells", "n_items")
    return [
        *map(log1p, counts),
        n_adds / (n_events + 2),
        n_other / (n_events + 2),
        log1p(n_adds / col("n_spells")),
        log1p(col("n_item_events") / (col("n_items") + 1)),
        *map(col, ("pause", "add_pause", "add_pause_spread")),
    ]


def with_labels(
    accounts: DataFrame, reviews: DataFrame, test_start: datetime
) -> DataFrame:
    """Add each account's latest ``verdict`` and its ``data_role``: 'train', 'test' or 'unlabeled'."""
    data_role = (
        when(col("verdict").isNull(), "unlabeled")
        .when(col("reviewed_at") >= test_start, "test")
        .otherwise("train")
    )
    joined_df = accounts.join(get_latest_verdicts(reviews), "user_id", "left")
    return joined_df.withColumn("data_role", data_role).drop("reviewed_at")


class FraudModel:
    """Assigns a fraud score from 0 to 1 to each row of ``aggregate_account_behavior``."""

    def __init__(self, model: LogisticRegressionModel):
        self._model = model

    @classmethod
    def train(cls, accounts: DataFrame) -> "FraudModel":
        """Fit the model using only the accounts whose ``data_role`` is 'train'."""
        train_df = accounts.filter(col("data_role") == "train")
        return cls(scoring.fit(train_df, _feature_columns(), col("verdict")))

    @classmethod
    def load(cls, path: str) -> "FraudModel":
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        self._model.save(path)

    def score(self, accounts: DataFrame) -> DataFrame:
        return scoring.with_score(
            accounts, self._model, _feature_columns(), "fraud_score"
        )
