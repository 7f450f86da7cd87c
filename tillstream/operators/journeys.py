"""Customer journeys (the visits leading up to each order) and multi-touch attribution models."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    pmod,
    sort_array,
    struct,
    unix_micros,
    when,
)

from tillstream.functions.events import (
    is_order,
    is_visit,
    coalesce_to_organic,
    event_channel,
    is_non_empty,
)
from tillstream.functions.times import WEEK, to_micros, period_index
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import (
    RunningLast,
    RunningSum,
    choose_event_block,
    with_block,
    with_running_aggregates,
)
from tillstream.workspace import materialize

PATH_SEPARATOR = " > "

# Credit given to each of the first and last touches in the position-based model.
_ENDPOINT_CREDIT = 0.4

_JOURNEY_KEYS = ("user_id", "journey_no")


def build_journey_steps(events: DataFrame, completed_only: bool = False) -> DataFrame:
    """Split the visits and orders of known users into journeys that each end with an order.

    ``journey_no`` numbers a user's journeys from 0. The last journey may have no order, unless
    ``completed_only`` is set. ``channel`` is null for orders. ``previous`` is the channel of the
    preceding step, and is null at the start of a journey. Events are deduplicated.
    """
    raw_steps = events.filter(
        is_non_empty("user_id") & (is_visit() | is_order())
    ).select("user_id", "ts", "seq", when(is_visit(), event_channel()).alias("channel"))
    steps = raw_steps.distinct()
    if completed_only:
        # Drop incomplete journeys before sorting: a crawler that never orders has an unbounded one.
        sort_key = struct("ts", "seq")
        orders = raw_steps.filter(_is_order_step())
        last_orders = LookupTable(
            orders.groupBy("user_id").agg(F.max(sort_key).alias("end")), "user_id"
        )
        steps = last_orders.join(
            steps, "left_semi", sort_key <= col("end"), like=raw_steps
        )
    numbered_steps = with_running_aggregates(
        steps,
        ["user_id"],
        ["ts", "seq"],
        choose_event_block(raw_steps),
        journey_no=RunningSum(_is_order_step().cast("int"), before=True),
        previous=RunningLast(struct("channel"), before=True),
    )
    return numbered_steps.withColumn("previous", col("previous.channel"))


def _is_order_step() -> Column:
    return col("channel").isNull()


def count_channel_paths(steps: DataFrame) -> DataFrame:
    """Count orders and users per channel path of completed journeys, collapsing consecutive repeats."""

    def concat_in_order(sort_key: Column, col_name: str) -> Column:
        parts = collect_list(
            struct(sort_key.alias("position"), col(col_name).alias("text"))
        )
        return nullif(array_join(sort_array(parts)["text"], PATH_SEPARATOR), lit(""))

    # Concatenate per block first, so a long journey reaches a single task only as path segments.
    is_transition = _is_order_step() | ~col("channel").eqNullSafe(col("previous"))
    transitions = materialize(steps.filter(is_transition))
    segments = (
        with_block(
            transitions, ["user_id"], ["ts", "seq"], choose_event_block(transitions)
        )
        .groupBy(*_JOURNEY_KEYS, col("_block").alias("block"))
        .agg(concat_in_order(struct("ts", "seq"), "channel").alias("piece"))
    )
    return (
        segments.groupBy(*_JOURNEY_KEYS)
        .agg(
            coalesce_to_organic(concat_in_order(col("block"), "piece")).alias(
                "channel_path"
            )
        )
        .groupBy("channel_path")
        .agg(count("*").alias("n_orders"), count_distinct("user_id").alias("n_users"))
    )


def compute_multi_touch_credit(
    steps: DataFrame, half_life: timedelta = WEEK
) -> DataFrame:
    """Return touches and linear, position-based and time-decay credit per channel for completed journeys."""
    # Decay weights are normalized per journey, so the order timestamp cancels out. To avoid
    # overflow, they are summed per half-life period and then rescaled to the journey's last period.
    period_fraction = pmod(unix_micros("ts"), lit(to_micros(half_life))) / to_micros(
        half_life
    )
    period_totals = steps.groupBy(
        *_JOURNEY_KEYS, "channel", period_index("ts", half_life).alias("period")
    ).agg(
        count("*").alias("n"),
        F.sum(F.pow(2.0, period_fraction)).alias("weight"),
        count_if(col("previous").isNull()).alias("n_first"),
        F.max(struct("ts", "seq")).alias("last"),
    )

    journey_window = Window.partitionBy(*_JOURNEY_KEYS)
    # An order with no preceding visit in its journey counts as one organic touch.
    touches = period_totals.filter(~_is_order_step() | (col("n_first") > 0))
    weighted_touches = touches.withColumns(
        {
            "n_all": F.sum("n").over(journey_window),
            "n_ends": col("n_first")
            + (col("last") == F.max("last").over(journey_window)).cast("int"),
            "weight": col("weight")
            * F.pow(2.0, col("period") - F.max("period").over(journey_window)),
        }
    ).withColumn("decay", col("weight") / F.sum("weight").over(journey_window))

    n = col("n")
    n_all = col("n_all")
    n_ends = col("n_ends")
    position_credit = n_ends * _ENDPOINT_CREDIT + (n - n_ends) * (
        1 - 2 * _ENDPOINT_CREDIT
    ) / (n_all - 2)
    return weighted_touches.groupBy(
        coalesce_to_organic("channel").alias("marketing_channel")
    ).agg(
        F.sum(n).alias("n_touches"),
        F.sum(n / n_all).alias("linear_credit"),
        F.sum(when(n_all > 2, position_credit).otherwise(n / n_all)).alias(
            "position_credit"
        ),
        F.sum("decay").alias("decay_credit"),
    )
