"""Order reconciliation against the ledger, and revenue and cost per marketing channel.

Tables are combined by aggregating to one row per order id or channel, so a heavily repeated id does
not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tillstream.functions.events import (
    is_order,
    is_visit,
    coalesce_to_organic,
    event_channel,
    is_non_empty,
)
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import union_by_name
from tillstream.workspace import materialize


def _sum_or_zero(column_name: str) -> Column:
    return coalesce(F.sum(column_name), lit(0))


def compute_channel_revenue(
    events: DataFrame, ledger_entries: DataFrame, costs: DataFrame
) -> DataFrame:
    """Compute orders, revenue and cost per channel using first-touch attribution.

    Each order counts once, at its first confirmation. Events are ordered by ``ts``, ``seq`` and
    ``origin``.
    """
    sort_key = struct("ts", "seq", "origin").alias("position")
    first_visit = F.min(struct(sort_key, event_channel().alias("channel"))).alias(
        "visit"
    )
    first_visits = LookupTable(
        events.filter(is_visit()).groupBy("user_id").agg(first_visit), "user_id"
    )

    confirmations = events.filter(is_order()).select(
        "order_id", struct(sort_key, "user_id").alias("confirmation")
    )
    orders = materialize(
        union_by_name(confirmations, ledger_entries)
        .filter(is_non_empty("order_id"))
        .groupBy("order_id")
        .agg(F.min("confirmation").alias("first"), F.sum("amount_cents").alias("value"))
        .filter(col("first").isNotNull())
        .select("first.*", "value")
    )
    channel = when(col("visit.position") < col("position"), col("visit.channel"))
    attributed_orders = first_visits.join(orders, "left").withColumn(
        "marketing_channel", coalesce_to_organic(channel)
    )

    revenue = col("revenue_cents")
    cost = col("cost_cents")
    return (
        union_by_name(
            attributed_orders, costs.withColumn("marketing_channel", event_channel())
        )
        .groupBy("marketing_channel")
        .agg(
            count("position").alias("n_orders"),
            (count("position") - count("value")).alias("n_unvalued"),
            _sum_or_zero("value").alias("revenue_cents"),
            _sum_or_zero("cost_cents").alias("cost_cents"),
        )
        .withColumn("net_cents", revenue - cost)
        .withColumn("revenue_per_cost", when(cost > 0, revenue / cost))
    )


def reconcile(events: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Reconcile order confirmations with ledger entries, returning a ``status`` per order id."""
    status = (
        when(col("order_id").isNull(), "no_order_id")
        .when(col("confirmed_at").isNull(), "unconfirmed")
        .when(col("n_entries") == 0, "unbooked")
        .when(col("value_cents").isNull(), "unpriced")
        .otherwise("matched")
    )
    return (
        union_by_name(events.filter(is_order()), ledger_entries)
        .groupBy(when(is_non_empty("order_id"), col("order_id")).alias("order_id"))
        .agg(
            F.min("ts").alias("confirmed_at"),
            count("entry_id").alias("n_entries"),
            F.sum("amount_cents").alias("value_cents"),
        )
        .withColumn("status", status)
    )
