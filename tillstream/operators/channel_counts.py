"""Exact daily order and buyer counts by first-visit channel, updated incrementally with deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from tillstream.functions.events import is_order, coalesce_to_organic
from tillstream.functions.times import utc_date
from tillstream.operators.attribution import (
    open_first_visit_table,
    upsert_first_visits,
    with_first_channel,
)
from tillstream.operators.ordered import union_by_name
from tillstream.sinks.folders import KeyedTable
from tillstream.workspace import has_rows, materialize

_GROUP_KEYS = ("order_date", "marketing_channel")
_COUNT_COLUMNS = ("n_confirmations", "n_orders", "n_buyers")
_CONFIRMATION_COLUMNS = ("seq", "ts", "order_date", "user_id", "order_id")


def open_daily_channel_table(spark: SparkSession, path: str) -> KeyedTable:
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = (
        f"order_date date, marketing_channel string, {count_fields}, last_load string"
    )
    return KeyedTable(spark, path, schema, _GROUP_KEYS)


def get_daily_channel_counts(summary_table: KeyedTable) -> DataFrame:
    """Read the daily channel table, excluding rows that corrections have reduced to zero."""
    return summary_table.read().filter(col("n_confirmations") > 0).drop("last_load")


class DailyChannelAggregator:
    """Attributes a load's orders and re-attributes those of users whose first visit it changes.

    Other stored orders are shuffled only if they share a date and a user or order id with an
    affected order, since they determine whether a distinct count changes.
    """

    def __init__(self, spark: SparkSession, state_dir: str, summary_table: KeyedTable):
        schema = (
            "seq bigint, ts timestamp, order_date date, user_id string, order_id string, "
            "marketing_channel string"
        )
        self._visits = open_first_visit_table(spark, f"{state_dir}/first_visits")
        self._credits = KeyedTable(
            spark, f"{state_dir}/credits", schema, _CONFIRMATION_COLUMNS
        )
        self._summary = summary_table

    def merge(self, events: DataFrame, load_id: str) -> None:
        """Merge a load of visits and orders. The latest load is safe to retry after a crash."""
        changes = materialize(self._changes(events))
        if not has_rows(changes):
            return
        deltas = materialize(
            union_by_name(
                self._differences(changes, "seq", "n_confirmations"),
                self._differences(changes, "order_id", "n_orders"),
                self._differences(changes, "user_id", "n_buyers"),
            )
            .groupBy(*_GROUP_KEYS)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
        self._summary.upsert(
            union_by_name(deltas, self._summary.read(keys_of=deltas))
            .groupBy(*_GROUP_KEYS)
            .agg(*totals, F.max("last_load").alias("last_load"))
            .filter(~col("last_load").eqNullSafe(load_id))
            .withColumn("last_load", lit(load_id))
        )
        self._credits.upsert(changes)

    def _changes(self, events: DataFrame) -> DataFrame:
        """Upsert first visits and return the confirmations that are new or have changed channel.

        The ``had`` column holds the previously stored ``marketing_channel``, if any.
        """
        affected_users = upsert_first_visits(self._visits, events)
        incoming_orders = events.filter(is_order()).withColumn(
            "order_date", utc_date("ts")
        )
        replayed_orders = self._credits.read(incoming_orders, by=["seq"])
        affected_orders = self._credits.read(affected_users, by=["user_id"])
        orders = materialize(
            union_by_name(
                incoming_orders.select(*_CONFIRMATION_COLUMNS),
                replayed_orders,
                affected_orders,
            )
            .groupBy(*_CONFIRMATION_COLUMNS)
            .agg(F.max("marketing_channel").alias("had"))
        )
        channel = coalesce_to_organic("known_channel")
        return (
            with_first_channel(orders, self._visits.read(keys_of=orders))
            .filter(~channel.eqNullSafe(col("had")))
            .select(*_CONFIRMATION_COLUMNS, channel.alias("marketing_channel"), "had")
        )

    def _differences(
        self, changes: DataFrame, value_col: str, count_col: str
    ) -> DataFrame:
        """Return +1/-1 deltas to the distinct count of ``value_col`` per date and channel."""
        channel_deltas = inline(
            array(
                struct("marketing_channel", lit(1).alias("step")),
                struct(col("had").alias("marketing_channel"), lit(-1).alias("step")),
            )
        )
        deltas = changes.select("order_date", value_col, channel_deltas).dropna()
        if value_col == "seq":
            return deltas.select(*_GROUP_KEYS, col("step").alias(count_col))
        deltas = deltas.filter(col(value_col) != "")
        n_before = count("seq")
        n_after = n_before + coalesce(F.sum("step"), lit(0))
        return (
            union_by_name(deltas, self._credits.read(deltas, ["order_date", value_col]))
            .groupBy(*_GROUP_KEYS, value_col)
            .agg(
                ((n_after > 0).cast("int") - (n_before > 0).cast("int")).alias(
                    count_col
                )
            )
            .drop(value_col)
        )
