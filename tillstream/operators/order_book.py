"""An incrementally maintained attribution table with one row per order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    create_map,
    greatest,
    least,
    lit,
    map_values,
    map_zip_with,
    struct,
)

from tillstream.functions.events import (
    ORDER_CONFIRMED,
    VISIT,
    is_order,
    coalesce_to_organic,
    is_non_empty,
)
from tillstream.operators.attribution import (
    open_first_visit_table,
    upsert_first_visits,
    with_first_channel,
)
from tillstream.operators.payloads import parse_events
from tillstream.sinks.folders import KeyedTable
from tillstream.sources.schemas import ATTRIBUTION_FIELDS
from tillstream.workspace import materialize, scratch_scope

_ORDER_SCHEMA = (
    "order_id string, ts timestamp, seq bigint, user_id string, marketing_channel string, "
    "confirmations map<string, bigint>"
)


class AttributedOrderTable:
    """Stores orders immediately and corrects them when an earlier visit or confirmation arrives late.

    Confirmations are counted per load name, so loads can be merged in any order and safely rerun,
    even after more of their records have arrived.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._visits = open_first_visit_table(spark, f"{path}/first_visits")
        self._orders = KeyedTable(spark, f"{path}/orders", _ORDER_SCHEMA, ["order_id"])

    def merge(self, records: DataFrame, load_name: str) -> None:
        """Merge a load of raw records, upserting only new or changed orders.

        Only the load's own orders and those of users whose first visit it updates are shuffled.
        """
        with scratch_scope(records.sparkSession):
            event_names = [VISIT, ORDER_CONFIRMED]
            events = materialize(
                parse_events(records, ATTRIBUTION_FIELDS, named=event_names)
            )
            affected_orders = self._orders.read(
                upsert_first_visits(self._visits, events), by=["user_id"]
            )
            orders = materialize(
                self._with_load(events.filter(is_order()), affected_orders, load_name)
            )
            joined = with_first_channel(orders, self._visits.read(keys_of=orders))
            attributed = joined.withColumn(
                "marketing_channel", coalesce_to_organic("known_channel")
            )
            self._orders.upsert(
                attributed.filter(~col("stored_as").eqNullSafe(_change_fingerprint()))
            )

    def read(self) -> DataFrame:
        return self._orders.read().select(
            "order_id",
            "user_id",
            col("ts").alias("ordered_at"),
            "marketing_channel",
            _total_confirmations().alias("n_confirmations"),
        )

    def _with_load(
        self, confirmations: DataFrame, affected_orders: DataFrame, load_name: str
    ) -> DataFrame:
        """Return the load's orders and stored ``affected_orders``, each with its earliest confirmation."""
        confirmation = struct("ts", "seq", "user_id")
        incoming = (
            confirmations.filter(is_non_empty("order_id"))
            .groupBy("order_id")
            .agg(
                F.min(confirmation).alias("fresh"),
                create_map(lit(load_name), F.count("*")).alias("more"),
            )
        )
        order_ids = incoming.select("order_id").union(
            affected_orders.select("order_id")
        )
        stored = self._orders.read(keys_of=order_ids).select(
            "order_id",
            confirmation.alias("stored"),
            "confirmations",
            _change_fingerprint().alias("stored_as"),
        )
        merged_counts = map_zip_with(
            "confirmations", "more", lambda _, old, new: greatest(old, new)
        )
        return (
            stored.join(incoming, "order_id", "full")
            .withColumn("first", least("stored", "fresh"))
            .withColumn(
                "confirmations", coalesce(merged_counts, "confirmations", "more")
            )
            .select("order_id", "first.*", "confirmations", "stored_as")
        )


def _total_confirmations() -> Column:
    counts = map_values("confirmations")
    return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)


def _change_fingerprint() -> Column:
    """Return a struct that captures any change a load can make to an order."""
    return struct(
        "seq", "marketing_channel", _total_confirmations().alias("n_confirmations")
    )
