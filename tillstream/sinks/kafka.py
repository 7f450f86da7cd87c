"""Kafka sink that writes to a topic from the executors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillstream.functions.events import json_message


@dataclass(frozen=True)
class KafkaSink:
    """Publishes one message per row with at-least-once delivery: replayed batches are resent."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def write(self, rows: DataFrame, load_id: str) -> None:
        to_kafka_messages(rows).write.save(
            format="kafka", mode="append", **self.connector_options()
        )


def to_kafka_messages(rows: DataFrame) -> DataFrame:
    """Convert rows to Kafka ``key`` and ``value`` columns.

    The value is the ``value`` column if present, otherwise the row serialized as JSON. The key is
    ``seq`` if present, which lets consumers deduplicate and avoids partition skew from hot users.
    """
    key = col("seq") if "seq" in rows.columns else lit(None)
    value = col("value") if "value" in rows.columns else json_message(*rows.columns)
    return rows.select(key.cast("string").alias("key"), value.alias("value"))
