"""Output sinks: directories, database tables and Kafka topics."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


class Sink(Protocol):
    def write(self, rows: DataFrame, load_name: str) -> None:
        """Write rows to the sink. A write retried after a crash uses the same ``load_name``."""


@dataclass(frozen=True)
class LabeledSink:
    """A sink wrapper that adds constant columns, such as a run number, before writing."""

    sink: Sink
    labels: Mapping[str, object]

    def write(self, rows: DataFrame, load_name: str) -> None:
        label_cols = {name: lit(value) for name, value in self.labels.items()}
        self.sink.write(rows.withColumns(label_cols), load_name)
