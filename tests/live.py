"""Streaming test harness: publish to a file-based topic in steps, restarting queries each time."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests import tapes
from tests.comparing import to_sorted_rows
from tillstream.functions.times import MINUTE
from tillstream.sinks.folders import FolderTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.app import StreamApp, await_all

QueryStarter = Callable[[StreamApp], StreamingQuery | list[StreamingQuery]]


class StreamTestHarness:
    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.topic = base_dir / "topic"
        self.topic.mkdir()
        self.app = StreamApp(
            spark,
            FolderTopic(str(self.topic)),
            str(base_dir / "progress"),
            lateness=MINUTE,
            once=True,
            state_partitions=2,
        )
        self._n_sent = 0

    def configure(self, **overrides) -> None:
        self.app = replace(self.app, **overrides)

    def send(
        self,
        events: Sequence[tuple[float, dict | bytes | None]],
        arrival: float | None = None,
    ) -> None:
        """Publish records with sequence numbers that start at 1 and continue across calls.

        Each record arrives at its event time, or at ``arrival`` if given.
        """
        rows = tapes.records(events, first_seq=self._n_sent + 1)
        if arrival is not None:
            rows = [{**row, "arrived_at": tapes.timestamp_at(arrival)} for row in rows]
        tapes.publish(self.topic, rows)
        self._n_sent += len(events)

    def run(self, start_queries: QueryStarter) -> list[StreamingQuery]:
        """Start the queries and wait for them to process all published records and terminate."""
        started = start_queries(self.app)
        queries = started if isinstance(started, list) else [started]
        await_all(queries)
        return queries

    def finish(self, start_queries: QueryStarter) -> list[StreamingQuery]:
        """Like ``run``, but also flush any results still waiting for late records."""
        self.app.close_input()
        return self.run(start_queries)

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, str(self.folder / name))

    def rows(self, name: str, schema: str) -> list[tuple]:
        return to_sorted_rows(self.table(name).read(schema))
