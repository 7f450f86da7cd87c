"""A replay in which everything goes wrong that a streaming job must survive."""

from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException

from tests.tapes import publish
from tillstream.functions.times import DAY, HOUR
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.app import StreamApp, await_all
from tillstream.streaming.replay import Replay


class StagedCrash(Exception):
    pass


@dataclass(frozen=True)
class CrashingApp(StreamApp):
    """Each job dies after its second delivery, before Spark can record that batch as done."""

    deliveries: dict[str, int] = field(default_factory=dict)

    def start(self, job, rows, deliver, **options):
        def deliver_and_crash(batch):
            deliver(batch)
            self.deliveries[job] = self.deliveries.get(job, 0) + 1
            if self.deliveries[job] == 2:
                raise StagedCrash

        return super().start(job, rows, deliver_and_crash, **options)


def play_roughly(replay: Replay, start, watch=None) -> None:
    """Stands in for ``Replay.play``: a file at a time, with a restart for each and a crash."""
    topic = Path(replay.path("topic").removeprefix("file:"))
    app = CrashingApp(
        replay.spark,
        FolderTopic(str(topic)),
        replay.path("progress"),
        lateness=2 * DAY + HOUR,
        once=True,
        state_partitions=2,
    )

    def run() -> None:
        started = start(app)
        try:
            await_all(started if isinstance(started, list) else [started])
        except StreamingQueryException as error:
            if StagedCrash.__name__ not in str(error):
                raise
            run()

    for file in sorted(Path(replay.archive).glob("*.parquet")):
        publish(topic, pq.read_table(file).to_pylist())
        run()
    app.close_input()
    run()
    assert min(app.deliveries.values()) > 2
