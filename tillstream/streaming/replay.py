"""Replay an archived topic through streaming jobs, to backfill or to test a change."""

from collections.abc import Callable
from datetime import timedelta
from math import ceil

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillstream import files
from tillstream.functions.times import SECOND, micros_between
from tillstream.session import settings, get_shuffle_partitions
from tillstream.sinks.folders import FolderTable
from tillstream.sources.topics import FolderTopic, StartPosition
from tillstream.streaming.app import StreamApp, await_all
from tillstream.workspace import new_temp_path

# Spark config key that limits the archive bytes read per micro-batch during a replay.
BATCH_BYTES_SETTING = "spark.tillstream.replay.batchBytes"

_BYTES_PER_TASK = 128 * 2**20

# An archive is split into more batches than this only if each has enough data for a full task.
_MAX_SMALL_BATCHES = 8

_PROGRESS_RETENTION_SETTING = "spark.sql.streaming.numRecentProgressUpdates"


class Replay:
    """Runs streaming jobs over archived records, with checkpoints and outputs in a new directory.

    Records are replayed in arrival order, so results do not depend on the archive's size or file
    layout. This requires a sorted copy of the archive; set ``in_any_order`` to skip it for
    order-independent jobs.
    """

    def __init__(self, spark: SparkSession, archive: str, in_any_order: bool = False):
        self.spark = spark
        self.archive = archive
        self.folder = new_temp_path(spark, "replay")
        self._in_any_order = in_any_order
        archive_bytes = files.total_bytes(spark, archive)
        n_splits = archive_bytes // _BYTES_PER_TASK + 1
        # With dynamic allocation, the cluster may have only a few cores at this point.
        n_cores = spark.sparkContext.defaultParallelism
        self._n_tasks = max(n_cores, min(n_splits, get_shuffle_partitions(spark)))
        default_bytes = str(self._n_tasks * _BYTES_PER_TASK)
        self._batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, default_bytes))
        n_target_batches = max(ceil(archive_bytes / self._batch_bytes), 1)
        self._n_batches = min(n_target_batches, max(n_splits, _MAX_SMALL_BATCHES))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, self.path(name))

    def play(
        self,
        start_jobs: Callable[[StreamApp], StreamingQuery | list[StreamingQuery]],
        monitor: Callable[[StreamApp, list[StreamingQuery]], None] | None = None,
    ) -> None:
        """Stream the entire archive through the jobs, then delete everything but their outputs.

        The allowed lateness is derived from the data, so no record is dropped as late. If given,
        ``monitor`` is called with the running queries before they are awaited.
        """
        if self._in_any_order:
            app = self._app(FolderTopic(self.archive, batch_bytes=self._batch_bytes))
        else:
            app = self._app_in_arrival_order()
        # Each batch may be followed by a no-data batch that only advances the watermark.
        with settings(
            self.spark, {_PROGRESS_RETENTION_SETTING: str(2 * self._n_batches + 100)}
        ):
            started = start_jobs(app)
            queries = started if isinstance(started, list) else [started]
            if monitor:
                monitor(app, queries)
            await_all(queries)
        _require_no_dropped_rows(queries)
        for temp_dir in ("sorted", "topic", "progress"):
            files.remove_temp_directory(self.spark, self.path(temp_dir))

    def on_empty_topic(
        self, start_position: StartPosition = StartPosition.EARLIEST
    ) -> StreamApp:
        """Create an application that reads an initially empty topic, for testing restarts."""
        files.make_directory(self.spark, self.path("topic"))
        return self._app(
            FolderTopic(self.path("topic"), start_position, self._batch_bytes)
        )

    def _app_in_arrival_order(self) -> StreamApp:
        sort_cols = ("arrived_at", "seq")
        observation = Observation()
        max_delay = greatest(F.max(micros_between("ts", "arrived_at")), lit(0)).alias(
            "delay"
        )
        (
            FolderTopic(self.archive)
            .read(self.spark)
            .repartitionByRange(self._n_batches * self._n_tasks, *sort_cols)
            .observe(
                observation,
                max_delay,
                F.max(struct(*sort_cols))["seq"].alias("last_seq"),
            )
            .write.parquet(self.path("sorted"))
        )
        # The streaming file source reads the oldest files first.
        topic = FolderTopic(self.path("topic"), batch_files=self._n_tasks)
        files.make_directory(self.spark, topic.path)
        part_files = sorted(
            files.glob_paths(self.spark, self.path("sorted/part-*")), key=len
        )
        for index, part_file in enumerate(part_files, 1):
            files.move_own_file(
                self.spark, part_file, f"{topic.path}/{index}.parquet", index
            )
        lateness = timedelta(microseconds=observation.get["delay"]) + SECOND
        return self._app(topic, lateness=lateness, last_seq=observation.get["last_seq"])

    def _app(self, topic: FolderTopic, **kwargs) -> StreamApp:
        checkpoint_dir = self.path("progress")
        return StreamApp(
            self.spark,
            topic,
            checkpoint_dir,
            once=True,
            state_partitions=self._n_tasks,
            **kwargs,
        )


def _require_no_dropped_rows(queries: list[StreamingQuery]) -> None:
    for query in queries:
        operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if dropped := sum(op.numRowsDroppedByWatermark for op in operators):
            raise RuntimeError(
                f"{query.name} dropped {dropped} rows from before its watermark"
            )
