"""Shared streaming infrastructure: topic input, checkpoints, watermarks and query lifecycle."""

import json
import zlib
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    struct,
    timestamp_millis,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream import files
from tillstream.functions.times import DAY, HOUR, to_interval_string, shift_timestamp
from tillstream.operators.ordered import union_by_name
from tillstream.operators.payloads import parse_events
from tillstream.session import settings
from tillstream.sinks import Sink
from tillstream.sinks.folders import FolderTable
from tillstream.sources.topics import SIGNALS_SUFFIX, Topic
from tillstream.workspace import has_rows, materialize, scratch_scope

# Name of the observation that reports topic input metrics in each batch's progress.
INPUT_OBSERVATION_NAME = "input"

# Long enough for a device that was offline over a weekend.
DEFAULT_WATERMARK_DELAY = 3 * DAY + HOUR

# Sentinel later than any event, in epoch seconds (about 139,000 years from now).
_MAX_EVENT_TIME = 2**42

# Spark's watermark starts at the 1970 epoch and drops anything older, so timestamps in state are
# shifted forward by 10,000 years, which is a whole number of weeks.
_STATE_TIME_OFFSET = 25 * 146_097 * DAY

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Pre-aggregate a hot user's events into partial sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On a mounted filesystem, Spark's default checkpoint file manager spawns several processes per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its rows, batch number and load ID are unchanged on replay after a crash."""

    rows: DataFrame
    number: int
    load: str

    def send(self, rows: DataFrame, sink: Sink) -> None:
        sink.write(rows, self.load)


@dataclass(frozen=True)
class StreamApp:
    """Shared configuration for one or more streaming jobs that read a topic.

    Each job stores its offsets and state in its own directory under ``checkpoint``. Jobs that
    depend on event order use ``lateness`` as the watermark delay. Records behind the watermark go
    to ``late_records``, which defaults to a directory of that name under ``checkpoint``. ``every``
    is the trigger interval; with ``once``, a job stops after processing the records available at
    startup. ``state_partitions`` is fixed on a job's first run and defaults to the session's
    shuffle partitions.

    Replays set ``last_seq``, the record that marks the end of input. Because a replay's lateness
    is measured from the data, late-record detection is skipped.
    """

    spark: SparkSession
    topic: Topic
    checkpoint: str
    lateness: timedelta = DEFAULT_WATERMARK_DELAY
    every: timedelta = timedelta(0)
    once: bool = False
    state_partitions: int | None = None
    late_records: Sink | None = None
    last_seq: int | None = None

    def records(self, with_key: bool = False) -> DataFrame:
        records = self.topic.stream(self.spark, self.checkpoint, with_key)
        return records.observe(INPUT_OBSERVATION_NAME, count("*").alias("n_records"))

    def events(self, fields: Sequence[str], named: Sequence[str] = ()) -> DataFrame:
        """Return the stream of parsed events, keeping ``arrived_at`` for watermarking."""
        return parse_events(self.records(), fields, named=named, keep=["arrived_at"])

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Mark ``ts`` as the event-time column, with a watermark delay of ``lateness``.

        An event never advances the watermark past its own arrival time. Otherwise, one producer
        with a clock running a year ahead would make all other records late for a year.

        The returned ``ts`` and ``arrived_at``, and any windows derived from them, are shifted by
        ``_STATE_TIME_OFFSET``. Convert timestamps in stateful output back with ``to_event_time``.
        """
        shifted_cols = {
            name: shift_timestamp(name, _STATE_TIME_OFFSET)
            for name in ("ts", "arrived_at")
        }
        shifted_df = events.withColumns(
            {**shifted_cols, "_clock": least(*shifted_cols.values())}
        )
        shifted_df = shifted_df.withWatermark(
            "_clock", to_interval_string(self.lateness)
        )
        return shifted_df.withMetadata("ts", shifted_df.schema["_clock"].metadata).drop(
            "_clock"
        )

    def in_event_time(self, events: DataFrame) -> DataFrame:
        """Like ``watermarked``, but advance the watermark past all events at the end of input.

        The end-of-input signal is a timestamp-only sentinel row whose window never closes. Use
        this only for append-mode aggregations, which never emit that row.
        """
        if self.last_seq is None:
            files.make_directory(self.spark, self._signals)
            signals = self.spark.readStream.text(self._signals)
        else:
            records = self.topic.stream(self.spark, self.checkpoint)
            signals = records.filter(col("seq") == self.last_seq)
        sentinel = signals.select(timestamp_seconds(lit(_MAX_EVENT_TIME)).alias("ts"))
        return self.watermarked(union_by_name(events, sentinel))

    def close_input(self) -> None:
        """Signal the end of input so that the jobs flush all buffered state.

        This is irreversible: with this checkpoint, all subsequent records would be treated as late.
        """
        signal_path = f"{self._signals}/end-of-input"
        if not files.exists(self.spark, signal_path):
            files.write_text(self.spark, signal_path, "closed")

    def folder(self, job_name: str) -> str:
        return f"{self.checkpoint}/{job_name}"

    def start(
        self,
        job_name: str,
        rows: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        *,
        mode: str = "append",
        single_pass: bool = False,
        drops_late: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` on each micro-batch of ``rows``.

        Each batch is first materialized to shared storage and skipped if empty, so
        ``process_batch`` can read it repeatedly, even after executor loss. Set ``single_pass`` to
        skip materialization when it reads the rows only once.

        Set ``drops_late`` if the job's stateful operators drop late data. Raw records behind the
        watermark are then written to the late-records sink, tagged with ``job_name``.
        """
        capture_late = drops_late and self.last_seq is None
        if capture_late:
            records = self.topic.stream(self.spark, self.checkpoint)
            rows = union_by_name(rows, records.select(struct("*").alias("_record")))
        # Spark commits state only when a batch is fully consumed. After a restart, the sink may
        # already have written the first batch and would skip it without reading it.
        may_be_replay = files.exists(self.spark, f"{self.folder(job_name)}/state")

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            must_materialize, may_be_replay = may_be_replay or not single_pass, False
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(self.spark):
                batch = MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}")
                if capture_late:
                    batch = replace(batch, rows=self._without_late(job_name, batch))
                elif must_materialize:
                    batch = replace(batch, rows=materialize(batch_df))
                if (capture_late or must_materialize) and not has_rows(batch.rows):
                    return
                # Spark disables AQE for streaming plans, but the handler runs batch queries.
                with settings(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    process_batch(batch)

        trigger = (
            {"availableNow": True}
            if self.once
            else {"processingTime": to_interval_string(self.every)}
        )
        writer = (
            rows.writeStream.queryName(
                f"{job_name}@{zlib.crc32(self.checkpoint.encode()):08x}"
            )
            .option("checkpointLocation", self.folder(job_name))
            .outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(on_batch)
        )
        with settings(self.spark, self._stream_settings()):
            return writer.start()

    def forward(
        self, job_name: str, rows: DataFrame, sink: Sink, drops_late: bool = False
    ) -> StreamingQuery:
        """Start a query that writes each micro-batch of ``rows`` to ``sink`` unchanged."""

        def write_batch(batch: MicroBatch) -> None:
            batch.send(batch.rows, sink)

        return self.start(
            job_name, rows, write_batch, single_pass=True, drops_late=drops_late
        )

    def _without_late(self, job_name: str, batch: MicroBatch) -> DataFrame:
        """Materialize the batch, write out its late raw records, and return the job's own rows."""
        is_job_row = col("_record").isNull()
        watermark = to_event_time(
            timestamp_millis(lit(self._watermark_millis(job_name, batch.number)))
        )
        staged_df = materialize(
            batch.rows.filter(is_job_row | (col("_record.ts") <= watermark))
        )
        late_df = staged_df.filter(~is_job_row).select(
            "_record.*", lit(job_name).alias("job_name")
        )
        if has_rows(late_df):
            default_sink = FolderTable(self.spark, f"{self.checkpoint}/late_records")
            batch.send(late_df, self.late_records or default_sink)
        return staged_df.filter(is_job_row).drop("_record")

    def _watermark_millis(self, job_name: str, batch_id: int) -> int:
        """Return a batch's late-event watermark, read from the previous batch's offset log."""
        if batch_id == 0:
            return 0
        offset_log = files.read_text(
            self.spark, f"{self.folder(job_name)}/offsets/{batch_id - 1}"
        )
        return json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]

    def _stream_settings(self) -> dict[str, str]:
        conf = dict(_STATE_STORE_SETTINGS)
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        if files.is_local_filesystem(self.spark, self.checkpoint):
            conf.update(_MOUNTED_CHECKPOINT_SETTINGS)
        return conf

    @property
    def _signals(self) -> str:
        return f"{self.checkpoint}{SIGNALS_SUFFIX}"


def to_event_time(state_time: Column | str) -> Column:
    """Convert a shifted timestamp from a watermarked stream's state back to event time."""
    return shift_timestamp(state_time, -_STATE_TIME_OFFSET)


def event_time_window() -> Column:
    return struct(
        *(to_event_time(f"window.{bound}").alias(bound) for bound in ("start", "end"))
    )


def job_name(query: StreamingQuery) -> str:
    return query.name.partition("@")[0]


def start_all(
    start_fns: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already started and re-raise."""
    queries = []
    try:
        for start_fn in start_fns:
            queries.append(start_fn())
    except BaseException:
        stop_all(queries)
        raise
    return queries


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def await_all(
    queries: Collection[StreamingQuery],
    on_poll: Callable[[], None] = lambda: None,
    poll_seconds: int = 5,
) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or on an interrupt."""
    try:
        while True:
            active = [query for query in queries if query.isActive]
            on_poll()
            for query in queries:
                if error := query.exception():
                    raise error
            if not active:
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        stop_all(queries)
