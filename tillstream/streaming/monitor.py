"""Progress metrics for streaming jobs, with warnings when a job stalls or drops late records."""

import json
import logging
from collections.abc import Collection, Iterator
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import MINUTE
from tillstream.sinks import Sink
from tillstream.sources.topics import ReadPosition
from tillstream.streaming.app import (
    INPUT_OBSERVATION_NAME,
    StreamApp,
    await_all,
    job_name,
)

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "job_name string, batch_no bigint, started_at timestamp, seconds double, n_records bigint, "
    "records_per_second double, backlog_records bigint, state_rows bigint, state_bytes bigint, "
    "n_dropped_late bigint, status string"
)


class ProgressMonitor:
    """Writes a metrics row for each completed micro-batch and whenever a job stalls.

    ``status`` is 'ok'; 'slow' if a batch took longer than ``stall_after``; 'dropping' if a batch
    dropped records beyond the allowed lateness; or 'stalled' if a job has been busy for longer than
    ``stall_after`` without completing a batch. Any status other than 'ok' is logged as a warning.
    """

    def __init__(
        self,
        app: StreamApp,
        queries: Collection[StreamingQuery],
        metrics_sink: Sink | None = None,
        stall_after: timedelta = 5 * MINUTE,
    ):
        self._app = app
        self._queries = queries
        self._report = metrics_sink
        self._stall_after = stall_after
        self._last_batch = {query.id: -1 for query in queries}
        self._busy_since: dict[str, datetime] = {}

    def watch(self, poll_seconds: int = 10) -> None:
        """Poll for progress until all queries have terminated."""
        await_all(self._queries, self.poll, poll_seconds)

    def poll(self) -> None:
        """Log progress since the last poll and write it to the metrics sink, if there is one."""
        rows = [row for query in self._queries for row in self._news(query)]
        for row in rows:
            log.log(
                logging.INFO if row["status"] == "ok" else logging.WARNING, "%s", row
            )
        if rows and self._report is not None:
            metrics_df = self._app.spark.createDataFrame(rows, PROGRESS_SCHEMA)
            self._report.write(metrics_df.coalesce(1), uuid4().hex)

    def _news(self, query: StreamingQuery) -> Iterator[dict]:
        for progress in query.recentProgress:
            if (
                progress.batchId > self._last_batch[query.id]
                and "addBatch" in progress.durationMs
            ):
                self._last_batch[query.id] = progress.batchId
                self._busy_since.pop(query.id, None)
                yield self._batch_row(job_name(query), json.loads(progress.json))

        now = datetime.now(UTC)
        if not (query.isActive and query.status["isTriggerActive"]):
            self._busy_since.pop(query.id, None)
        elif now - self._busy_since.setdefault(query.id, now) > self._stall_after:
            busy_since = self._busy_since.pop(query.id)
            yield {
                "job_name": job_name(query),
                "started_at": busy_since,
                "seconds": (now - busy_since).total_seconds(),
                "status": "stalled",
            }

    def _batch_row(self, job_name: str, progress: dict) -> dict:
        input_metrics = progress.get("observedMetrics", {}).get(
            INPUT_OBSERVATION_NAME, {}
        )
        position = ReadPosition(progress["sources"], self._app.folder(job_name))
        seconds = max(progress["durationMs"]["triggerExecution"], 1) / 1000

        def sum_state_metric(metric: str) -> int:
            return sum(operator[metric] for operator in progress["stateOperators"])

        status = "slow" if seconds > self._stall_after.total_seconds() else "ok"
        return {
            "job_name": job_name,
            "batch_no": progress["batchId"],
            "started_at": datetime.fromisoformat(progress["timestamp"]),
            "seconds": seconds,
            "n_records": input_metrics.get("n_records", 0),
            "records_per_second": input_metrics.get("n_records", 0) / seconds,
            "backlog_records": self._app.topic.backlog(self._app.spark, position),
            "state_rows": sum_state_metric("numRowsTotal"),
            "state_bytes": sum_state_metric("memoryUsedBytes"),
            "n_dropped_late": sum_state_metric("numRowsDroppedByWatermark"),
            "status": (
                "dropping" if sum_state_metric("numRowsDroppedByWatermark") else status
            ),
        }
