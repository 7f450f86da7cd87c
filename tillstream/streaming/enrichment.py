"""Streaming jobs that enrich events with user profiles and republish them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.privacy import SecretKey
from tillstream.operators.enrichment import (
    COUNTER_COLUMNS,
    build_batch_matcher,
    to_encrypted_messages,
    to_enriched_messages,
    count_outcomes,
)
from tillstream.operators.privacy import redact_addresses
from tillstream.sinks import Sink
from tillstream.streaming.app import MicroBatch, StreamApp
from tillstream.workspace import materialize, compute_aggregates

log = logging.getLogger(__name__)


def start_enrichment(
    app: StreamApp,
    users: DataFrame,
    target: Sink,
    metrics_sink: Sink | None = None,
    redact_pages: bool = False,
) -> StreamingQuery:
    """Publish events from known users as JSON, adding the profile and dropping the email address.

    ``users`` is read once at startup; restart the job to pick up changes. If ``metrics_sink`` is
    set, each batch also reports counts of enriched records and of skipped records by reason. With
    ``redact_pages``, email addresses in ``page`` are also redacted.
    """
    excluded_cols = ("item_url", "order_email", "channel")
    unused_metric_cols = ("arrived_at", "readable") if metrics_sink is None else ()
    match_users = build_batch_matcher(
        users, unused=(*excluded_cols, *unused_metric_cols)
    )

    def build_messages(matched_df: DataFrame) -> DataFrame:
        return to_enriched_messages(
            redact_addresses(matched_df, ["page"]) if redact_pages else matched_df
        )

    def publish(batch: MicroBatch) -> None:
        batch.send(build_messages(match_users(batch.rows)), target)

    def publish_with_metrics(batch: MicroBatch) -> None:
        joined_df = match_users(batch.rows, keep_unmatched=True)
        events = materialize(joined_df.drop(*excluded_cols))
        batch.send(build_messages(events.filter("matched")), target)
        _report(batch, count_outcomes(events), metrics_sink)

    process_batch = publish if metrics_sink is None else publish_with_metrics
    return app.start("enrich", app.records(), process_batch, single_pass=True)


def _report(batch: MicroBatch, counts: DataFrame, metrics_sink: Sink) -> None:
    counts = materialize(counts)
    batch.send(
        counts.withColumn("batch_no", lit(batch.number).cast("bigint")), metrics_sink
    )
    totals = compute_aggregates(
        counts, **{name: F.sum(name) for name in COUNTER_COLUMNS}
    )
    log.info("enrichment batch %d: %s", batch.number, totals.asDict())


def start_encrypted_enrichment(
    app: StreamApp, users: DataFrame, target: Sink, key: bytes
) -> StreamingQuery:
    """Publish enriched events with the email, birthdate and user agent encrypted with ``key``."""
    secret_key = SecretKey(app.spark, key)
    excluded_cols = ("arrived_at", "readable", "page", "item_url", "channel")
    match_users = build_batch_matcher(users, unused=excluded_cols)

    def process_batch(batch: MicroBatch) -> None:
        batch.send(to_encrypted_messages(match_users(batch.rows), secret_key), target)

    return app.start("encrypt", app.records(), process_batch, single_pass=True)
