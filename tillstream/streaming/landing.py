"""Streaming jobs that write records to the events table, an archive, or a deduplicated topic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import utc_date
from tillstream.operators.joins import LookupTable
from tillstream.operators.ordered import union_by_name
from tillstream.operators.payloads import parse_events
from tillstream.operators.privacy import redact
from tillstream.sinks import Sink
from tillstream.sources.schemas import EVENT_FIELDS
from tillstream.streaming.app import MicroBatch, StreamApp


def start_ingestion(
    app: StreamApp, table: Sink, redact_email: bool = False
) -> StreamingQuery:
    """Append every record to the events table. Malformed records become rows of nulls."""
    events = parse_events(app.records(), EVENT_FIELDS)
    if redact_email:
        events = redact(events)
    return app.forward("land", events, table)


def start_archiving(app: StreamApp, sink: Sink) -> StreamingQuery:
    """Archive every raw broker record, adding an ``arrival_date`` column to partition by."""
    records = app.records(with_key=True).withColumn(
        "arrival_date", utc_date("arrived_at")
    )
    return app.forward("archive", records, sink)


def start_deduplication(
    app: StreamApp, target: Sink, forget: bool = False
) -> StreamingQuery:
    """Deduplicate records by timestamp and payload bytes, and write them to ``target``.

    The state store holds a SHA-256 digest for every event ever seen, and only digests are shuffled.
    With ``forget``, digests expire after the application's allowed lateness, and older records pass
    through without deduplication.
    """
    # Include the length to distinguish a null payload (null length) from an empty one.
    header = concat_ws(" ", unix_micros("ts"), octet_length("value"), lit(":"))
    dedup_key = concat(header.cast("binary"), coalesce("value", lit(b"")))
    records = app.records().withColumn("digest", unhex(sha2(dedup_key, 256)))
    occurrences = records.withColumn(
        "sighting", struct(current_timestamp().alias("at"), "seq")
    )
    duplicates = (
        (app.watermarked(occurrences) if forget else occurrences)
        .groupBy("ts", "digest")
        .agg(F.min("sighting")["seq"].alias("first_seq"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
        .select("digest", "first_seq")
    )

    def process_batch(batch: MicroBatch) -> None:
        is_record = col("first_seq").isNull()
        first_seen = LookupTable(
            batch.rows.filter(~is_record).select(*duplicates.columns), "digest"
        )
        new_records = batch.rows.filter(is_record).drop("first_seq")
        deduplicated = first_seen.join(
            new_records, "left_anti", col("seq") != col("first_seq")
        )
        batch.send(deduplicated.drop("digest"), target)

    return app.start(
        "drop-resent", union_by_name(records, duplicates), process_batch, mode="update"
    )
