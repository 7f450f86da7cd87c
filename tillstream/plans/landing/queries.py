"""Ingestion, backfill and repair of the events table."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tillstream.operators import maintenance
from tillstream.operators.joins import LookupTable
from tillstream.operators.payloads import parse_events
from tillstream.plans.loads import iter_weekly_loads
from tillstream.sinks import LabeledSink
from tillstream.sinks.daily import DailyTable
from tillstream.sinks.folders import FolderTable
from tillstream.sources.schemas import EVENT_FIELDS, build_string_schema
from tillstream.sources.shop import Shop
from tillstream.sources.topics import StartPosition
from tillstream.streaming.app import await_all
from tillstream.streaming.landing import start_deduplication, start_ingestion
from tillstream.streaming.replay import Replay
from tillstream.workspace import new_temp_path

_EVENT_COLUMNS_DDL = build_string_schema(*EVENT_FIELDS)


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record in the topic into all declared payload fields.

    A starting point for exploring raw traffic. A malformed record yields a row of nulls.
    """
    return parse_events(Shop(spark, data_dir).records())


def land_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records into the events table, with their six fields unmodified.

    Topic retention is limited, so analysts need a durable copy. Nothing is trimmed, imputed or
    filtered: the table has one row per record, including duplicate, late and malformed records.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive, in_any_order=True)
    table = replay.table("events")
    replay.play(lambda app: start_ingestion(app, table))
    return table.read(f"seq bigint, ts timestamp, {_EVENT_COLUMNS_DDL}")


def land_from_latest_stream(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = datetime(2024, 2, 19, tzinfo=UTC),
    stop: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Simulate an ingestion job that starts from the latest offsets, stops and restarts.

    The backlog must be skipped only on the first start. Records that arrived before
    ``first_start`` are excluded; those that arrived at or after ``stop`` are ingested by the second
    run, which resumes from the checkpoint. ``run_no`` identifies the run that ingested each row.
    """
    shop = Shop(spark, data_dir)
    replay = Replay(spark, shop.archive)
    table = replay.table("events")
    app = replay.on_empty_topic(StartPosition.LATEST)

    arrived_at = col("arrived_at")
    for run_no, arrival_filter in (
        (1, arrived_at < first_start),
        (1, (arrived_at >= first_start) & (arrived_at < stop)),
        (2, arrived_at >= stop),
    ):
        app.topic.publish(shop.records().filter(arrival_filter))
        await_all([start_ingestion(app, LabeledSink(table, {"run_no": run_no}))])
    return table.read(f"seq bigint, run_no int, ts timestamp, {_EVENT_COLUMNS_DDL}")


def compact_landed_events(
    spark: SparkSession,
    data_dir: str,
    midway: datetime = datetime(2024, 2, 26, tzinfo=UTC),
) -> DataFrame:
    """Ingest the topic into a date-partitioned table and compact its small files.

    Every batch adds files to each partition it touches, which slows all readers. Records are
    ingested one arrival week at a time, and the table is compacted at ``midway`` and at the end.
    Rows are unchanged; ``n_day_files`` is the final number of files in each row's partition.
    """
    shop = Shop(spark, data_dir)
    replay = Replay(spark, shop.archive)
    table = DailyTable(spark, replay.path("events"))
    app = replay.on_empty_topic()
    for arrival_filter in (col("arrived_at") < midway, col("arrived_at") >= midway):
        for _, week_df in iter_weekly_loads(
            shop.records().filter(arrival_filter), "arrived_at"
        ):
            app.topic.publish(week_df)
            await_all([start_ingestion(app, table)])
        table.compact()

    events = table.read(f"seq bigint, ts timestamp, {_EVENT_COLUMNS_DDL}")
    file_counts = events.groupBy("event_date").agg(
        count_distinct("file").alias("n_day_files")
    )
    joined_df = LookupTable(file_counts, "event_date").join(events)
    return joined_df.select("seq", "ts", "event_date", *EVENT_FIELDS, "n_day_files")


def drop_resent_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries and republish the topic with one record per event.

    Retries inflate every downstream count. Records with the same timestamp and payload bytes are
    duplicates, regardless of their partition or how far apart they arrive.
    """
    replay = Replay(spark, Shop(spark, data_dir).archive, in_any_order=True)
    target = replay.table("unique-events")
    replay.play(lambda app: start_deduplication(app, target))
    return target.read("ts timestamp, value binary, seq bigint")


def backfill_redacted_events(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill a date-partitioned table from the topic, with order e-mails redacted.

    Use it to populate a new table or reprocess a date range. Records are partitioned by UTC event
    date, and a rerun overwrites only the requested partitions.
    """
    records = Shop(spark, data_dir).records()
    return maintenance.backfill(
        records, target or new_temp_path(spark, "events"), first_day, last_day
    )


def land_missed_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the records that the ingestion job skipped or has not reached to the events table.

    A job that ran without a checkpoint left offset gaps at each restart. These are found from its
    offset range log; ``cause`` distinguishes a gap ('skipped') from the unread tail ('pending').
    Records already in the table are not appended again.
    """
    shop = Shop(spark, data_dir)
    table = FolderTable(spark, target or new_temp_path(spark, "events"))
    maintenance.append_missed_records(shop.records(), shop.job_batches(), table)
    events = table.read(f"seq bigint, ts timestamp, cause string, {_EVENT_COLUMNS_DDL}")
    return events.filter(col("cause").isNotNull())


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store valid records as events, then return the quarantined records with failure reasons.

    A quarantined record keeps its raw payload, partition and offset, so that its producer can be
    traced and the record can be fixed and resent.
    """
    records = Shop(spark, data_dir).records()
    _, invalid_df = maintenance.split_by_validity(
        records, target or new_temp_path(spark, "validated")
    )
    return invalid_df.select("seq", "partition_id", "record_offset", "reason", "value")


def history_remove_replays(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the event history partitioned by date, removing duplicates from replayed batches.

    Rows are deduplicated on ``seq``, with the original row count in ``n_copies``. The job fails if
    any event is missing from the new table, so the old one can be safely retired once it succeeds.
    """
    history = Shop(spark, data_dir).raw_history()
    return maintenance.deduplicate_history(
        history, target or new_temp_path(spark, "history")
    )
