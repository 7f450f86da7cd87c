"""Batch jobs that backfill, repair, validate and deduplicate the events table."""

from datetime import UTC, date, datetime, time
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from tillstream.functions.times import DAY, utc_date
from tillstream.operators.delivery import find_undelivered_records
from tillstream.operators.payloads import parse_events, with_rejection_reason
from tillstream.operators.privacy import redact
from tillstream.sinks.folders import FolderTable, write_table
from tillstream.sources.schemas import ALL_FIELDS, EVENT_FIELDS


def backfill(
    records: DataFrame,
    target_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write redacted events partitioned by ``event_date`` and return the full table.

    Only the partitions being written are overwritten, so any date range can safely be rerun.
    """
    if first_day:
        records = records.filter(col("ts") >= datetime.combine(first_day, time(), UTC))
    if last_day:
        records = records.filter(
            col("ts") < datetime.combine(last_day + DAY, time(), UTC)
        )
    events = redact(parse_events(records, EVENT_FIELDS)).select(
        "seq", "ts", utc_date("ts").alias("event_date"), *EVENT_FIELDS
    )
    return write_table(events, target_path, by="event_date", replace_parts=True)


def append_missed_records(
    records: DataFrame, batches: DataFrame, table: FolderTable
) -> None:
    """Append records that the landing job never read and that are still missing from the table."""
    landed = table.read("seq bigint")
    missed = find_undelivered_records(records, batches, "land").join(
        landed, "seq", "left_anti"
    )
    table.write(
        parse_events(missed, EVENT_FIELDS, keep=["cause"]), f"repair-{uuid4().hex}"
    )


def split_by_validity(
    records: DataFrame, target_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid records parsed and quarantine invalid records unchanged; return both tables.

    The tables are two partitions of a single write, so each record is parsed once and lands in
    exactly one of them.
    """
    is_valid = col("reason").isNull()
    validated = with_rejection_reason(records).select(
        when(is_valid, "accepted").otherwise("quarantine").alias("outcome"),
        *(name for name in records.columns if name != "value"),
        *(when(is_valid, col(field)).alias(field) for field in ALL_FIELDS),
        "reason",
        when(~is_valid, col("value")).alias("value"),
    )
    written = write_table(validated, target_path, by="outcome")
    return (
        written.filter(col("outcome") == "accepted").select("seq", "ts", *ALL_FIELDS),
        written.filter(col("outcome") == "quarantine").select(
            *records.columns, "reason"
        ),
    )


def deduplicate_history(history: DataFrame, target_path: str) -> DataFrame:
    """Write deduplicated events with ``n_copies``, partitioned by date, and verify none were lost."""
    events = (
        history.groupBy("seq", "ts", *ALL_FIELDS)
        .agg(count("*").alias("n_copies"))
        .select(
            "seq", "ts", utc_date("ts").alias("event_date"), *ALL_FIELDS, "n_copies"
        )
    )
    # The groupBy spreads each date over all tasks. Rebalancing colocates dates and splits large ones.
    written = write_table(
        events.hint("rebalance", "event_date"), target_path, by="event_date"
    )
    check_no_events_lost(history, written)
    return written


def check_no_events_lost(source: DataFrame, written: DataFrame) -> None:
    n_lost = source.select("seq").distinct().join(written, "seq", "left_anti").count()
    if n_lost:
        raise RuntimeError(f"{n_lost} events are missing from the rewritten table")
