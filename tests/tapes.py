"""Helpers for building small, hand-written shop tables. All data is synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.schemas import ALL_FIELDS

START = datetime(2024, 1, 1, tzinfo=UTC)

_NUMBER = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_USER_FIELDS = {
    "id": _NUMBER,
    "birthdate": pa.date32(),
    "country_code": _TEXT,
    "web_user_agent": _TEXT,
}

SCHEMAS = {
    "event_records": {
        **dict.fromkeys(("seq", "partition_id", "record_offset"), _NUMBER),
        **dict.fromkeys(("ts", "arrived_at"), _TIME),
        "value": pa.binary(),
    },
    "event_history": {"seq": _NUMBER, "ts": _TIME, **dict.fromkeys(ALL_FIELDS, _TEXT)},
    "shop_users": _USER_FIELDS,
    "user_changes": {
        "change_id": _NUMBER,
        "changed_at": _TIME,
        "change_kind": _TEXT,
        **_USER_FIELDS,
    },
    "job_batches": {
        "job_name": _TEXT,
        **dict.fromkeys(("run_no", "batch_no", "partition_id"), _NUMBER),
        **dict.fromkeys(("from_offset", "until_offset"), _NUMBER),
        "finished_at": _TIME,
    },
    "fraud_reviews": {
        "review_id": _NUMBER,
        "user_id": _TEXT,
        "reviewed_at": _TIME,
        "is_fraud": pa.bool_(),
    },
    "order_values": {
        "entry_id": _NUMBER,
        "booked_at": _TIME,
        "order_id": _TEXT,
        "amount_cents": _NUMBER,
    },
    "channel_costs": {
        "cost_id": _NUMBER,
        "cost_date": pa.date32(),
        "channel": _TEXT,
        "cost_cents": _NUMBER,
    },
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def visit_event(user: str | None, channel: str | None = None, **extra_fields) -> dict:
    return {"user_id": user, "event_name": "visit", "channel": channel, **extra_fields}


def add(user: str | int | None, item: str | None) -> dict:
    return {"user_id": user, "event_name": "add_to_cart", "item_url": item}


def order_event(user: str | None, order_id: str | None = None, **extra_fields) -> dict:
    return {
        "user_id": user,
        "event_name": "order_confirmed",
        "order_id": order_id,
        **extra_fields,
    }


def user_change(
    change_id: int, kind: str, account_id: int, seconds: float = 0, **profile
) -> dict:
    metadata = {"change_id": change_id, "changed_at": timestamp_at(seconds)}
    return {**metadata, "change_kind": kind, "id": account_id, **profile}


def records(
    timed_events: Iterable[tuple[float, dict | bytes | None]], first_seq: int = 1
) -> list[dict]:
    """Build raw records from (seconds, payload) pairs, with arrival time equal to event time."""
    return [
        {
            "seq": seq,
            "partition_id": 0,
            "record_offset": seq,
            "ts": timestamp_at(seconds),
            "arrived_at": timestamp_at(seconds),
            "value": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for seq, (seconds, payload) in enumerate(timed_events, first_seq)
    ]


def history(timed_events: Iterable[tuple[float, dict]]) -> list[dict]:
    numbered_events = enumerate(timed_events, 1)
    return [
        {"seq": seq, "ts": timestamp_at(seconds), **event}
        for seq, (seconds, event) in numbered_events
    ]


def table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def events(
    spark: SparkSession, timed_events: Iterable[tuple[float, dict]]
) -> DataFrame:
    return make_df(spark, "event_history", history(timed_events))


def publish(topic_dir: Path, rows: Sequence[dict]) -> None:
    """Append a Parquet file to a file-based topic, with a later mtime than the existing files."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(topic_dir.glob("*.parquet")))
    # Write to a hidden file and rename it, so a running job never reads a partial file.
    temp_path = topic_dir / ".draft"
    pq.write_table(table("event_records", rows), temp_path)
    mtime = START.timestamp() + file_index
    os.utime(temp_path, (mtime, mtime))
    temp_path.rename(topic_dir / f"{file_index}.parquet")


def write_shop(directory: Path, topic_files: int = 1, **tables: Sequence[dict]) -> str:
    """Write all shop tables as Parquet. Tables that are not provided are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    topic_records = tables.get("event_records", [])
    for part in range(topic_files):
        start, end = (
            len(topic_records) * boundary // topic_files
            for boundary in (part, part + 1)
        )
        publish(directory / "event_records.parquet", topic_records[start:end])
    for name in SCHEMAS.keys() - {"event_records"}:
        pq.write_table(table(name, tables.get(name, [])), directory / f"{name}.parquet")
    return str(directory)


# One example of each case the four core jobs must handle. Sequence numbers start at 1.
CORE_EVENTS = [
    (0, visit_event("1", "ads", page="/home")),
    (1, add("1", "i1")),
    (2, add("1", "i2")),
    (2.5, add("1", "i2")),
    (6, add("1", "i3")),
    (7.6, add("1", "i4")),
    (8, visit_event("1", "email")),
    (9, order_event("1", "o1", order_email="a@shop.example")),
    (10, order_event("2", "o2")),
    (11, visit_event("2", "social")),
    (12, order_event("2", "o3")),
    (13, visit_event("3", "")),
    (14, visit_event("3", "ads")),
    (15, order_event("3", "o4", channel="ads")),
    (16, visit_event(None, "email")),
    (17, order_event(None, "o5")),
    (18, b"not json"),
    (19, add("4", "")),
    (20, add("guest-9", "i9")),
    (21, add(5, "i1")),
    *((20 + n, add("5", f"i{n}")) for n in range(2, 6)),
]

CORE_USERS = [
    {
        "id": 1,
        "birthdate": date(1990, 1, 2),
        "country_code": "GB",
        "web_user_agent": "UA1",
    },
    {"id": 2, "country_code": "FR"},
    {
        "id": 3,
        "birthdate": date(1985, 5, 6),
        "country_code": "DE",
        "web_user_agent": "UA3",
    },
]
