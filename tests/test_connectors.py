"""Tests for the file, JDBC and Kafka sources and sinks.

JDBC tests use an embedded Derby database. Kafka requires a broker, so only the inputs to and
outputs from Spark's Kafka connector are tested.
"""

import json
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, day, lit, xxhash64

from tests import tapes
from tests.comparing import to_sorted_rows
from tests.tapes import CORE_EVENTS, CORE_USERS, add, visit_event
from tillstream import files
from tillstream.operators.fraud import CartRule
from tillstream.sinks.database import DatabaseTable
from tillstream.sinks.folders import (
    FolderTable,
    KeyedTable,
    ParquetFolder,
    SnapshotTable,
)
from tillstream.sinks.kafka import KafkaSink, to_kafka_messages
from tillstream.sources.schemas import KAFKA_SOURCE_SCHEMA
from tillstream.sources.topics import (
    KafkaDumpTopic,
    FolderTopic,
    KafkaTopic,
    ReadPosition,
    StartPosition,
    records_from_kafka,
)
from tillstream.sources.users import read_database_users
from tillstream.streaming.fraud import start_on_time_fraud_alerts
from tillstream.streaming.landing import start_archiving, start_ingestion


@pytest.fixture
def database() -> str:
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def make_seq_df(spark, *values: int):
    return spark.createDataFrame([(value,) for value in values], "seq bigint")


def test_folder_table_write_is_idempotent_per_load(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    assert to_sorted_rows(table.read("seq bigint")) == []
    table.write(make_seq_df(spark, 1, 2), "first")
    FolderTable(spark, str(tmp_path)).write(make_seq_df(spark, 1, 2), "first")
    table.write(make_seq_df(spark, 3), "second")
    assert to_sorted_rows(table.read("seq bigint")) == [(1,), (2,), (3,)]


def test_folder_table_ignores_uncommitted_files(spark, tmp_path):
    attempt_dir = tmp_path / "load=first" / "attempt=crashed"
    attempt_dir.mkdir(parents=True)
    (attempt_dir / "part-0.parquet").write_bytes(b"half a file, made up for the test")
    table = FolderTable(spark, str(tmp_path))
    assert table.loads() == []
    table.write(make_seq_df(spark, 1), "first")
    assert to_sorted_rows(table.read("seq bigint")) == [(1,)]


def test_snapshot_replace_deletes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(make_seq_df(spark, 0))
    table = SnapshotTable(spark, str(tmp_path))
    for version in (1, 2, 3):
        table.replace(make_seq_df(spark, version))
    assert to_sorted_rows(table.read("seq bigint")) == [(3,)]
    assert list(map(int, FolderTable(spark, str(tmp_path)).loads())) == [0, 2, 3]


@pytest.mark.parametrize(
    ("keeping", "kept"), [({}, 4), ({"least": ["n"]}, 1), ({"greatest": ["n"]}, 9)]
)
def test_compaction_preserves_upserts(spark, tmp_path, keeping, kept):
    schema = "key string, n int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], compact_every=2, **keeping
    )
    table.upsert(spark.createDataFrame([("once", 0)], schema))
    for n in (5, 1, 9, 6, 4):
        table.upsert(spark.createDataFrame([(None, n), ("a", n)], schema))
    assert to_sorted_rows(table.read()) == [(None, kept), ("a", kept), ("once", 0)]
    keys_df = spark.createDataFrame([(None,), (None,), ("other",)], "key string")
    assert to_sorted_rows(table.read(keys_of=keys_df)) == [(None, kept)]
    assert len(FolderTable(spark, str(tmp_path)).loads()) <= 5


def test_large_table_is_rewritten_only_for_large_upserts(spark, tmp_path):
    def make_df(n_rows: int):
        return spark.range(n_rows).select("id", xxhash64("id", lit(n_rows)).alias("n"))

    def count_full_snapshots() -> int:
        return sum(
            load.endswith("whole") for load in FolderTable(spark, str(tmp_path)).loads()
        )

    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], compact_every=2
    )
    for n_rows in (100_000, 1, 2, 3):
        table.upsert(make_df(n_rows))
    assert count_full_snapshots() == 1
    table.upsert(make_df(50_000))
    assert (count_full_snapshots(), table.read().count()) == (2, 100_000)


def test_database_write_is_idempotent_without_primary_key(spark, database):
    make_seq_df(spark, 0).toDF("SEQ").write.jdbc(database, "events")
    table = DatabaseTable(database, "events", columns=["seq"])
    for load_id in ("first", "first", "second"):
        table.write(make_seq_df(spark, 1, 1).withColumn("extra", lit(0)), load_id)
    assert to_sorted_rows(table.read(spark)) == [(0,), *[(1,)] * 4]


def test_failed_database_write_is_cleaned_up_and_retryable(spark, database):
    table = DatabaseTable(database, "events", column_types={"seq": "SMALLINT"})
    with pytest.raises(Py4JJavaError, match="outside the range"):
        table.write(make_seq_df(spark, 1, 2**40), "first")
    table.write(make_seq_df(spark, 2), "first")
    assert to_sorted_rows(table.read(spark)) == [(2,)]
    tables_df = spark.read.jdbc(database, "(SELECT tablename FROM sys.systables) names")
    assert to_sorted_rows(tables_df.filter("tablename LIKE 'EVENTS%'")) == [
        ("EVENTS",),
        ("EVENTS_LOADS",),
    ]


def test_rows_staged_twice_by_task_retry_are_deduplicated(spark, database, monkeypatch):
    original_append = DatabaseTable._append
    retries = []

    def append_with_duplicate(table, name, df, **kwargs):
        original_append(table, name, df, **kwargs)
        if not retries and not df.isEmpty():
            retries.append(original_append(table, name, df))

    monkeypatch.setattr(DatabaseTable, "_append", append_with_duplicate)
    DatabaseTable(database, "events").write(make_seq_df(spark, 1, 2), "first")
    assert retries and to_sorted_rows(spark.read.jdbc(database, "events")) == [
        (1,),
        (2,),
    ]


def test_parquet_folder_writes_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    original_move = files.move_own_file

    def move_and_crash(*args):
        original_move(*args)
        raise OSError("a crash made up for the test")

    path = str(tmp_path / "events")
    df = make_seq_df(spark, 1, 1, 2, 3).repartition(3)
    make_seq_df(spark, 1).write.parquet(path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "move_own_file", move_and_crash)
        ParquetFolder(spark, path).write(df, "first")
    for _ in range(2):
        ParquetFolder(spark, path).write(df, "first")
    assert to_sorted_rows(spark.read.parquet(path)) == [(1,), (1,), (1,), (2,), (3,)]


def test_ingestion_creates_database_table(spark, live, database):
    table = DatabaseTable(database, "events")
    for batch in (CORE_EVENTS[:10], CORE_EVENTS[10:]):
        live.send(batch)
        live.run(lambda app: start_ingestion(app, table))
    rows = to_sorted_rows(table.read(spark).select("seq", "ts", "user_id", "channel"))
    assert [row[0] for row in rows] == list(range(1, 25))
    assert (rows[0], rows[16]) == (
        (1, tapes.timestamp_at(0), "1", "ads"),
        (17, tapes.timestamp_at(18), None, None),
    )


@pytest.mark.parametrize("users", [CORE_USERS, []], ids=["some", "none"])
def test_database_users_are_read_in_range_partitions(spark, database, users):
    expected_df = tapes.make_df(spark, "shop_users", users)
    source_df = expected_df.withColumns(
        {"id": col("id").cast("int"), "password": lit("made up")}
    )
    source_df.toDF(*map(str.upper, source_df.columns)).write.jdbc(database, "users")
    actual_df = read_database_users(spark, database, connections=2)
    assert (actual_df.dtypes, to_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        to_sorted_rows(expected_df),
    )
    assert actual_df.rdd.getNumPartitions() == (2 if users else 1)


def test_kafka_options_are_passed_to_connector_and_hidden_from_repr():
    security_options = {"kafka.sasl.jaas.config": "a made-up secret"}
    topic = KafkaTopic("broker:9092", options=security_options)
    sink = KafkaSink("broker:9092", "fraud-detection", security_options)
    common_options = {"kafka.bootstrap.servers": "broker:9092", **security_options}
    assert topic.connector_options(StartPosition.LATEST) == {
        **common_options,
        "subscribe": "events",
        "startingOffsets": "latest",
    }
    assert sink.connector_options() == {**common_options, "topic": "fraud-detection"}
    assert "secret" not in f"{topic} {sink}"


def test_kafka_rows_convert_to_records_with_unique_seq(spark):
    partition_offsets = [(0, 1), (0, 2**46), (1, 0), (60_000, 1)]
    kafka_df = spark.createDataFrame(
        [
            (b"key", b"value", partition, offset, tapes.START)
            for partition, offset in partition_offsets
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    records_df = records_from_kafka(kafka_df)
    assert records_df.dtypes == tapes.make_df(spark, "event_records", []).dtypes
    assert [row[1:3] for row in to_sorted_rows(records_df)] == partition_offsets
    assert records_df.select("seq").distinct().count() == len(partition_offsets)


def write_broker_rows(live, messages: list[tuple[float, bytes | None, dict]]) -> None:
    """Write messages in the Kafka source schema and configure them as the input topic.

    Each message is a tuple of (arrival time in seconds, event-time header, payload).
    """
    rows = [
        (
            b"key",
            json.dumps(event).encode(),
            "events",
            0,
            offset,
            tapes.timestamp_at(second),
            headers,
        )
        for offset, (second, time_header, event) in enumerate(messages)
        for headers in [time_header and [("other", b"7"), ("sent", time_header)]]
    ]
    live.spark.createDataFrame(rows, KAFKA_SOURCE_SCHEMA).write.mode("append").parquet(
        str(live.topic)
    )
    live.configure(topic=KafkaDumpTopic(str(live.topic), time_header="sent"))


def test_consumer_lag_does_not_mark_records_late(live):
    sent_header = str(int(tapes.START.timestamp()) * 10**6).encode()
    cart_adds = [
        (1, sent_header, add("1", "a")),
        (2, None, add("1", "b")),
        (601, sent_header, add("1", "c")),
    ]
    write_broker_rows(live, cart_adds)
    alerts_sink = live.table("alerts")
    late_sink = live.table("late")
    live.finish(
        lambda app: start_on_time_fraud_alerts(app, alerts_sink, CartRule(2), late_sink)
    )
    assert (live.rows("alerts", "seq bigint"), live.rows("late", "seq bigint")) == (
        [(1,)],
        [(2,)],
    )


def test_kafka_archive_is_readable_as_topic(spark, live):
    write_broker_rows(live, [(0, b"-1000000", {}), (86_400, b"made-up junk", {})])
    archive = ParquetFolder(spark, str(live.folder / "archive"), by="arrival_date")
    live.run(lambda app: start_archiving(app, archive))
    pre_epoch_ts = tapes.timestamp_at(-1 - tapes.START.timestamp())
    assert to_sorted_rows(FolderTopic(archive.path).read(spark)) == [
        (0, 0, 0, pre_epoch_ts, tapes.START, b"{}"),
        (1, 0, 1, tapes.timestamp_at(86_400), tapes.timestamp_at(86_400), b"{}"),
    ]
    archived_df = spark.read.parquet(archive.path).select(
        day("arrival_date"), "record_key"
    )
    assert to_sorted_rows(archived_df) == [(1, "key"), (2, "key")]


def test_rows_serialize_to_kafka_messages(spark):
    alert_df = spark.createDataFrame([(7, "{}")], "seq bigint, value string")
    notification_df = spark.createDataFrame(
        [("1", None)], "user_id string, n_items bigint"
    )
    assert to_sorted_rows(to_kafka_messages(alert_df)) == [("7", "{}")]
    assert to_sorted_rows(to_kafka_messages(notification_df)) == [
        (None, '{"user_id":"1"}')
    ]


def test_kafka_backlog_sums_offset_lag_across_partitions(spark):
    source = {
        "latestOffset": {"events": {"0": 10, "1": 5}},
        "endOffset": {"events": {"0": 4}},
    }
    topic = KafkaTopic("broker:9092")
    assert (
        topic.backlog(spark, ReadPosition([{"latestOffset": None}, source], "progress"))
        == 11
    )
    assert topic.backlog(spark, ReadPosition([], "progress")) is None
