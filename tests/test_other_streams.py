"""Tests for streaming jobs whose output no single SQL query defines, and for stream monitoring."""

import logging
import threading
from collections import defaultdict
from datetime import timedelta

import pytest

from tests import tapes
from tests.comparing import query_rows, to_sorted_rows
from tests.rough_replay import play_roughly
from tests.tapes import add, visit_event
from tillstream.functions.times import DAY, MICROSECOND
from tillstream.operators.fraud import CartRule
from tillstream.plans.fraud.queries import fraud_wall_clock_stream
from tillstream.plans.landing.queries import drop_resent_records_stream
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.enrichment import start_enrichment
from tillstream.streaming.fraud import (
    start_fraud_alerts,
    start_processing_time_fraud_alerts,
)
from tillstream.streaming.landing import start_deduplication, start_ingestion
from tillstream.streaming.monitor import ProgressMonitor
from tillstream.streaming.replay import Replay


def test_deduplication_is_exactly_once_across_restarts_and_crash(
    spark, odd_shop, monkeypatch
):
    monkeypatch.setattr(Replay, "play", play_roughly)
    deduplicated = to_sorted_rows(drop_resent_records_stream(spark, odd_shop))
    assert [row[:2] for row in deduplicated] == query_rows(
        odd_shop, "SELECT DISTINCT ts, value FROM topic"
    )
    assert set(deduplicated) <= set(
        query_rows(odd_shop, "SELECT ts, value, seq FROM topic")
    )


def test_eviction_bounds_deduplication_state(live):
    def start_query(app):
        return start_deduplication(app, live.table("unique"), forget=True)

    live.send([(0, None), (0, None), (0, b""), (1, b"")])
    live.run(start_query)
    live.send([(1, b""), (600, b"")])
    [query] = live.run(start_query)
    expected = [
        (tapes.timestamp_at(0), None),
        *((tapes.timestamp_at(second), b"") for second in (0, 1, 600)),
    ]
    assert live.rows("unique", "ts timestamp, value binary") == expected
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1

    live.send([(2, b"late, but the first of its kind")])
    live.run(start_query)
    assert len(live.rows("unique", "seq bigint")) == len(expected) + 1


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("flood_rows", [1000, 2], ids=["no flood", "floods"])
def test_processing_time_alerts_treat_backlog_as_simultaneous(
    spark, odd_shop, monkeypatch, flood_rows
):
    monkeypatch.setattr("tillstream.operators.ordered.FLOOD_ROWS", flood_rows)
    carts, expected = defaultdict(set), []
    for _, seq, user, item in query_rows(
        odd_shop, "SELECT ts, seq, user_id, item_url FROM topic_adds"
    ):
        carts[user].add(item)
        if len(carts[user]) >= 2:
            expected.append((seq, user, len(carts[user])))
    alerts = fraud_wall_clock_stream(spark, odd_shop)
    assert to_sorted_rows(alerts.select("seq", "user_id", "n_items")) == sorted(
        expected
    )
    assert alerts.select("processed_at").distinct().count() == 1


@pytest.mark.parametrize(("lookback", "expected"), [(DAY, [(2, 2)]), (MICROSECOND, [])])
def test_processing_time_alerts_track_items_across_batches(live, lookback, expected):
    rule = CartRule(2, lookback)
    for second, item in ((0, "a"), (1e7, "b")):
        live.send([(second, add("1", item))])
        live.run(
            lambda app: start_processing_time_fraud_alerts(
                app, live.table("alerts"), rule
            )
        )
    assert live.rows("alerts", "seq bigint, n_items bigint") == expected


def test_enrichment_reports_counters_per_batch(spark, live, caplog):
    users = tapes.make_df(spark, "shop_users", [{"id": 1}])
    live.configure(topic=FolderTopic(str(live.topic), batch_bytes=1))
    live.send([(0, visit_event("1")), (1, b"made-up junk")])
    live.send([(2, visit_event("")), (3, visit_event("guest"))])
    with caplog.at_level(logging.INFO, "tillstream"):
        live.run(
            lambda app: start_enrichment(
                app, users, live.table("x"), live.table("counters")
            )
        )
    columns = (
        "batch_no",
        "n_records",
        "n_unreadable",
        "n_no_user",
        "n_unmatched",
        "n_enriched",
    )
    counters = live.rows(
        "counters", ", ".join(f"{column} bigint" for column in columns)
    )
    assert counters == [(0, 2, 1, 0, 0, 1), (1, 2, 0, 1, 1, 0)]
    assert "enrichment batch 1" in caplog.text


def test_backlog_counts_unread_records_after_restart(live):
    live.configure(topic=FolderTopic(str(live.topic), batch_bytes=1))
    for n_files in (8, 4):
        for _ in range(n_files):
            live.send([(0, b""), (100, b"")])
        queries = live.run(lambda app: start_ingestion(app, live.table("events")))
    ProgressMonitor(live.app, queries, live.table("report")).poll()
    report = live.rows(
        "report", "batch_no bigint, n_records bigint, backlog_records bigint"
    )
    assert report == [(8, 2, 6), (9, 2, 4), (10, 2, 2), (11, 2, 0)]


def test_late_records_are_quarantined_with_warning(live, caplog):
    for seconds in ([3610], [10, 3600]):
        live.send([(second, add("1", "a")) for second in seconds])
        queries = live.run(
            lambda app: start_fraud_alerts(app, live.table("alerts"), CartRule(2))
        )
    late_records = live.rows(
        "progress/late_records", "job_name string, seq bigint, ts timestamp"
    )
    assert late_records == [("fraud", 2, tapes.timestamp_at(10))]
    ProgressMonitor(live.app, queries, live.table("report")).poll()
    report = live.rows(
        "report", "n_dropped_late bigint, backlog_records bigint, status string"
    )
    assert report == [(1, 0, "dropping")]
    assert "dropping" in caplog.text


def test_monitor_warns_on_stalled_job(live, caplog):
    blocked = threading.Event()
    released = threading.Event()

    def blocking_sink(batch):
        blocked.set()
        released.wait(60)

    live.send([(0, b"")])
    query = live.app.start("stuck", live.app.records(), blocking_sink)
    monitor = ProgressMonitor(
        live.app, [query], live.table("report"), stall_after=timedelta(0)
    )
    assert blocked.wait(60)
    monitor.poll()
    monitor.poll()
    released.set()
    monitor.watch()
    report = live.rows("report", "job_name string, status string")
    assert set(report) == {("stuck", "stalled"), ("stuck", "slow")}
    assert "stalled" in caplog.text
