"""Tests for ingestion, enrichment, cart alerts and attribution against hand-computed results.

All users and email addresses are fictitious.
"""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import tapes
from tests.live import StreamTestHarness
from tests.tapes import CORE_EVENTS, CORE_USERS, add, order_event, visit_event
from tillstream.operators.fraud import CartRule
from tillstream.sources.topics import FolderTopic, StartPosition
from tillstream.streaming.app import await_all, start_all
from tillstream.streaming.enrichment import start_enrichment
from tillstream.streaming.fraud import start_fraud_alerts
from tillstream.streaming.landing import start_ingestion
from tillstream.streaming.together import CoreJobSinks, start_core_jobs

ATTRIBUTION_SCHEMA = "user_id string, order_id string, marketing_channel string"


class TestAllFourTogether:
    @pytest.fixture(scope="class")
    @classmethod
    def done(cls, spark, tmp_path_factory) -> StreamTestHarness:
        """Run the core jobs on two batches, restarting midway through the first cart burst."""
        live = StreamTestHarness(spark, tmp_path_factory.mktemp("core"))
        sink_names = ("events", "messages", "alerts", "attributions", "rejects")
        sinks = CoreJobSinks(*map(live.table, sink_names))
        users_df = tapes.make_df(spark, "shop_users", CORE_USERS)

        def start_jobs(app):
            return start_core_jobs(app, users_df, sinks, CartRule(min_items=2))

        live.send(CORE_EVENTS[:3])
        live.run(start_jobs)
        live.send(CORE_EVENTS[3:])
        live.finish(start_jobs)
        return live

    def test_ingests_every_record_unchanged(self, done):
        rows = done.rows(
            "events", "seq bigint, user_id string, order_email string, channel string"
        )
        assert [row[0] for row in rows] == list(range(1, 25))
        assert rows[7] == (8, "1", "a@shop.example", None)
        assert rows[11] == (12, "3", None, "")
        assert rows[16] == (17, None, None, None)
        assert rows[19] == (20, "5", None, None)

    def test_enriches_events_of_known_users(self, done):
        messages = dict(done.rows("messages", "seq bigint, value string"))
        assert list(messages) == list(range(1, 15))
        assert messages[1] == (
            '{"user_id":"1","birthdate":"1990-01-02","country_code":"GB","web_user_agent":"UA1",'
            '"event_name":"visit","page":"/home","order_email":"[Redacted]"}'
        )
        assert messages[9] == (
            '{"user_id":"2","country_code":"FR","event_name":"order_confirmed",'
            '"order_email":"[Redacted]"}'
        )
        assert not any("@" in message for message in messages.values())

    def test_alerts_on_each_cart_add_in_burst(self, done):
        alerts = done.rows("alerts", "seq bigint, n_items bigint, value string")
        counts = {seq: n_items for seq, n_items, _ in alerts}
        assert counts == {3: 2, 4: 2, 5: 3, 6: 2, 21: 2, 22: 3, 23: 4, 24: 5}
        assert json.loads(alerts[0][2]) == {
            "user_id": "1",
            "alert": "potential fraud detected",
        }

    def test_attributes_orders_to_first_touch_channel(self, done):
        assert done.rows("attributions", ATTRIBUTION_SCHEMA) == [
            (None, "o5", "email"),
            ("1", "o1", "ads"),
            ("2", "o2", "organic"),
            ("2", "o3", "social"),
            ("3", "o4", "organic"),
        ]
        assert done.rows("rejects", ATTRIBUTION_SCHEMA) == []


def test_startup_failure_stops_other_jobs(live):
    live.configure(once=False)
    started_queries = []

    def start_ingestion_job():
        started_queries.append(start_ingestion(live.app, live.table("events")))
        return started_queries[0]

    with pytest.raises(ValueError, match="cart rule"):
        start_all(
            [
                start_ingestion_job,
                lambda: start_fraud_alerts(live.app, live.table("x"), CartRule(0)),
            ]
        )
    assert not started_queries[0].isActive


def test_runtime_failure_stops_other_jobs(live):
    class FailingSink:
        def write(self, df, load):
            raise OSError("the disk is full")

    live.configure(once=False)
    live.send([(0, visit_event("1"))])
    healthy_query = start_ingestion(live.app, live.table("events"))
    failing_query = live.app.forward("broken", live.app.records(), FailingSink())
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_all([healthy_query, failing_query], poll_seconds=1)
    assert not healthy_query.isActive


def test_ingestion_can_redact_emails(live):
    live.send(
        [(0, order_event("1", order_email="a@shop.example")), (1, visit_event("1"))]
    )
    live.run(lambda app: start_ingestion(app, live.table("events"), redact_email=True))
    assert live.rows("events", "order_email string") == [("[Redacted]",)] * 2


def test_checkpoint_overrides_start_position(live):
    live.configure(topic=FolderTopic(str(live.topic), StartPosition.LATEST))
    for second in range(3):
        live.send([(second, visit_event("1"))])
        live.run(lambda app: start_ingestion(app, live.table("events")))
    assert live.rows("events", "seq bigint") == [(2,), (3,)]


def test_enrichment_reads_user_table_once_per_run(spark, live):
    live.configure(once=False)
    path = live.folder / "users.parquet"
    pq.write_table(tapes.table("shop_users", [{"id": 1, "country_code": "GB"}]), path)
    query = start_enrichment(
        live.app, spark.read.parquet(str(path)), live.table("messages")
    )
    try:
        pq.write_table(
            tapes.table("shop_users", [{"id": 1, "country_code": "FR"}]), path
        )
        live.send([(0, visit_event("1"))])
        query.processAllAvailable()
    finally:
        query.stop()
    [(message,)] = live.rows("messages", "value string")
    assert json.loads(message)["country_code"] == "GB"


def test_enrichment_can_redact_emails_in_page_urls(spark, live):
    users_df = tapes.make_df(spark, "shop_users", CORE_USERS)
    live.send([(0, visit_event("1", page="/news?to=a%40shop.example&issue=7"))])
    live.run(
        lambda app: start_enrichment(
            app, users_df, live.table("messages"), redact_pages=True
        )
    )
    [(message,)] = live.rows("messages", "value string")
    assert json.loads(message)["page"] == "/news?to=[Redacted]&issue=7"


def test_five_item_rule_alerts_on_fifth_item(live):
    live.send(CORE_EVENTS)
    live.finish(
        lambda app: start_fraud_alerts(app, live.table("alerts"), CartRule(min_items=5))
    )
    assert live.rows("alerts", "seq bigint, user_id string") == [(24, "5")]


def test_alerts_wait_for_watermark_then_evict_state(live):
    def start_job(app):
        return start_fraud_alerts(app, live.table("alerts"), CartRule(min_items=2))

    live.send([(12, add("1", "b")), (13, add("1", "c"))])
    live.run(start_job)
    assert live.rows("alerts", "seq bigint") == []

    live.send([(10, add("1", "a")), (610, add("2", "a"))])
    [query] = live.run(start_job)
    assert live.rows("alerts", "seq bigint, n_items bigint") == [(1, 2), (2, 3)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_far_future_timestamps_do_not_make_other_events_late(live):
    def start_job(app):
        return start_fraud_alerts(app, live.table("alerts"), CartRule(min_items=2))

    live.send([(1e8, add("hasty", "a")), (1e8, add("hasty", "b"))], arrival=0)
    live.run(start_job)
    live.send([(10, add("1", "a")), (11, add("1", "b")), (610, add("2", "a"))])
    live.run(start_job)
    assert live.rows("alerts", "user_id string") == [("1",)]
    live.finish(start_job)
    assert live.rows("alerts", "user_id string") == [("1",), ("hasty",)]
