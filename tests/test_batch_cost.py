"""Test that per-batch reads, shuffles and writes scale with batch size, not with stored state."""

import random
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql.functions import col

from tests import tapes
from tests.comparing import max_partition_fraction, to_sorted_rows
from tests.live import StreamTestHarness
from tests.tapes import add, order_event, visit_event
from tillstream.operators.enrichment import build_batch_matcher
from tillstream.operators.fraud import CartRule
from tillstream.operators.order_book import AttributedOrderTable
from tillstream.session import settings
from tillstream.streaming.enrichment import start_encrypted_enrichment, start_enrichment
from tillstream.streaming.together import CoreJobSinks, start_core_jobs


def run_and_get_stages(spark, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    stage_ids = filter(
        get_stage_info, range(first_stage_id, context.dagScheduler().nextStageId())
    )
    return list(map(context.statusStore().lastStageAttempt, stage_ids))


def count_rows_written(spark, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle write and output records across its stages."""
    stages = run_and_get_stages(spark, action)
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def count_rows_read(spark, action: Callable[[], object]) -> int:
    return sum(stage.inputRecords() for stage in run_and_get_stages(spark, action))


def merge_into_book(live: StreamTestHarness) -> None:
    latest_file = max(live.topic.glob("*.parquet"))
    order_table = AttributedOrderTable(live.spark, str(live.folder / "book"))
    order_table.merge(live.spark.read.parquet(str(latest_file)), latest_file.stem)


@pytest.mark.parametrize("job", [merge_into_book])
def test_attribution_cost_scales_with_batch_size(live, job):
    def make_purchase_events(n_users: int, seconds: int) -> list[tuple]:
        user_ids = map(str, range(n_users))
        events = [
            (seconds, event)
            for user in user_ids
            for event in (visit_event(user), order_event(user, user))
        ]
        return [*events, (seconds + 600, order_event("last"))]

    live.send(make_purchase_events(5000, 0))
    job(live)
    live.send(make_purchase_events(5, 1000))
    assert 0 < count_rows_written(live.spark, lambda: job(live)) < 500


def test_large_user_table_is_not_reshuffled_and_hot_key_does_not_cause_skew(spark):
    empty_users_df = tapes.make_df(spark, "shop_users", [])
    users_df = empty_users_df.unionByName(
        spark.range(100_000), allowMissingColumns=True
    )
    timed_events = [(0, visit_event(str(n if n % 3 else 0))) for n in range(3000)]
    records_df = tapes.make_df(spark, "event_records", tapes.records(timed_events))
    disabled_optimizations = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, disabled_optimizations):
        match_users = build_batch_matcher(users_df)
        max_fractions = []
        assert (
            count_rows_written(
                spark,
                lambda: max_fractions.append(
                    max_partition_fraction(match_users(records_df))
                ),
            )
            < 20_000
        )
        assert (
            max_fractions[0] < 0.3
            and match_users(records_df).filter(col("matched")).count() == 3000
        )


def make_users_df(spark, ids):
    return tapes.make_df(
        spark, "shop_users", [{"id": id_, "country_code": "GB"} for id_ in ids]
    )


@pytest.mark.parametrize(("n_users", "most_read"), [(10, 7000), (1000, 13_000)])
def test_staged_batch_is_not_scanned_for_hot_keys(
    live, like_a_cluster, n_users, most_read
):
    # Dummy encryption key, for testing only.
    users_df = make_users_df(live.spark, range(n_users))
    encryption_key = bytes(32)

    def start(app):
        return start_encrypted_enrichment(
            app, users_df, live.table("messages"), encryption_key
        )

    live.send([(0, visit_event(str(n % 10))) for n in range(3000)])
    assert 3000 < count_rows_read(live.spark, lambda: live.run(start)) < most_read
    assert live.rows("messages", "seq bigint") == [(seq,) for seq in range(1, 3001)]


@pytest.mark.parametrize("busy", ["0", "guest"])
def test_large_batch_is_joined_without_skew_or_sort(
    spark, like_a_cluster, monkeypatch, busy
):
    def get_physical_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    timed_events = [
        (0, visit_event(str(n % 100) if n % 2 else busy)) for n in range(3000)
    ]
    records_df = tapes.make_df(spark, "event_records", tapes.records(timed_events))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        match_users = build_batch_matcher(make_users_df(spark, range(100)))
        joined_df = match_users(records_df, keep_unmatched=True)
        assert "BuildRight" in get_physical_plan(
            joined_df
        ) and "Sort" not in get_physical_plan(joined_df)
        assert max_partition_fraction(joined_df) < 0.3
        monkeypatch.setattr("tillstream.operators.enrichment._MOST_USERS_PER_TASK", 10)
        assert "ShuffledHashJoin" not in get_physical_plan(match_users(records_df))


@pytest.mark.parametrize("n_copies", [0, 1, 20])
def test_null_and_duplicate_ids_join_consistently_across_batch_sizes(
    spark, like_a_cluster, n_copies
):
    # The malformed payload is synthetic test data.
    payloads = [
        visit_event("1"),
        visit_event(" +02"),
        visit_event("3"),
        visit_event("guest"),
        visit_event(None),
        b"{",
        None,
    ]
    timed_events = [(0, payload) for payload in payloads * n_copies]
    records_df = tapes.make_df(spark, "event_records", tapes.records(timed_events))
    match_users = build_batch_matcher(make_users_df(spark, [1, 2, 2, None]))
    matched_rows = [("1", "GB"), (" +02", "GB"), (" +02", "GB")]
    unmatched_rows = [("3", None), ("guest", None), *[(None, None)] * 3]
    for keep_unmatched, expected in (
        (False, matched_rows),
        (True, matched_rows + unmatched_rows),
    ):
        actual = to_sorted_rows(
            match_users(records_df, keep_unmatched).select("user_id", "country_code")
        )
        assert Counter(actual) == Counter(expected * n_copies)


def test_core_jobs_read_staged_events_once(live, like_a_cluster):
    users_df = make_users_df(live.spark, [1])
    n_records = 3000
    table_names = ("events", "messages", "alerts", "attributions", "rejects")
    sinks = CoreJobSinks(*map(live.table, table_names))

    def start(app):
        return start_core_jobs(app, users_df, sinks, CartRule(min_items=2))

    live.send([(0, visit_event("1", event_name="page_view"))] * n_records)
    # Each job scans the topic once; fraud rescans it for late records, and attribution for visits.
    assert count_rows_read(live.spark, lambda: live.run(start)) // n_records == 6 + 1


@pytest.mark.parametrize("counts", [False, True])
def test_enrichment_stages_only_published_fields(live, like_a_cluster, counts):
    users_df = make_users_df(live.spark, [1])
    counters_sink = live.table("counters") if counts else None

    def start(app):
        return start_enrichment(app, users_df, live.table("messages"), counters_sink)

    # Synthetic test data: 1 MB of item URLs and a malformed payload.
    cart_events = [add("1", random.Random(n).randbytes(5000).hex()) for n in range(100)]
    live.send(
        [
            (0, payload)
            for payload in (
                *cart_events,
                visit_event("2"),
                visit_event(None),
                b"{",
                None,
            )
        ]
    )
    stages = run_and_get_stages(live.spark, lambda: live.run(start))
    assert 0 < sum(stage.outputBytes() for stage in stages) < 100_000
    assert live.rows("messages", "seq bigint") == [(seq,) for seq in range(1, 101)]
    counters_schema = (
        "n_unreadable bigint, n_no_user bigint, n_unmatched bigint, n_enriched bigint"
    )
    assert live.rows("counters", counters_schema) == (
        [(2, 1, 1, 100)] if counts else []
    )
