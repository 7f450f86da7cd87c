"""Tests for reports, using small datasets with hand-computed expected results."""

from tests import tapes
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.tapes import add, timestamp_at, user_change, order_event, visit_event
from tillstream.plans.catalog import PLANS

HOUR, DAY = 3600, 86_400


def report(spark, shop_dir, plan_name: str, **tables) -> list[tuple]:
    return to_sorted_rows(PLANS[plan_name](spark, tapes.write_shop(shop_dir, **tables)))


def make_job_batch(
    job_name: str, from_offset: int, until_offset: int, second: float = 0
) -> dict:
    metadata = {
        "run_no": 0,
        "batch_no": 0,
        "partition_id": 0,
        "finished_at": timestamp_at(second),
    }
    return {
        "job_name": job_name,
        "from_offset": from_offset,
        "until_offset": until_offset,
        **metadata,
    }


# Offsets 1 to 10, where offset n arrives at second n.
TEN_RECORDS = tapes.records((second, b"") for second in range(1, 11))


def test_delivery_audit_counts_single_duplicate_skipped_and_pending(spark, tmp_path):
    # Offsets 1, 2, 4 and 7 are delivered once, 3 twice, 5 and 6 are skipped, and the rest are pending.
    batches = [
        make_job_batch("land", 1, 4),
        make_job_batch("land", 1, 4),
        make_job_batch("land", 3, 5, second=9),
    ]
    batches += [make_job_batch("land", 7, 8), make_job_batch("fraud", 3, 3)]
    tables = {"event_records": TEN_RECORDS, "job_batches": batches}
    actual = report(spark, tmp_path, "delivery_audit", **tables)
    assert actual == [("fraud", 0, 0, 0, 2, 8), ("land", 0, 4, 1, 2, 3)]


def test_job_lag_is_measured_against_end_offset_at_batch_finish(spark, tmp_path):
    batches = [
        make_job_batch("land", 0, 1, 0),
        make_job_batch("land", 1, 3, 6),
        make_job_batch("land", 3, 12, 10),
    ]
    assert report(
        spark, tmp_path, "job_lag", event_records=TEN_RECORDS, job_batches=batches
    ) == [
        ("land", 0, timestamp_at(0), 1, None, 0),
        ("land", 0, timestamp_at(6), 3, 7, 4),
        ("land", 0, timestamp_at(10), 12, 11, 0),
    ]


def test_hourly_traffic_is_compared_with_previous_week_median(spark, tmp_path):
    baseline_counts = [2, 2, 2, 2, 0, 50, 50]
    last_day_counts = [1, 0, 5, 4]
    counts = {
        day * DAY + hour * HOUR: n
        for day, n in enumerate(baseline_counts)
        for hour in range(4)
    }
    counts |= {7 * DAY + hour * HOUR: n for hour, n in enumerate(last_day_counts)}
    records = tapes.records(
        (second, visit_event("1")) for second, n in counts.items() for _ in range(n)
    )
    actual = report(spark, tmp_path, "traffic_anomalies", event_records=records)
    assert [row[2:] for row in actual] == [
        *[(0, 0, "normal")] * 8,
        *[(1, 2, "normal"), (0, 2, "drop"), (5, 2, "spike"), (4, 2, "normal")],
    ]


def test_funnel_step_counts_only_after_previous_step(spark, tmp_path):
    timed_payloads = [(0, visit_event(user, "ads")) for user in "abc"]
    timed_payloads += [
        (1, add("a", None)),
        (10, order_event("a")),
        (1, add("b", "i")),
        (31, order_event("b")),
    ]
    timed_payloads += [
        (1, order_event("c")),
        (2, add("c", "i")),
        (0, add("d", "i")),
        (1, visit_event("d")),
    ]
    actual = report(
        spark, tmp_path, "channel_funnel", event_history=tapes.history(timed_payloads)
    )
    assert actual == [("ads", 3, 3, 2, 20.5), ("organic", 1, 0, 0, None)]


def test_linear_position_based_and_time_decay_attribution(spark, tmp_path):
    timed_payloads = [
        (week * 7 * DAY, visit_event("1", channel))
        for week, channel in enumerate("abc")
    ]
    timed_payloads += [
        (20 * DAY, order_event("1")),
        (21 * DAY, order_event("1")),
        (22 * DAY, visit_event("1", "late")),
    ]
    assert_rows_equal(
        report(
            spark,
            tmp_path,
            "multi_touch_attribution",
            event_history=tapes.history(timed_payloads),
        ),
        [
            ("a", 1, 1 / 3, 0.4, 1 / 7),
            ("b", 1, 1 / 3, 0.2, 2 / 7),
            ("c", 1, 1 / 3, 0.4, 4 / 7),
            ("organic", 1, 1.0, 1.0, 1.0),
        ],
    )


def test_backtest_evaluates_each_rule_against_latest_verdicts(spark, tmp_path):
    timed_payloads = [(n, add("script", f"i{n}")) for n in range(3)]
    timed_payloads += [(0, add("shopper", "a")), (10, add("shopper", "b"))]
    verdicts = [("script", True), ("shopper", True), ("shopper", False), ("idle", True)]
    reviews = [
        {
            "review_id": n,
            "user_id": user,
            "reviewed_at": timestamp_at(0),
            "is_fraud": verdict,
        }
        for n, (user, verdict) in enumerate([*verdicts, ("script", None)])
    ]
    tables = {"event_history": tapes.history(timed_payloads), "fraud_reviews": reviews}
    metrics_by_rule = {
        row[:2]: row[2:]
        for row in report(spark, tmp_path, "fraud_rule_backtest", **tables)
    }
    assert metrics_by_rule[5, 2] == (2, 1, 1, 0, 1) and metrics_by_rule[10, 2] == (
        3,
        2,
        1,
        1,
        1,
    )
    assert metrics_by_rule[2, 3] == (1, 1, 1, 0, 1) and metrics_by_rule[60, 4] == (
        0,
        0,
        0,
        0,
        2,
    )


def test_scd2_profile_versions_skip_noop_and_superseded_changes(spark, tmp_path):
    changes = [
        user_change(1, "update", 1, 10, country_code="GB"),
        user_change(2, "update", 1, 20, country_code="XX"),
        user_change(3, "update", 1, 20, country_code="FR"),
        user_change(4, "delete", 1, 30),
        user_change(5, "insert", 1, 40, country_code="FR"),
    ]
    tables = {"shop_users": [{"id": 1, "country_code": "GB"}], "user_changes": changes}
    assert report(spark, tmp_path, "user_profile_versions", **tables) == [
        (1, 1, None, "GB", None, None, timestamp_at(20)),
        (1, 2, None, "FR", None, timestamp_at(20), timestamp_at(30)),
        (1, 3, None, "FR", None, timestamp_at(40), None),
    ]
