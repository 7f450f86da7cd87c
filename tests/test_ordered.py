"""Compare operators that split a user's events into blocks with plain Python implementations."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from tests import tapes
from tests.comparing import assert_rows_equal, max_partition_fraction, to_sorted_rows
from tests.tapes import add
from tillstream.functions.times import HOUR, MINUTE, SECOND
from tillstream.operators.ordered import (
    RunningMax,
    RunningLast,
    RunningMin,
    RunningSum,
    sessionize_by_gap,
    exact_median,
    has_hot_users,
    with_user_running_aggregates,
)
from tillstream.operators.spacing import throttle_events
from tillstream.operators.velocity import with_item_counts

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def timelines() -> dict[str | None, list[dict]]:
    """Return each user's sorted events, covering ties, boundary gaps and pre-1970 timestamps."""
    rng = random.Random(7)
    timed_payloads = []
    for user, n_events, second in (
        ("busy", 400, 0),
        (None, 60, 0),
        ("early", 60, -1.71e9),
    ):
        for _ in range(n_events):
            second += rng.choice([0, 0, 1, 2, 5, 5, 55, 60, 300, 600, 601])
            timed_payloads.append((second, add(user, rng.choice("abcdefgh"))))
    rng.shuffle(timed_payloads)
    events_by_user = defaultdict(list)
    for event in sorted(
        tapes.history(timed_payloads), key=lambda event: (event["ts"], event["seq"])
    ):
        events_by_user[event["user_id"]].append(event)
    return events_by_user


@pytest.fixture
def events(spark, timelines):
    rows = [event for timeline in timelines.values() for event in timeline]
    return tapes.make_df(spark, "event_history", rows).select(
        "seq", "ts", "user_id", "item_url"
    )


def test_running_aggregates(events, timelines):
    expected = []
    for timeline in timelines.values():
        seqs = [event["seq"] for event in timeline]
        for position, seq in enumerate(seqs, 1):
            prefix = seqs[:position]
            preceding_evens = [
                None,
                *(value for value in prefix[:-1] if value % 2 == 0),
            ]
            expected.append(
                (seq, sum(prefix), max(prefix), min(prefix), preceding_evens[-1])
            )

    seq = col("seq")
    result_df = with_user_running_aggregates(
        events,
        total=RunningSum(seq),
        highest=RunningMax(seq),
        lowest=RunningMin(seq),
        last_even=RunningLast(when(seq % 2 == 0, seq), before=True),
    )
    assert_rows_equal(
        to_sorted_rows(result_df.drop("ts", "user_id", "item_url")), expected
    )


@pytest.mark.parametrize("gap", [5 * SECOND, 10 * MINUTE])
def test_sessionize_by_gap(events, timelines, gap):
    sessions = []
    for user, timeline in timelines.items():
        for i, event in enumerate(timeline):
            if i == 0 or event["ts"] - timeline[i - 1]["ts"] > gap:
                sessions.append((user, []))
            sessions[-1][1].append(event["ts"])
    expected = [
        (user, timestamps[0], timestamps[-1], len(timestamps))
        for user, timestamps in sessions
    ]
    assert_rows_equal(
        to_sorted_rows(
            sessionize_by_gap(events, ["user_id"], gap, n=RunningSum(lit(1)))
        ),
        expected,
    )


@pytest.mark.parametrize("flood_rows", [1000, 4], ids=["no flood", "floods"])
def test_item_counts_for_short_and_long_lookbacks(
    events, timelines, monkeypatch, flood_rows
):
    monkeypatch.setattr("tillstream.operators.ordered.FLOOD_ROWS", flood_rows)
    duplicated_df = events.union(events.filter("seq % 3 = 0"))
    assert has_hot_users(duplicated_df) == (flood_rows == 4)
    lookbacks = {"short": 5 * SECOND, "minute": MINUTE, "long": 10 * MINUTE}

    def count_distinct_items(prefix: list[dict], lookback: timedelta) -> int:
        return len(
            {
                event["item_url"]
                for event in prefix
                if prefix[-1]["ts"] - event["ts"] <= lookback
            }
        )

    expected = [
        (
            event["seq"],
            *(
                count_distinct_items(timeline[:position], lookback)
                for lookback in lookbacks.values()
            ),
        )
        for timeline in timelines.values()
        for position, event in enumerate(timeline, 1)
    ]
    counts_df = with_item_counts(duplicated_df, **lookbacks)
    assert_rows_equal(to_sorted_rows(counts_df.select("seq", *lookbacks)), expected)


@pytest.mark.parametrize("micros_apart", [0, 1], ids=["retries", "a burst"])
def test_hot_user_counts_are_exact_and_spread_across_partitions(spark, micros_apart):
    seq = col("id")
    skewed_df = spark.range(200_000).select(
        seq.alias("seq"),
        timestamp_micros(unix_micros(lit(tapes.START)) + seq * micros_apart).alias(
            "ts"
        ),
        lit("1").alias("user_id"),
        when(seq == 150_000, "other").otherwise("resent").alias("item_url"),
    )
    counts_df = with_item_counts(skewed_df, n_items=5 * SECOND)
    seq_ranges_df = counts_df.groupBy("n_items").agg(
        F.min("seq"), F.max("seq"), count("*")
    )
    assert to_sorted_rows(seq_ranges_df) == [
        (1, 0, 149_999, 150_000),
        (2, 150_000, 199_999, 50_000),
    ]
    assert max_partition_fraction(counts_df) < 0.6


@pytest.mark.parametrize(
    ("pause", "max_scanned"),
    [(10 * MINUTE, 1000), (10 * MINUTE, 0), (HOUR, 100)],
    ids=["nobody busy", "everybody busy", "one user busy"],
)
def test_throttle_events(events, timelines, pause, max_scanned):
    expected = []
    for timeline in timelines.values():
        emitted = timeline[:1]
        for event in timeline:
            if event["ts"] - emitted[-1]["ts"] >= pause:
                emitted.append(event)
        expected += [
            tuple(event[column] for column in events.columns) for event in emitted
        ]
    assert_rows_equal(
        to_sorted_rows(throttle_events(events, pause, max_scanned)), expected
    )


def test_exact_median(spark):
    rng = random.Random(3)
    groups = {
        "single": [2.5],
        "even": [-4.0, 0.0, 1.0, 1e9],
        "tied": [1.0, 1.0, 1.0, 2.0],
        "halves": [1.0, 1.0, 3.0, 3.0],
        None: [rng.uniform(-1, 1) ** 5 * 1e4 for _ in range(301)],
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    medians = exact_median(
        spark.createDataFrame(rows, "key string, x double"), ["key"], "x"
    )
    assert_rows_equal(
        to_sorted_rows(medians),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )
