"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import tapes
from tests.comparing import query_rows, assert_rows_equal, to_sorted_rows
from tests.rough_replay import play_roughly
from tests.tapes import order_event, visit_event
from tillstream.functions.times import DAY
from tillstream.operators.audience import (
    estimate_active_users,
    estimate_channel_overlap,
)
from tillstream.operators.journeys import build_journey_steps
from tillstream.operators.markov import compute_removal_effects
from tillstream.plans.attribution.queries import (
    channel_overlap_approx,
    markov_channel_attribution,
)
from tillstream.plans.operations.queries import (
    arrival_delay_percentiles,
    heavy_users_approx_stream,
)
from tillstream.plans.shopping.queries import active_users_approx
from tillstream.streaming.replay import Replay


@pytest.fixture(params=["sample_shop", "odd_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def group_into_sets(pairs) -> dict[object, set]:
    sets = defaultdict(set)
    for key, member in pairs:
        sets[key].add(member)
    return sets


def is_within_tolerance(estimate: int, exact: int, tolerance: float) -> bool:
    return abs(estimate - exact) <= max(tolerance, 2)


def test_active_users(spark, shop):
    users_by_day = group_into_sets(
        query_rows(shop, "SELECT ts::DATE, user_id FROM history WHERE user_id <> ''")
    )
    daily_rows = to_sorted_rows(active_users_approx(spark, shop))
    assert [day for day, *_ in daily_rows] == sorted(users_by_day)
    for day, *estimates in daily_rows:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            users = set().union(
                *(users_by_day.get(day - lag * DAY, ()) for lag in range(window_days))
            )
            assert is_within_tolerance(estimate, len(users), 0.05 * len(users))


def test_channel_overlap(spark, shop):
    visits_sql = "SELECT own_channel, user_id FROM history WHERE user_id <> '' AND event_name = 'visit'"
    users_by_channel = group_into_sets(query_rows(shop, visits_sql))
    pairs = to_sorted_rows(channel_overlap_approx(spark, shop))
    assert [pair[:2] for pair in pairs] == list(
        combinations(sorted(users_by_channel), 2)
    )
    for a, b, n_either, n_both in pairs:
        union_size = len(users_by_channel[a] | users_by_channel[b])
        assert is_within_tolerance(n_either, union_size, 0.05 * union_size)
        assert is_within_tolerance(
            n_both, len(users_by_channel[a] & users_by_channel[b]), 0.08 * union_size
        )


def test_audience_estimates_beyond_sketch_capacity(spark):
    def make_visits(day: int, channel: str, user_ids: range):
        return spark.range(user_ids.start, user_ids.stop).select(
            lit(tapes.START + day * DAY).alias("ts"),
            col("id").cast("string").alias("user_id"),
            lit("visit").alias("event_name"),
            lit(channel).alias("channel"),
        )

    events_df = make_visits(0, "ads", range(300_000)).union(
        make_visits(1, "email", range(200_000, 400_000))
    )
    daily_rows = to_sorted_rows(estimate_active_users(events_df))
    assert daily_rows[1][1:] == pytest.approx((200_000, 400_000, 400_000), rel=0.05)
    assert (
        to_sorted_rows(estimate_active_users(events_df.union(events_df).repartition(5)))
        == daily_rows
    )
    [(_, _, n_either, n_both)] = to_sorted_rows(estimate_channel_overlap(events_df))
    assert is_within_tolerance(n_either, 400_000, 20_000) and is_within_tolerance(
        n_both, 100_000, 32_000
    )


@pytest.mark.parametrize("name", ["large_shop", "odd_shop"])
def test_delay_percentiles(spark, request, name):
    data_dir = request.getfixturevalue(name)
    delay_sql = "(epoch_us(arrived_at) - epoch_us(ts)) / 1e6"
    exact = query_rows(
        data_dir,
        f"SELECT arrived_at::DATE, list_sort(list({delay_sql})) FROM payloads GROUP BY 1",
    )
    daily_rows = to_sorted_rows(arrival_delay_percentiles(spark, data_dir))
    for (day, delays), (arrival_date, n, *quantiles, max_delay) in zip(
        exact, daily_rows, strict=True
    ):
        assert (arrival_date, n, max_delay) == (day, len(delays), delays[-1])
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.002) * n), 1)
            max_rank = min(math.ceil((probability + 0.002) * n) + 1, n)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def check_heavy_users(spark, data_dir: str) -> None:
    counts = Counter(
        query_rows(data_dir, "SELECT ts::DATE, user_id FROM topic WHERE user_id <> ''")
    )
    totals = Counter(day for day, _ in counts.elements())
    heavy_hitters = to_sorted_rows(heavy_users_approx_stream(spark, data_dir))
    keys = [row[:2] for row in heavy_hitters]
    assert len(keys) == len(set(keys))
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(keys)
    for day, user, n_estimate, n_day in heavy_hitters:
        assert n_day == totals[day]
        assert counts[day, user] >= 0.005 * n_day
        assert abs(n_estimate - counts[day, user]) <= 0.005 * n_day


def test_heavy_hitters_survive_restarts_and_crash(spark, odd_shop, monkeypatch):
    monkeypatch.setattr(Replay, "play", play_roughly)
    check_heavy_users(spark, odd_shop)


def test_heavy_hitters_beyond_sketch_capacity(spark, tmp_path):
    event_counts = {"terminal": 10_000, "heavy": 320, "light": 140}
    event_counts |= {f"guest-{i}": 1 for i in range(20_000)}
    events = ((0, visit_event(user)) for user in Counter(event_counts).elements())
    data_dir = tapes.write_shop(
        tmp_path, topic_files=3, event_records=tapes.records(events)
    )
    check_heavy_users(spark, data_dir)


def reference_removal_effects(data_dir: str) -> list[tuple]:
    """Compute reference removal effects by iterating the Markov chain to convergence."""
    steps = query_rows(
        data_dir,
        "SELECT user_id, ts, seq, event_name = 'visit', own_channel FROM journey_steps "
        "WHERE journey_no = 0",
    )
    journeys = defaultdict(lambda: [("start",), ("failure",)])
    for user, _, _, is_visit, channel in steps:
        if is_visit:
            journeys[user].insert(-1, channel)
        elif user in journeys:
            journeys[user][-1] = ("success",)
    transitions = Counter(
        pair for journey in journeys.values() for pair in pairwise(journey)
    )
    state_counts = Counter(source for source, _ in transitions.elements())

    def compute_conversion_probability(removed: str | None) -> float:
        probs = Counter()
        while True:
            next_probs = Counter({("success",): 1.0})
            for (source, target), n in transitions.items():
                next_probs[source] += (
                    (source != removed) * probs[target] * n / state_counts[source]
                )
            if next_probs == probs:
                return probs[("start",)]
            probs = next_probs

    channels = (state for state in state_counts if isinstance(state, str))
    baseline = compute_conversion_probability(None)
    effects = {
        name: 1 - compute_conversion_probability(name) / baseline for name in channels
    }
    n_orders = sum(journey[-1] == ("success",) for journey in journeys.values())
    return [
        (name, effect, n_orders * effect / sum(effects.values()))
        for name, effect in effects.items()
    ]


def test_removal_effects(spark, shop):
    assert_rows_equal(
        to_sorted_rows(markov_channel_attribution(spark, shop)),
        reference_removal_effects(shop),
    )


@pytest.mark.parametrize("n_channels", [990, 1010, 3000])
def test_removal_effects_for_many_channels_match_dense_solution(spark, n_channels):
    rng, steps = np.random.default_rng(0), []
    transitions = np.zeros((n_channels + 2, n_channels + 2))
    state_counts = np.ones(n_channels + 2)
    state_counts[:-1] = 0
    journeys = [rng.integers(n_channels, size=4).tolist() for _ in range(3000)]
    for user, visits in enumerate([list(range(n_channels)), *journeys], 1):
        states = [-2, *visits, *[-1] * (user % 3 == 0)]
        np.add.at(transitions, (states[:-1], states[1:]), 1)
        np.add.at(state_counts, [-2, *visits], 1)
        steps += [
            (0, *pair)
            for pair in pairwise(str(state) if state >= 0 else None for state in states)
        ]

    actual_df = compute_removal_effects(
        spark.createDataFrame(steps, ["journey_no", "previous", "channel"])
    )
    fundamental_matrix = np.linalg.inv(
        np.eye(len(transitions)) - transitions / state_counts[:, None]
    )
    effects = (
        fundamental_matrix[-2]
        / fundamental_matrix.diagonal()
        * fundamental_matrix[:, -1]
        / fundamental_matrix[-2, -1]
    )
    expected = {str(channel): effect for channel, effect in enumerate(effects[:-2])}
    assert dict(to_sorted_rows(actual_df.drop("credited_orders"))) == pytest.approx(
        expected, rel=1e-9
    )


def test_removal_effects_are_zero_without_conversions(spark):
    events = [
        (0, visit_event("1", "ads")),
        (0, order_event("2")),
        (1, visit_event("2", "email")),
    ]
    effects_df = compute_removal_effects(
        build_journey_steps(tapes.events(spark, events))
    )
    assert to_sorted_rows(effects_df) == [("ads", 0.0, 0.0)]


def test_channel_overlap_emits_each_pair_once_across_tiles(spark):
    channels = [f"c{n:02d}" for n in range(70)]
    events = [
        (0, visit_event(user, channel))
        for channel in channels
        for user in (channel, "everywhere")
    ]
    expected = [(a, b, 3, 1) for a, b in combinations(channels, 2)]
    assert (
        to_sorted_rows(estimate_channel_overlap(tapes.events(spark, events)))
        == expected
    )
