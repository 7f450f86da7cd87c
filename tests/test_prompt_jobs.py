"""Tests for low-latency jobs, which emit results in the micro-batch that reads a record."""

from tests.tapes import add, visit_event
from tillstream.functions.times import HOUR
from tillstream.operators.fraud import CartRule
from tillstream.streaming.fraud import start_low_latency_fraud_alerts


def run_and_collect_alerts(
    live, timed_payloads, arrival=None, min_items=2
) -> list[tuple]:
    live.send(timed_payloads, arrival)
    live.run(
        lambda app: start_low_latency_fraud_alerts(
            app, live.table("alerts"), CartRule(min_items)
        )
    )
    return live.rows("alerts", "seq bigint, n_items bigint")


def test_cart_add_alerts_once_as_soon_as_burst_is_detected(live):
    assert run_and_collect_alerts(live, [(12, add("1", "b"))]) == []
    assert run_and_collect_alerts(live, [(13, add("1", "c"))]) == [(2, 2)]
    assert run_and_collect_alerts(live, [(10, add("1", "a"))], arrival=40) == [
        (1, 2),
        (2, 2),
    ]


def test_backlog_alerts_only_on_event_time_bursts(live):
    timed_payloads = [(0, add("1", "a")), (6, add("1", "b")), (11, add("1", "c"))]
    assert run_and_collect_alerts(live, timed_payloads, arrival=1e7) == [(3, 2)]


def test_other_users_adds_do_not_evict_state_early(live):
    live.configure(lateness=HOUR)
    run_and_collect_alerts(live, [(0, add("1", "a")), (100, add("2", "a"))])
    assert run_and_collect_alerts(live, [(1, add("1", "b"))]) == [(3, 2)]


def test_five_item_rule_alerts_in_same_batch_as_fifth_add(live):
    assert (
        run_and_collect_alerts(
            live, [(n, add("1", f"i{n}")) for n in range(4)], min_items=5
        )
        == []
    )
    assert run_and_collect_alerts(live, [(4, add("1", "i4"))], min_items=5) == [(5, 5)]


def test_state_is_evicted_after_watermark_passes(live):
    live.send([(10, add("1", "a")), (10, add("2", "a")), (610, add("3", "a"))])
    [query] = live.run(
        lambda app: start_low_latency_fraud_alerts(app, live.table("x"), CartRule(2), 1)
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
