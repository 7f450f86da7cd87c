"""Tests that table maintenance jobs are idempotent and do not lose data."""

from datetime import date

import pytest

from tests import tapes
from tests.comparing import (
    query_rows,
    assert_tables_equal,
    to_sorted_rows,
    run_duckdb_query,
)
from tests.tapes import add, user_change, order_event, visit_event
from tillstream.operators import maintenance
from tillstream.operators.order_book import AttributedOrderTable
from tillstream.operators.profiles import UserTable
from tillstream.plans.definitions import load_sql_definitions
from tillstream.plans.fraud.queries import fraud_backfill_five_items
from tillstream.plans.landing.queries import history_remove_replays, land_missed_records
from tillstream.sources.shop import Shop

SECONDS_PER_DAY = 86_400


def records(spark, timed_payloads, first_seq: int = 1):
    return tapes.make_df(
        spark, "event_records", tapes.records(timed_payloads, first_seq)
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    boundary_seconds = (SECONDS_PER_DAY - 1e-6, SECONDS_PER_DAY, 2 * SECONDS_PER_DAY)

    def make_records(channel: str):
        return records(
            spark, ((second, visit_event("1", channel)) for second in boundary_seconds)
        )

    maintenance.backfill(make_records("old"), str(tmp_path))
    result_df = maintenance.backfill(
        make_records("new"), str(tmp_path), date(2024, 1, 2), date(2024, 1, 2)
    )
    assert to_sorted_rows(result_df.select("seq", "channel")) == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
    ]
    partitions = sorted(path.name for path in tmp_path.glob("event_date=*"))
    assert partitions == [f"event_date=2024-01-0{day}" for day in (1, 2, 3)]


@pytest.mark.parametrize("plan", [land_missed_records, fraud_backfill_five_items])
def test_rerun_is_idempotent(spark, odd_shop, tmp_path, plan):
    plan(spark, odd_shop, str(tmp_path))
    rerun_df = plan(spark, odd_shop, str(tmp_path))
    assert_tables_equal(
        rerun_df, run_duckdb_query(odd_shop, load_sql_definitions()[plan.__name__])
    )


def test_every_record_is_either_accepted_or_quarantined(spark, odd_shop, tmp_path):
    valid_df, quarantined_df = maintenance.split_by_validity(
        Shop(spark, odd_shop).records(), str(tmp_path / "checked")
    )
    quarantined_seqs = {seq for (seq,) in to_sorted_rows(quarantined_df.select("seq"))}
    events = query_rows(odd_shop, f"SELECT {', '.join(valid_df.columns)} FROM topic")
    assert to_sorted_rows(valid_df) == [
        event for event in events if event[0] not in quarantined_seqs
    ]
    assert 0 < len(quarantined_seqs) < len(events)


def test_rewrite_partitions_by_date_and_fails_if_target_exists(
    spark, odd_shop, tmp_path
):
    target = tmp_path / "history"
    history_remove_replays(spark, odd_shop, str(target))
    expected_partitions = query_rows(
        odd_shop, "SELECT DISTINCT 'event_date=' || ts::DATE FROM history"
    )
    assert (
        sorted((path.name,) for path in target.glob("event_date=*"))
        == expected_partitions
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        history_remove_replays(spark, odd_shop, str(target))


def test_rewrite_check_raises_on_missing_events(spark):
    events = tapes.events(spark, [(0, visit_event("1")), (1, add("1", "a"))])
    with pytest.raises(RuntimeError, match="1 events are missing"):
        maintenance.check_no_events_lost(events, events.filter("seq = 1"))


def test_order_merge_applies_late_records_and_ignores_replayed_batches(spark, tmp_path):
    initial_df = records(
        spark,
        [
            (10, visit_event("1", "ads")),
            (20, order_event("1", "a")),
            (20, order_event("2", "b")),
        ],
    )
    late_df = records(
        spark,
        [(5, visit_event("1", "email")), (15, order_event("1", "b"))],
        first_seq=4,
    )
    order_table = AttributedOrderTable(spark, str(tmp_path))
    order_table.merge(initial_df, "first")
    assert to_sorted_rows(order_table.read()) == [
        ("a", "1", tapes.timestamp_at(20), "ads", 1),
        ("b", "2", tapes.timestamp_at(20), "organic", 1),
    ]
    for batch_df, batch_name in (
        (late_df, "late"),
        (late_df, "late"),
        (initial_df, "first"),
    ):
        order_table.merge(batch_df, batch_name)
        assert to_sorted_rows(order_table.read()) == [
            ("a", "1", tapes.timestamp_at(20), "email", 1),
            ("b", "1", tapes.timestamp_at(15), "email", 2),
        ]


def test_out_of_order_change_does_not_restore_deleted_user(spark, tmp_path):
    table = UserTable(spark, str(tmp_path))
    table.load_snapshot(tapes.make_df(spark, "shop_users", tapes.CORE_USERS))
    newer_changes = [
        user_change(3, "delete", 1, 20),
        user_change(4, "update", 2, 20, country_code="NL"),
    ]
    older_changes = [
        user_change(5, "update", 1, 10),
        user_change(6, "delete", 2, 10),
        user_change(7, "insert", 4, 10),
    ]
    for changes in (newer_changes, older_changes, older_changes):
        table.merge(tapes.make_df(spark, "user_changes", changes))
    users = table.read().select("id", "country_code", "last_change_id")
    assert to_sorted_rows(users) == [(2, "NL", 4), (3, "DE", None), (4, None, 7)]
