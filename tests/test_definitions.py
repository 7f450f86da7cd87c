"""Tests that plans with exact results match their reference SQL definitions."""

import pytest

from tests.comparing import assert_tables_equal, run_duckdb_query
from tillstream.plans.catalog import PLANS
from tillstream.plans.definitions import load_sql_definitions

DEFINITIONS = load_sql_definitions()


def assert_matches_sql_definition(
    spark, name: str, data_dir: str, allow_empty: bool = False
) -> None:
    expected = run_duckdb_query(data_dir, DEFINITIONS[name])
    assert_tables_equal(PLANS[name](spark, data_dir), expected)
    assert allow_empty or expected.num_rows > 0


class TestWhenFewRowsCountAsAFlood:
    """Lower the thresholds to cover the code paths for hot keys and frequently updated accounts."""

    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, side_by_side, odd_shop):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr("tillstream.operators.ordered.FLOOD_ROWS", 2)
            patch.setattr("tillstream.operators.enrichment.MAX_SCANNED_STATES", 8)
            yield side_by_side(
                lambda spark, name: assert_matches_sql_definition(spark, name, odd_shop)
            )

    @pytest.mark.parametrize(
        "name",
        [
            "cart_velocity",
            "conversion_paths",
            "enrich_as_of_event_time",
            "fraud_alert_stream",
            "fraud_late_records_stream",
            "fraud_rule_backtest",
            "fraud_window_comparison",
            "items_carted_together",
            "last_touch_attribution",
            "multi_touch_attribution",
            "orders_after_alert_stream",
            "page_transitions",
            "sliding_cart_windows_stream",
        ],
    )
    def test_plan_matches_sql_definition(self, checks, name):
        checks[name].result()
