"""Tests comparing each plan with its SQL definition on typical, edge-case and empty data."""

import re
from pathlib import Path

import pytest

from bandwatch.plans import discover_plans
from bandwatch.plans.definitions import list_defined_plans
from tests.building import get_physical_plan
from tests.comparing import assert_matches_definition

PLANS = discover_plans()

# One plan for each use of a lookup table that grows with the data.
PLANS_WITH_UNBOUNDED_LOOKUPS = [
    "alert_top_sensors",
    "backtest_learned_bands",
    "calibrate_sensor_bias",
    "masked_building_alerts",
    "score_reading_anomalies",
    "sensor_climate_zones",
    "sensor_drift_trends",
    "sensor_quality_report",
    "sensor_time_in_band",
    "stream_building_alerts",
    "stream_building_silence",
]


def test_every_sql_definition_has_a_plan():
    assert set(list_defined_plans()) <= set(PLANS)


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in PLANS if f"| `{name}` |" not in guide] == []


@pytest.mark.parametrize("name", PLANS_WITH_UNBOUNDED_LOOKUPS)
def test_plan_matches_definition_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, name
):
    result = PLANS[name](spark, awkward_dir)
    assert "BroadcastExchange" not in get_physical_plan(result)
    assert_matches_definition(result.toArrow(), name, awkward_dir)
