"""Physical plan tests for the core operators: column pruning, filter pushdown and shuffles."""

import pytest

from bandwatch.operators.register import compute_building_means
from bandwatch.operators.wire import decode_readings
from bandwatch.plans import history, logs, sensors
from bandwatch.sources.dataset import Dataset
from tests.building import get_physical_plan


def test_alerts_use_one_shuffle_with_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(history.encode_alerts(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan and "BroadcastHashJoin" in plan


def test_fleet_means_push_down_filters_and_prune_columns(spark, sample_dir):
    plan = get_physical_plan(history.window_means(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert "sensor_id" not in plan


def test_readings_are_aggregated_before_sensor_join(spark, sample_dir, no_broadcasts):
    data = Dataset(spark, sample_dir)
    plan = get_physical_plan(
        compute_building_means(data.read("readings"), data.read("sensors"))
    )
    assert plan.index("SortMergeJoin") < plan.index("partial_sum(temperature")


def test_rules_are_broadcast_once_for_window_cross_join(spark, sample_dir):
    plan = get_physical_plan(history.window_rule_pairs(spark, sample_dir))
    _, rules_plan = plan.split("BroadcastExchange")
    assert "Generate" not in rules_plan


def test_filters_on_decoded_columns_do_not_reparse_json(spark, sample_dir):
    readings = decode_readings(Dataset(spark, sample_dir).read("sensor_records"))
    filtered = readings.filter("event_time IS NOT NULL AND temperature > 0")
    assert get_physical_plan(filtered).count("from_json") == get_physical_plan(
        readings
    ).count("from_json")


def test_topic_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(logs.alert_daily_report(spark, sample_dir))
    assert "StringEndsWith(topic,_output_alerts)" in plan


@pytest.mark.parametrize(
    "plan, shuffles",
    [
        (sensors.temperature_jumps, 2),
        (sensors.resample_sensor_series, 2),
        (sensors.sensor_time_in_band, 3),
    ],
)
def test_sensor_readings_are_sorted_once_by_block(spark, sample_dir, plan, shuffles):
    physical_plan = get_physical_plan(plan(spark, sample_dir))
    assert physical_plan.count("Exchange hashpartitioning") == shuffles
    assert physical_plan.count("- Sort [") == physical_plan.count("- Sort [block") == 1
