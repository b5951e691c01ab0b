"""Tests for alert reports, using hand-computed expected results for boundary cases."""

import json
from datetime import date

import pytest

from bandwatch import schemas
from bandwatch.analytics import alert_feed, alert_history, false_alarms
from tests.building import (
    make_alert_record,
    at,
    collect_multiset,
    make_df,
    make_record,
    collect_rows,
)

DAY = 86_400
MEANS_SCHEMA = "win_start TIMESTAMP, avg_temp DOUBLE, avg_hum DOUBLE"
CORRECTIONS_SCHEMA = """win_start TIMESTAMP, old_readings BIGINT, new_readings BIGINT, old_avg_temp DOUBLE,
                 new_avg_temp DOUBLE, old_avg_hum DOUBLE, new_avg_hum DOUBLE"""


@pytest.fixture
def log(spark):
    return lambda *records: make_df(spark, list(records), schemas.RECORDS_SCHEMA)


@pytest.fixture
def hot(spark):
    """A single rule that fires code 7 for temperatures strictly between 30 and 90 degrees."""
    return make_df(spark, [(1, None, None, 30, 90, 7, "hot")], schemas.RULES_SCHEMA)


def test_alert_missing_from_combined_or_split_topic_is_incomplete(log):
    records_df = log(
        *[make_alert_record(0, 1), make_alert_record(0, 1, "humidity")],
        *[make_alert_record(0, 2, arrived=9), make_alert_record(0, 2, arrived=8)],
        make_alert_record(0, 3, "temperature"),
    )
    assert sorted(collect_rows(alert_feed.find_incomplete_alerts(records_df))) == [
        ("lab", at(0), 2, "missing_split", False, False, at(8)),
        ("lab", at(0), 3, "missing_combined", True, False, at(0)),
    ]


def test_adjacent_windows_merge_into_one_episode_across_hour_boundary(log):
    records_df = log(
        *(make_alert_record(second, 1) for second in (3_570, 3_570, 3_630, 3_691))
    )
    assert sorted(collect_rows(alert_feed.build_alert_episodes(records_df))) == [
        ("lab", 1, at(3_570), at(3_690), 2),
        ("lab", 1, at(3_691), at(3_751), 1),
    ]


def test_flapping_requires_five_onsets_in_under_thirty_minutes(log):
    onsets = {1: (0, 300, 600, 900, 1_799), 2: (0, 300, 600, 900, 1_800)}
    records_df = log(
        *(
            make_alert_record(DAY - 700 + s, code)
            for code in onsets
            for s in onsets[code]
        )
    )
    assert collect_rows(alert_feed.detect_flapping(records_df)) == [
        ("lab", 1, 5, 5, at(DAY + 1_099))
    ]


def test_alert_storm_requires_at_least_three_sites_and_a_quarter_of_all_sites(log):
    starts = [0, 0, 299, 300, 300, *range(900, 3_000, 300)]
    records = [
        make_alert_record(start, 1, site=f"s{i}") for i, start in enumerate(starts)
    ]
    repeat_alert = make_alert_record(200, 1, site="s0")
    assert collect_rows(
        alert_feed.detect_alert_storms(log(*records, repeat_alert))
    ) == [(at(0), 3, 4, 0.25)]
    assert alert_feed.detect_alert_storms(
        log(*records, make_alert_record(DAY, 1, site="one more"))
    ).isEmpty()


def test_code_overlap_counts_distinct_windows_per_site(log):
    alerts = [(0, 1), (0, 1), (0, 2), (30, 1), (60, 1), (90, 2), (120, 3)]
    records_df = log(
        *(make_alert_record(*alert) for alert in alerts),
        make_alert_record(0, 3, site="other"),
    )
    assert collect_rows(alert_feed.compute_code_overlap(records_df)) == [
        ("lab", 1, 2, 3, 2, 1, 0.25)
    ]


def test_daily_report_counts_window_with_two_codes_once(log):
    alerts = [
        (DAY - 30, 1),
        (DAY - 30, 1),
        (DAY - 30, 2),
        (DAY, 1),
        (DAY, 5, "humidity"),
    ]
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert set(
        collect_rows(
            alert_feed.build_daily_report(log(*(make_alert_record(*a) for a in alerts)))
        )
    ) == {
        ("code", first_day, "lab", 1, 1, 1),
        ("code", first_day, "lab", 2, 1, 1),
        ("code", second_day, "lab", 1, 1, 1),
        ("site", first_day, "lab", None, 2, 1),
        ("site", second_day, "lab", None, 1, 1),
        ("date", first_day, None, None, 2, 1),
        ("date", second_day, None, None, 1, 1),
        ("total", None, None, None, 3, 2),
    }


def test_latency_uses_discrete_percentiles_of_first_arrivals(log):
    records = [make_alert_record(0, code, arrived=60 + code) for code in range(1, 21)]
    latency_df = alert_feed.compute_delivery_latency(
        log(*records, make_alert_record(0, 1, arrived=DAY))
    )
    columns = "alerts", "p50_seconds", "p95_seconds", "max_seconds"
    assert collect_rows(latency_df, *columns) == [(20, 10.0, 19.0, 20.0)]


def test_replay_conflict_is_reported_even_if_value_reverts(log):
    def make_alert_with_mean(code: int, mean: float | None, arrived: int) -> tuple:
        payload = json.dumps(
            {"win_start": at(0).isoformat(), "code": code, "avg_temp": mean}
        )
        return make_record(None, payload, arrived=arrived, topic="lab_output_alerts")

    means = {1: (1.5, 1.5), 2: (1.5, 2.5, 1.5), 3: (1.5, None)}
    records_df = log(
        *(
            make_alert_with_mean(code, mean, i)
            for code in means
            for i, mean in enumerate(means[code])
        )
    )
    columns = "code", "first_avg_temp", "last_avg_temp", "last_seen"
    assert sorted(
        collect_rows(alert_feed.find_replay_conflicts(records_df), *columns)
    ) == [
        (2, 1.5, 1.5, at(2)),
        (3, 1.5, None, at(1)),
    ]


def test_alert_is_false_alarm_when_late_data_moves_mean_to_threshold(spark, hot):
    corrections = [
        (1, 2, 30.01, 30.0),
        (0, 3, None, 40.0),
        (1, 2, 40.0, 50.0),
        (1, 2, 1.0, 2.0),
    ]
    rows = [
        (at(30 * i), *correction, None, None)
        for i, correction in enumerate(corrections)
    ]
    misclassified_df = false_alarms.find_late_data_false_alarms(
        make_df(spark, rows, CORRECTIONS_SCHEMA), hot
    )
    assert sorted(collect_rows(misclassified_df)) == [
        (at(0), 7, "false_alarm", 1),
        (at(30), 7, "missed", 3),
    ]


def test_only_out_of_range_values_are_faulty(spark, hot):
    temperatures = {0: (0, 101), 300: (0, 100), 600: (40, -999)}
    rows = [
        (1, value, 50, at(second))
        for second in temperatures
        for value in temperatures[second]
    ]
    misclassified_df = false_alarms.find_faulty_value_false_alarms(
        make_df(spark, rows, schemas.READINGS_SCHEMA), hot
    )
    assert sorted(collect_rows(misclassified_df)) == [
        (at(-30), 7, "false_alarm", 1),
        (at(0), 7, "false_alarm", 1),
        (at(570), 7, "missed", 1),
        (at(600), 7, "missed", 1),
    ]


def test_sensor_alerts_use_per_sensor_mean(spark, hot):
    rows = [
        (1, 31, 50, at(29.9)),
        (1, 29, 50, at(30)),
        (2, 30, 50, at(0)),
        (None, 50, 50, at(0)),
    ]
    alerts_df = alert_history.generate_sensor_alerts(
        make_df(spark, rows, schemas.READINGS_SCHEMA), hot
    )
    assert collect_rows(alerts_df) == [(1, at(-30), at(30), 31.0, 50.0, 7, "hot")]


def test_absolute_contribution_ties_are_broken_by_lowest_sensor_id(spark, hot):
    values = [(4, 45), (3, 35), (2, 41), (2, 41), (1, 39), (None, 39)]
    readings_df = make_df(
        spark, [(*value, 50, at(0)) for value in values], schemas.READINGS_SCHEMA
    )
    ranked_df = alert_history.rank_contributing_sensors(readings_df, hot).drop(
        "win_start"
    )
    assert collect_multiset(ranked_df) == {
        (1, 3, 1, -5.0): 2,
        (2, 4, 1, 5.0): 2,
        (3, 2, 2, 2.0): 2,
    }


def test_unregistered_sensor_can_mask_building_alert(spark, hot):
    rows = [(1, 40, 50, at(0)), (9, 20, 50, at(30))]
    sensors_df = make_df(spark, [(1, 77, None, None)], schemas.SENSORS_SCHEMA)
    masked_df = alert_history.find_masked_alerts(
        make_df(spark, rows, schemas.READINGS_SCHEMA), sensors_df, hot
    )
    assert collect_rows(masked_df) == [(77, 7, 2, 1)]


def test_debounce_requires_three_consecutive_windows_to_raise_or_clear(spark, hot):
    pattern = "!!.!!!..!!!...!!...!!!"
    rows = [
        (at(DAY - 120 + 30 * i), 40.0 * (symbol == "!"), None)
        for i, symbol in enumerate(pattern)
    ]
    assert sorted(
        collect_rows(alert_history.debounce(make_df(spark, rows, MEANS_SCHEMA), hot))
    ) == [
        (7, rows[5][0], "raised"),
        (7, rows[13][0], "cleared"),
        (7, rows[21][0], "raised"),
    ]
