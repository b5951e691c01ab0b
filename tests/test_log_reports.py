"""Tests for raw log reports, using hand-computed results. Malformed payloads are synthetic."""

from datetime import date

import pytest

from bandwatch import schemas
from bandwatch.analytics import lateness, log_health, topic_load
from tests.building import (
    SENSOR_TOPIC,
    at,
    collect_multiset,
    make_df,
    make_reading_record,
    make_record,
    collect_rows,
)


@pytest.fixture
def log(spark):
    return lambda *records: make_df(spark, list(records), schemas.RECORDS_SCHEMA)


def make_partition_record(
    sensor_id: int | str, partition: int, offset: int = 0
) -> tuple:
    return f'"{sensor_id}"'.encode(), None, SENSOR_TOPIC, partition, offset, at(0)


def test_offset_gaps_are_measured_across_bitmask_boundaries(log):
    records_df = log(
        *(make_partition_record(1, 0, offset) for offset in (62, 63, 63, 64, 130)),
        make_partition_record(1, 1, 5),
    )
    audit_df = log_health.audit_offsets({"log": records_df})
    assert sorted(collect_rows(audit_df.drop("log_name", "topic"))) == [
        (0, 4, 1, 65, 65, 0.8),
        (1, 1, 0, 0, 0, 0.2),
    ]


def test_only_integer_payload_ids_count_as_mismatches(log):
    expected_mismatches = {
        "0": 1,
        '"0"': 1,
        "-3": 1,
        "1" * 25: 1,
        "1" * 1_200: 1,
        f'"{"1" * 25}"': 1,
        "OWN": 0,
        '"00OWN"': 0,
        "1e30": 0,
        "12345678901234567890.5": 0,
        "12345678901234567890.0": 0,
        "3.0": 0,
        '"-3"': 0,
        "[3]": 0,
    }
    records = [
        make_record(
            str(sensor_id), f'{{"id": {payload_id.replace("OWN", str(sensor_id))}}}'
        )
        for sensor_id, payload_id in enumerate(expected_mismatches, 100)
    ]
    report_df = log_health.compute_sensor_quality(log(*records)).orderBy("id")
    assert [n for (n,) in collect_rows(report_df, "id_mismatches")] == list(
        expected_mismatches.values()
    )


def test_median_lag_averages_middle_two_values_for_even_count(log):
    records = [make_reading_record(0, None, arrived=lag) for lag in (-50, -2, -1, 900)]
    report_df = log_health.compute_sensor_quality(
        log(*records, make_record('"1"', "{"))
    )
    assert collect_rows(report_df) == [(1, 5, 5, 1, 1, 0, -1.5)]


def test_fractional_values_are_recovered_but_quoted_numbers_are_not(log):
    records_df = log(
        *(make_reading_record(0, value) for value in (20, 20.5, 21.0, "99"))
    )
    assert collect_multiset(
        log_health.compute_fractional_means(records_df), "avg_temp", "recovered"
    ) == {(20.5, 2): 2}


def test_late_reading_is_dropped_from_window_once_watermark_reaches_window_end(log):
    records_df = log(
        make_reading_record(70, 1),
        make_reading_record(0, 1, arrived=74),
        make_reading_record(0, 1, arrived=75),
    )
    assert collect_rows(
        lateness.sweep_watermark_delays(records_df, [10, 11, 40, 41])
    ) == [
        (10, 2, 0, 1),
        (11, 2, 1, 0),
        (40, 2, 1, 0),
        (41, 3, 0, 0),
    ]


@pytest.mark.parametrize("lead, losses", [(39, []), (40, [(9, 3, 2, 40)])])
def test_clock_skew_losses_include_only_windows_closed_by_skewed_sensor(
    log, lead, losses
):
    future_record = make_reading_record(lead, 1, sensor=9, arrived=0)
    on_time_records = [make_reading_record(second, 1) for second in (5, 6, 29, 30)]
    late_record = make_reading_record(-500, 1, arrived=5)
    assert (
        collect_rows(
            lateness.compute_clock_skew_losses(
                log(future_record, *on_time_records, late_record)
            )
        )
        == losses
    )


def test_peak_load_ties_are_broken_by_earliest_minute(log):
    records = [
        make_record("k", "vv", arrived=second) for second in (59.9, 60, 119, 120, 121)
    ]
    peak_load_df = topic_load.compute_peak_load(
        log(*records, make_record(None, None, arrived=86_400))
    )
    assert sorted(collect_rows(peak_load_df)) == [
        (SENSOR_TOPIC, date(2024, 1, 1), 5, 15, 3, at(60), 2),
        (SENSOR_TOPIC, date(2024, 1, 2), 1, 0, 1, at(86_400), 1),
    ]


def test_primary_partition_ties_are_broken_by_lowest_partition_number(log):
    assignments = [
        (1, 4),
        (1, 4),
        (1, 2),
        (1, 2),
        (1, 0),
        (2, 3),
        (2, 3),
        ("x", 0),
        ("x", 1),
    ]
    report_df = topic_load.find_multi_partition_sensors(
        log(*(make_partition_record(*pair) for pair in assignments))
    )
    assert collect_rows(report_df) == [(SENSOR_TOPIC, 1, 3, 2, 5, 3)]
