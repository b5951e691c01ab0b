"""Boundary tests for sensor and building reports, with hand-computed expected results."""

from datetime import date

import pytest

from bandwatch import schemas
from bandwatch.analytics import (
    calibration,
    daily_cycle,
    facilities,
    sensor_health,
    series,
    zones,
)
from tests.building import T0, at, collect_multiset, make_df, collect_rows

HOUR, DAY = 3_600, 86_400
RESET_CLOCK = 500 - T0


@pytest.fixture
def readings(spark):
    """Return a factory that builds readings from (sensor, second, temperature[, humidity]) tuples."""

    def make_row(sensor, second, temperature, humidity=50):
        return sensor, temperature, humidity, None if second is None else at(second)

    return lambda *rows: make_df(
        spark, [make_row(*row) for row in rows], schemas.READINGS_SCHEMA
    )


@pytest.fixture
def building(spark):
    """Return a sensor registry with sensors 1 to 4 in building 7."""
    return make_df(
        spark,
        [(sensor, 7, "m", at(-1)) for sensor in range(1, 5)],
        schemas.SENSORS_SCHEMA,
    )


def test_interval_of_exactly_one_minute_is_not_a_gap(readings):
    gaps = sensor_health.find_reading_gaps(
        readings((1, 0, 1), (None, 60, None), (2, 120.5, 1), (2, None, 1))
    )
    assert collect_rows(gaps) == [(at(60), at(120.5), 60.5)]


def test_outages_must_exceed_twelve_hours_and_ignore_clock_resets(readings):
    seconds = [RESET_CLOCK, 0, 12 * HOUR, DAY + 1]
    outages = sensor_health.find_outages(
        readings(*((1, s, 1) for s in seconds), (2, 18 * HOUR, 1))
    )
    assert collect_rows(outages) == [(1, at(12 * HOUR), at(DAY + 1), 43_201)]


def test_sensor_last_seen_exactly_one_day_ago_is_live(readings, building):
    readings_df = readings((1, 0, 1), (2, -0.5, 1), (3, None, 1), (9, DAY, 1))
    statuses = dict(
        collect_rows(
            sensor_health.classify_liveness(readings_df, building),
            "sensor_id",
            "status",
        )
    )
    assert statuses == {
        1: "live",
        2: "silent",
        3: "never_seen",
        4: "never_seen",
        9: "unregistered",
    }


def test_stuck_run_requires_at_least_fifteen_distinct_readings(readings):
    stuck_rows = [(1, DAY + 600 * n, 20) for n in range(-7, 8)]
    below_threshold_rows = [(2, n, 20) for n in range(14)] * 2 + [(2, 14, 20, 51)]
    runs = sensor_health.find_stuck_runs(readings(*stuck_rows, *below_threshold_rows))
    assert collect_rows(runs) == [(1, at(DAY - 4_200), at(DAY + 4_200), 20, 50, 15)]


def test_twenty_degree_change_in_exactly_ten_seconds_is_a_jump(readings):
    samples = [(-5, 20), (5, 0), (6, 19), (16.5, 60)]
    jumps = sensor_health.detect_temperature_jumps(
        readings(*((1, *sample) for sample in samples))
    )
    assert collect_rows(jumps) == [(1, at(5), 0, at(-5), 20, -20)]


def test_anomaly_model_requires_at_least_thirty_plausible_readings(readings):
    # Both metrics have a sample variance of 32/31, and their covariance is zero.
    baseline = [(0, 20 + dt, 50 + dh) for dt in (-1, 1) for dh in (-1, 1)] * 8
    rows = [
        *((1, *r) for r in baseline),
        *((2, *r) for r in baseline[:29]),
        (1, 9, 120),
        (2, 9, 120),
    ]
    assert collect_rows(sensor_health.detect_anomalies(readings(*rows))) == [
        (1, at(9), 120, 50, pytest.approx(100**2 * 31 / 32))
    ]


def test_interval_of_exactly_one_minute_is_interpolated(readings):
    resampled = series.resample(
        readings((1, 5, 0), (1, 65, 50), (1, 65, 70), (1, 130, 9))
    )
    assert sorted(
        collect_rows(resampled, "grid_time", "temperature", "interpolated")
    ) == [
        *((at(second), second - 5, True) for second in range(10, 61, 10)),
        (at(130), 9, False),
    ]


def test_smoothing_continues_across_day_boundaries_and_gaps(readings):
    smoothed = series.smooth_exponentially(
        readings((1, -1, 10), (1, 0, 20), (1, 1, 850), (1, 9 * DAY, 22))
    )
    assert [
        value
        for (value,) in collect_rows(smoothed.orderBy("minute_start"), "smoothed_temp")
    ] == (pytest.approx([10, 12, 14]))


def test_reading_duration_is_capped_at_thirty_seconds_and_zero_for_last_reading(
    spark, readings
):
    rules = make_df(spark, [(1, None, None, 30, 90, 7, "")] * 2, schemas.RULES_SCHEMA)
    readings_df = readings((1, 0, 40), (1, 2, 30), (1, 10, 40), (1, 500, 40))
    assert collect_rows(series.compute_time_in_band(readings_df, rules)) == [
        (1, 7, 3, 32_000_000)
    ]


def test_balanced_means_weight_sensors_equally(readings):
    means = series.compute_balanced_means(
        readings(*[(1, 0, 0)] * 9, (2, 0, 10), (3, 0, 20), (4, 0, 90))
    )
    assert collect_multiset(means, "n_sensors", "balanced_temp", "median_temp") == {
        (4, 30, 15): 2
    }


def test_degree_hours_are_zero_at_comfort_bounds_and_ignore_clock_resets(
    readings, building
):
    rows = [
        (1, 0, 10),
        (1, 1, 10),
        (2, HOUR - 1, 20),
        (1, HOUR, 18),
        (1, 2 * HOUR, 26),
        (1, DAY, 28),
    ]
    daily_totals = facilities.compute_degree_hours(
        readings(*rows, (1, RESET_CLOCK, 0)), building
    )
    assert sorted(collect_rows(daily_totals)) == [
        (7, date(2024, 1, 1), 3, 3, 0),
        (7, date(2024, 1, 2), 1, 0, 2),
    ]


def test_model_fault_rate_is_averaged_across_sensors(readings, building):
    readings_df = readings(
        (1, 0, 100), (1, 0, 101), (1, None, 1), (1, 0, 1, None), (2, 0, 1)
    )
    assert collect_rows(
        facilities.compute_model_reliability(readings_df, building)
    ) == [("m", 2023, 4, 2, 5, 0.375)]


def test_bias_estimation_runs_exactly_ten_iterations(readings, building):
    # Sensor 2 reads 6 degrees higher in the shared hour. Each iteration divides the error by four.
    biases = calibration.estimate_sensor_bias(
        readings((1, 0, 10), (1, HOUR, 30), (2, 0, 16)), building
    )
    converged_fraction = 1 - 0.25**10
    assert sorted(collect_rows(biases)) == [
        (1, 7, 2, pytest.approx(-2 * converged_fraction, abs=1e-12)),
        (2, 7, 1, pytest.approx(4 * converged_fraction, abs=1e-12)),
    ]


def test_drift_requires_five_hours_with_three_sensors(readings, building):
    rows = [
        (sensor, n * HOUR, 20 + n * (sensor == 3))
        for sensor in (1, 2, 3)
        for n in range(5)
    ]
    below_threshold_rows = [(1, DAY, 0), (3, DAY, 90), (4, 0, 20)]
    assert sorted(
        collect_rows(
            calibration.compute_drift_trends(
                readings(*rows, *below_threshold_rows), building
            )
        )
    ) == [
        (1, 5, 0, 0),
        (2, 5, 0, 0),
        (3, 5, 2, pytest.approx(24)),
    ]


def test_zone_requires_positive_correlation_over_eight_shared_hours(readings, building):
    temperatures = {1: range(7), 2: range(8), 3: range(10, 26, 2), 4: range(8, 0, -1)}
    rows = [
        (s, n * HOUR, value)
        for s in temperatures
        for n, value in enumerate(temperatures[s])
    ]
    assert sorted(
        collect_rows(zones.cluster_climate_zones(readings(*rows), building))
    ) == [
        (1, 7, 1, 1),
        (2, 7, 2, 2),
        (3, 7, 2, 2),
        (4, 7, 4, 1),
    ]


def test_deviation_requires_five_degrees_for_three_hours_and_four_day_baseline(
    readings, building
):
    offset_by_hour = {
        75: 9,
        76: 9,
        77: 9,
        119: 5,
        120: 7,
        121: 5,
        122: 4,
        130: -9,
        131: -9,
        132: 9,
    }
    rows = [
        (1, hour * HOUR, hour % 24 + offset_by_hour.get(hour, 0))
        for hour in range(6 * 24)
    ]
    assert collect_rows(
        daily_cycle.detect_baseline_deviations(readings(*rows), building)
    ) == [(7, "temperature", at(119 * HOUR), at(122 * HOUR), "above", 7)]
