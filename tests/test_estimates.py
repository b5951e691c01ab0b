"""Tests for plans with no SQL definition: approximation accuracy and a publish round trip."""

import bisect
from collections import Counter

import pytest

from bandwatch.plans import alerting, logs, sensors
from bandwatch.plans.definitions import load_sql_definition
from tests.building import collect_multiset, collect_rows
from tests.comparing import query_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in query_tables(data_dir, sql).to_pylist()]


def assert_near_rank(
    value, sorted_values: list, probability: float, tolerance: float
) -> None:
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    target_rank = probability * len(sorted_values)
    max_error = tolerance * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank <= target_rank + max_error
        and max_rank >= target_rank - max_error
    )


def test_published_readings_round_trip(spark, data_dir):
    expected_sql = """SELECT 'campus_building_sensors' AS topic, '"' || sensor_id || '"' AS key,
        sensor_id::VARCHAR AS id, temperature, humidity, epoch_us(event_time) FROM readings"""
    published_df = alerting.publish_readings(spark, data_dir).drop("record_value")
    assert collect_multiset(published_df) == Counter(
        query_exact_rows(data_dir, expected_sql)
    )


def test_approx_active_sensors_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT ['hour', 'day', NULL, 'total'][grouping(day, hour) + 1],
                  if(grouping(hour) = 0, min(hour) * 3600, min(day) * 86400)::BIGINT,
                  count(*), count(DISTINCT sensor_id)
           FROM (SELECT sensor_id, floor(epoch_us(event_time) / 3600e6) AS hour,
                        floor(hour / 24) AS day FROM readings)
           WHERE sensor_id IS NOT NULL AND hour IS NOT NULL GROUP BY ROLLUP (day, hour)""",
    )
    estimates = {
        (grain, start.timestamp(), n): active_count
        for grain, start, n, active_count in collect_rows(
            sensors.approx_active_sensors(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact_rows)
    for *period, active_count in exact_rows:
        assert estimates[tuple(period)] == pytest.approx(active_count, rel=0.02, abs=1)


def test_approx_metric_quantiles_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT building_id, make_timestamp(epoch_us(event_time))::DATE, metric,
                  list(value ORDER BY value)
           FROM (UNPIVOT readings ON temperature, humidity INTO NAME metric VALUE value)
           JOIN sensors USING (sensor_id)
           WHERE building_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        r[:3]: r[3:]
        for r in collect_rows(sensors.approx_metric_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact_rows)
    for *key, values in exact_rows:
        n, *quantiles = estimates[tuple(key)]
        assert n == len(values)
        for quantile, probability in zip(quantiles, (0.05, 0.5, 0.95), strict=True):
            assert_near_rank(quantile, values, probability, 0.005)


def test_approx_arrival_delay_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        f"""SELECT arrived_us // 3600000000 * 3600, list_sort(list(arrived_us // 1000000 - second))
            FROM ({load_sql_definition("logged_readings")}) WHERE second IS NOT NULL GROUP BY ALL""",
    )
    result = collect_rows(logs.approx_arrival_delay(spark, data_dir))
    estimates = {row[0].timestamp(): row[1:] for row in result}
    assert len(estimates) == len(exact_rows)
    for hour, delays in exact_rows:
        n, late_count, *quantiles = estimates[hour]
        assert (n, late_count) == (len(delays), sum(delay > 10 for delay in delays))
        for quantile, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_near_rank(quantile, delays, probability, 0.001)


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT topic, partition_no, hex(record_key), count(*),
                  sum(count(*)) OVER (PARTITION BY topic, partition_no)::BIGINT
           FROM sensor_records WHERE octet_length(record_key) > 0
           GROUP BY topic, partition_no, record_key""",
    )
    estimates = {
        r[:3]: r[3:] for r in collect_rows(logs.approx_hot_keys(spark, data_dir))
    }
    assert estimates.keys() <= {row[:3] for row in exact_rows}
    for *key, count, partition_total in exact_rows:
        if tuple(key) in estimates:
            assert count >= 0.001 * partition_total
            assert estimates[tuple(key)] == (
                pytest.approx(count, abs=0.001 * partition_total),
                partition_total,
            )
        else:
            assert count < 0.002 * partition_total
