"""Tests for fitted models, using held-out data or synthetic data with known ground truth."""

import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_seconds, when

from bandwatch import schemas
from bandwatch.analytics import forecasting, profiles, shifts, zones
from bandwatch.analytics.steps import detect_change_points
from bandwatch.plans import sensors as plans
from bandwatch.plans.definitions import load_sql_definition
from bandwatch.sources.dataset import Dataset
from tests.building import at, collect_multiset, make_df, collect_rows
from tests.comparing import assert_matches_definition, query_tables

HOUR, DAY = 3_600, 86_400


def register(spark, building_by_sensor: dict[int, int]):
    return make_df(
        spark,
        [(s, b, None, None) for s, b in building_by_sensor.items()],
        schemas.SENSORS_SCHEMA,
    )


def read_inputs(spark, data_dir):
    return Dataset(spark, data_dir).read("readings"), Dataset(spark, data_dir).read(
        "sensors"
    )


def test_zones_are_independent_of_tile_size(spark, awkward_dir):
    result = zones.cluster_climate_zones(
        *read_inputs(spark, awkward_dir), tile_sensors=2
    ).toArrow()
    assert max(result["zone_size"].to_pylist()) > 2
    assert_matches_definition(result, "sensor_climate_zones", awkward_dir)


def test_profiles_converge_and_beat_equal_size_baseline(spark, sample_dir):
    fitted = plans.cluster_sensor_profiles(spark, sample_dir).toPandas()
    fitted = fitted.sort_values(["mean_temp", "sensor_id"])
    points = fitted[["mean_temp", "mean_hum"]].to_numpy()
    labels = fitted["profile"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}

    clusters = [points[labels == label] for label in range(4)]
    distances = np.stack(
        [((points - cluster.mean(0)) ** 2).sum(1) for cluster in clusters], axis=1
    )
    assert (distances.argmin(1) == labels).mean() >= 0.99

    def compute_inertia(groups):
        return sum(((group - group.mean(0)) ** 2).sum() for group in groups)

    assert compute_inertia(clusters) <= compute_inertia(np.array_split(points, 4))


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_profile_count_is_capped_by_distinct_points(spark, n_points):
    humidities = [20] * 9 + [30 + 10 * i for i in range(n_points - 1)]
    rows = [
        (sensor, 5, humidity, None) for sensor, humidity in enumerate(humidities)
    ] * 10
    rows += [(99, 5, 20, None)] * 9 + [(99, 850, 20, None), *[(None, 1, 50, None)] * 10]
    fitted = collect_rows(
        profiles.cluster_climate_profiles(make_df(spark, rows, schemas.READINGS_SCHEMA))
    )
    assert len(fitted) == len(humidities)
    assert len({row[1:] for row in fitted}) == n_points
    assert len({profile for *_, profile in fitted}) == min(n_points, 4)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_onset_risk_holdout_auc_is_comparable_to_band_distance_baseline(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    sort_keys = ["building_id", "win_start"]
    expected = query_tables(data_dir, load_sql_definition("held_out_onsets"))
    expected = expected.sort_by([(name, "ascending") for name in sort_keys])
    scored = plans.predict_alert_onset(spark, data_dir).orderBy(*sort_keys).toArrow()
    for name in ("building_id", "avg_temp", "alerted_next"):
        assert scored[name].to_pylist() == expected[name].to_pylist()

    expected = expected.to_pandas()
    scored = scored.to_pandas()
    assert scored["risk"].between(0, 1).all()
    if dataset == "sample_dir":
        baseline_auc = area_under_curve(-expected["distance"], expected["alerted_next"])
        assert (
            area_under_curve(scored["risk"], expected["alerted_next"])
            >= baseline_auc - 0.03
        )


def test_forecast_excludes_last_day_from_training(spark):
    def run_forecast(last_day_slope: int) -> dict:
        rows = [(1, (m * m) % 7, 50, at(60 * m)) for m in range(40)]
        rows += [(1, m, 50, at(DAY + 600 + 60 * m)) for m in range(3)]
        rows += [(2, last_day_slope * m, 50, at(DAY + 600 + 60 * m)) for m in range(20)]
        readings = make_df(spark, rows, schemas.READINGS_SCHEMA)
        sensors = register(spark, {1: 1, 2: 2})
        result = forecasting.forecast_temperature(readings, sensors).where(
            "building_id = 1"
        )
        return dict(collect_rows(result, "win_start", "predicted_next"))

    assert run_forecast(1) == run_forecast(-4) != {}


def test_forecast_falls_back_to_current_mean_without_unique_fit(spark):
    # On a linear ramp, the lagged mean is collinear with the current mean.
    rows = [
        (1, m, 50, at(day * DAY + 600 + 60 * m)) for day in (0, 1) for m in range(9)
    ]
    readings = make_df(spark, rows, schemas.READINGS_SCHEMA)
    result = forecasting.forecast_temperature(readings, register(spark, {1: 1}))
    assert set(collect_rows(result, "avg_temp", "predicted_next")) == {
        (m, m) for m in range(1, 8)
    }


def test_reports_only_sustained_building_wide_shifts(spark):
    rng = random.Random(9)
    offset_fns = {
        1: lambda sensor, hour: 8 * (hour >= 120),
        2: lambda sensor, hour: 12 * (110 <= hour < 125),
        3: lambda sensor, hour: 40 * (sensor == 0 and hour >= 100),
        4: lambda sensor, hour: 0,
    }
    rows = [(None, 1, 50, at(0)), (10, None, None, None), (10, 850, 255, at(50 * HOUR))]
    for building, offset_fn in offset_fns.items():
        for sensor in range(5):
            for hour in range(240):
                baseline = (
                    20
                    + 3 * sensor
                    + 5 * math.sin(hour * math.pi / 12)
                    + rng.gauss(0, 1)
                )
                if rng.random() < 0.8:
                    value = round(baseline + offset_fn(sensor, hour))
                    rows.append((10 * building + sensor, value, 50, at(hour * HOUR)))
    sensors = register(spark, {10 * b + s: b for b in offset_fns for s in range(5)})

    detected = shifts.climate_shifts(
        make_df(spark, rows, schemas.READINGS_SCHEMA), sensors
    )
    assert collect_rows(detected, "building_id", "metric", "shifted_at", "shift") == [
        (1, "temperature", at(120 * HOUR), pytest.approx(8, abs=0.5))
    ]


def test_fleet_wide_shift_is_not_attributed_to_weather(spark):
    rng = random.Random(10)
    rows = []
    for hour in range(240):
        level = 20 + rng.gauss(0, 3) - 10 * (hour >= 120)
        rows += [
            (s, round(level + rng.gauss(0, 1)), 50, at(hour * HOUR)) for s in range(4)
        ]
    sensors = register(spark, {sensor: sensor for sensor in range(4)})

    detected = shifts.climate_shifts(
        make_df(spark, rows, schemas.READINGS_SCHEMA), sensors
    )
    change_points = collect_rows(
        detected.where("shift < 0"), "building_id", "shifted_at"
    )
    assert sorted(building for building, _ in change_points) == [0, 1, 2, 3]
    assert all(
        at(108 * HOUR) <= shifted_at <= at(132 * HOUR)
        for _, shifted_at in change_points
    )


def test_detects_injected_shifts_in_sparse_noisy_readings(spark, sample_dir):
    data = Dataset(spark, str(Path(sample_dir).with_name("sf0.1")))
    sensors = data.read("sensors")
    joined = data.read("readings").join(sensors, "sensor_id")
    median_time = joined.agg(
        percentile_approx(unix_seconds("event_time"), 0.5)
    ).first()[0]
    is_target = col("building_id") % 3 == 0
    temp_offset = when(
        is_target & (unix_seconds("event_time") > median_time), 15
    ).otherwise(0)
    readings = joined.withColumn("temperature", col("temperature") + temp_offset)

    detected = shifts.climate_shifts(readings.drop("building_id"), sensors)
    within_one_day = F.abs(unix_seconds("shifted_at") - median_time) < DAY
    match_counts = collect_multiset(
        detected.select(
            (is_target & within_one_day & (detected.metric == "temperature")).alias(
                "true"
            )
        )
    )
    assert (
        match_counts[True,]
        >= 0.75 * sensors.where(is_target).select("building_id").distinct().count()
    )
    assert match_counts[False,] <= 2


@pytest.mark.parametrize("metric, change", [("temperature", 8), ("humidity", -8)])
def test_detects_moderate_injected_shifts_in_one_month_of_readings(
    spark, sample_dir, metric, change
):
    data = Dataset(spark, str(Path(sample_dir).with_name("sf0.1")))
    sensors = data.read("sensors")
    history = data.read("reading_history")
    median_time = history.agg(
        percentile_approx(unix_seconds("event_time"), 0.5)
    ).first()[0]
    joined = history.union(data.read("readings")).join(sensors, "sensor_id")

    def detect_shifts(readings) -> list[tuple]:
        detected = shifts.climate_shifts(readings.drop("building_id"), sensors)
        return collect_rows(
            detected.where(detected.metric == metric),
            "building_id",
            "shifted_at",
            "shift",
        )

    # Some buildings already have shifts at unknown times, so test only the stable ones.
    stable_ids = {b for (b,) in collect_rows(sensors, "building_id") if b} - {
        b for b, *_ in detect_shifts(joined)
    }
    target_ids = sorted(stable_ids)[::3]
    is_shifted = col("building_id").isin(target_ids) & (
        unix_seconds("event_time") > median_time
    )
    detected = detect_shifts(
        joined.withColumn(metric, col(metric) + when(is_shifted, change).otherwise(0))
    )
    is_correct = [
        building in target_ids
        and abs(shifted_at.timestamp() - median_time) < DAY
        and abs(shift - change) < 3
        for building, shifted_at, shift in detected
        if building in stable_ids
    ]
    assert (
        len(target_ids) >= 15
        and sum(is_correct) >= 0.85 * len(target_ids)
        and is_correct.count(False) <= 2
    )


def test_drift_transients_and_short_series_have_no_change_points():
    hours = np.arange(28 * 24)
    noise = np.random.default_rng(3).normal(0, 1, len(hours)) + 4 * np.sin(
        hours * np.pi / 12
    )
    drift = hours / 80
    transient = 14 * (abs(hours - 300) < 14)
    step = 5 * (hours >= 500)

    def detect_change_hours(levels) -> list[int]:
        return detect_change_points(pd.Series(levels), 48, 3, 3.5)["hour"].tolist()

    assert (
        detect_change_hours(noise + drift + transient)
        == detect_change_hours(noise[:1])
        == detect_change_hours(noise[:7])
        == []
    )
    assert detect_change_hours(noise + transient + step) == [500]
