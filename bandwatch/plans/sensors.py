"""Sensor health checks, derived time series and models built from a dataset's stored readings."""

from pyspark.sql import DataFrame, SparkSession

from bandwatch.analytics import (
    calibration,
    daily_cycle,
    facilities,
    forecasting,
    profiles,
    sensor_health,
    series,
    shifts,
    sketches,
    zones,
)
from bandwatch.sources.dataset import Dataset
from bandwatch.workspace import materialize


def fleet_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleet-wide reading gaps longer than one minute; missing data raises no alert."""
    return sensor_health.find_reading_gaps(Dataset(spark, data_dir).read("readings"))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-sensor outages longer than twelve hours after which the sensor recovered."""
    return sensor_health.find_outages(Dataset(spark, data_dir).read("readings"))


def sensor_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify dead, mute and unknown sensors by comparing the registry with the readings."""
    dataset = Dataset(spark, data_dir)
    return sensor_health.classify_liveness(
        dataset.read("readings"), dataset.read("sensors")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reports identical values."""
    return sensor_health.find_stuck_runs(Dataset(spark, data_dir).read("readings"))


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden temperature jumps that one-minute means would smooth out."""
    return sensor_health.detect_temperature_jumps(
        Dataset(spark, data_dir).read("readings")
    )


def score_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each sensor's joint temperature and humidity distribution."""
    return sensor_health.detect_anomalies(Dataset(spark, data_dir).read("readings"))


def sensor_time_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each sensor spent within the bands of each alert code."""
    dataset = Dataset(spark, data_dir)
    return series.compute_time_in_band(
        dataset.read("readings"), dataset.read("alert_rules")
    )


def sensor_balanced_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window means and medians with all sensors weighted equally."""
    return series.compute_balanced_means(Dataset(spark, data_dir).read("readings"))


def resample_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to regular 10-second intervals."""
    return series.resample(Dataset(spark, data_dir).read("readings"))


def smooth_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each sensor's one-minute means."""
    return series.smooth_exponentially(Dataset(spark, data_dir).read("readings"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct sensor counts from stored hourly sketches."""
    hourly_sketches = sketches.build_hourly_sensor_sketches(
        Dataset(spark, data_dir).read("readings")
    )
    return sketches.estimate_active_sensors(
        materialize(hourly_sketches, "sensor-sketches")
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each metric per building and day."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_metric_quantiles(
        dataset.read("readings"), dataset.read("sensors")
    )


def sensor_climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each building's sensors into zones with correlated temperatures."""
    dataset = Dataset(spark, data_dir)
    return zones.cluster_climate_zones(
        dataset.read("readings"), dataset.read("sensors")
    )


def calibrate_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature bias relative to the other sensors in its building."""
    dataset = Dataset(spark, data_dir)
    return calibration.estimate_sensor_bias(
        dataset.read("readings"), dataset.read("sensors")
    )


def sensor_drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's drift rate from its building, to find those needing recalibration."""
    dataset = Dataset(spark, data_dir)
    return calibration.compute_drift_trends(
        dataset.read("readings"), dataset.read("sensors")
    )


def cluster_sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into four climate profiles so that each profile can have its own rules."""
    return profiles.cluster_climate_profiles(Dataset(spark, data_dir).read("readings"))


def forecast_building_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each building's mean temperature one minute ahead over the last day of data."""
    dataset = Dataset(spark, data_dir)
    return forecasting.forecast_temperature(
        dataset.read("readings"), dataset.read("sensors")
    )


def predict_alert_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a temperature alert one minute ahead in non-alerting buildings."""
    dataset = Dataset(spark, data_dir)
    return forecasting.predict_onset_risk(
        dataset.read("readings"), dataset.read("sensors"), dataset.read("alert_rules")
    )


def detect_climate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each building's baseline temperature or humidity."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.read("reading_history").union(dataset.read("readings"))
    return shifts.climate_shifts(readings, dataset.read("sensors"))


def daily_cycle_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which a building deviates from its time-of-day baseline."""
    dataset = Dataset(spark, data_dir)
    return daily_cycle.detect_baseline_deviations(
        dataset.read("reading_history"), dataset.read("sensors")
    )


def building_degree_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree-hours per building and day."""
    dataset = Dataset(spark, data_dir)
    return facilities.compute_degree_hours(
        dataset.read("readings"), dataset.read("sensors")
    )


def sensor_model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mute sensors and faulty readings by sensor model and installation year."""
    dataset = Dataset(spark, data_dir)
    return facilities.compute_model_reliability(
        dataset.read("readings"), dataset.read("sensors")
    )
