"""Batch reports on a dataset's raw sensor and alert logs."""

from pyspark.sql import DataFrame, SparkSession

from bandwatch.analytics import (
    alert_feed,
    lateness,
    log_health,
    schema_drift,
    sketches,
    topic_load,
)
from bandwatch.operators import wire
from bandwatch.schemas import POSITION_COLUMNS, READING_COLUMNS
from bandwatch.sources.dataset import Dataset


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every sensor record into a typed reading. Invalid fields become null."""
    records = Dataset(spark, data_dir).read("sensor_records")
    return wire.decode_readings(records).select(*POSITION_COLUMNS, *READING_COLUMNS)


def window_means_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window means, including the fractional values that the integer schema drops."""
    return log_health.compute_fractional_means(
        Dataset(spark, data_dir).read("sensor_records")
    )


def audit_log_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicate rows and skew for every partition of both logs."""
    dataset = Dataset(spark, data_dir)
    logs = {name: dataset.read(name) for name in ("sensor_records", "alert_records")}
    return log_health.audit_offsets(logs)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in sensor payloads each day."""
    return schema_drift.profile_field_types(
        Dataset(spark, data_dir).read("sensor_records")
    )


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid fields, payload id mismatches and clock skew per sensor."""
    return log_health.compute_sensor_quality(
        Dataset(spark, data_dir).read("sensor_records")
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings a streaming job would drop under each candidate watermark delay."""
    return lateness.sweep_watermark_delays(
        Dataset(spark, data_dir).read("sensor_records")
    )


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors whose clock skew closes windows early, and the late readings each causes."""
    return lateness.compute_clock_skew_losses(
        Dataset(spark, data_dir).read("sensor_records")
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly percentiles of reading arrival delay."""
    return sketches.summarize_arrival_delay(
        Dataset(spark, data_dir).read("sensor_records")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys in each partition of the sensor topic."""
    return sketches.find_hot_keys(Dataset(spark, data_dir).read("sensor_records"))


def reconcile_alert_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are missing from a site's combined or per-metric topics."""
    return alert_feed.find_incomplete_alerts(
        Dataset(spark, data_dir).read("alert_records")
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge alerts from overlapping or adjacent windows into episodes."""
    return alert_feed.build_alert_episodes(
        Dataset(spark, data_dir).read("alert_records")
    )


def flapping_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flapping alert codes, which suggest a threshold too close to normal conditions."""
    return alert_feed.detect_flapping(Dataset(spark, data_dir).read("alert_records"))


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a quarter of all sites start alerting together, which suggests a common cause."""
    return alert_feed.detect_alert_storms(
        Dataset(spark, data_dir).read("alert_records")
    )


def alert_code_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that fire in the same windows at a site, which suggests redundant rules."""
    return alert_feed.compute_code_overlap(
        Dataset(spark, data_dir).read("alert_records")
    )


def alert_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated alerts by day, site and code, with subtotals."""
    return alert_feed.build_daily_report(Dataset(spark, data_dir).read("alert_records"))


def alert_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from a window's end to its alert's first arrival on each topic."""
    return alert_feed.compute_delivery_latency(
        Dataset(spark, data_dir).read("alert_records")
    )


def alert_replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts republished with different means, for example after a checkpoint reset."""
    return alert_feed.find_replay_conflicts(
        Dataset(spark, data_dir).read("alert_records")
    )


def topic_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's daily volume and peak minute, for sizing partitions and retention."""
    dataset = Dataset(spark, data_dir)
    return topic_load.compute_peak_load(
        dataset.read("sensor_records").union(dataset.read("alert_records"))
    )


def scattered_sensor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose records span multiple partitions and so have no ordering guarantee."""
    return topic_load.find_multi_partition_sensors(
        Dataset(spark, data_dir).read("sensor_records")
    )
