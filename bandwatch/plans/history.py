"""Window means and alerts over a dataset's stored readings."""

from pyspark.sql import DataFrame, SparkSession

from bandwatch.analytics import alert_history, false_alarms
from bandwatch.functions.times import HOUR
from bandwatch.operators import windows
from bandwatch.operators.alerts import generate_alerts
from bandwatch.operators.rules import cross_join_rules
from bandwatch.operators.wire import alert_to_json
from bandwatch.sources.dataset import Dataset
from bandwatch.workspace import new_temp_path


def window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide means over one-minute windows that slide every 30 seconds."""
    return windows.compute_window_means(Dataset(spark, data_dir).read("readings"))


def trailing_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide means over one-hour windows that slide every 30 seconds."""
    readings = Dataset(spark, data_dir).read("readings")
    return windows.compute_window_means(
        readings, windows=windows.SlidingWindowSpec(length=HOUR, slide=30)
    )


def window_rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join windows with rules and flag which bands matched."""
    pairs = cross_join_rules(
        window_means(spark, data_dir), Dataset(spark, data_dir).read("alert_rules")
    )
    return pairs.withColumnRenamed("id", "rule_id").select(
        "win_start",
        "avg_temp",
        "avg_hum",
        "rule_id",
        "code",
        "temp_hit",
        "hum_hit",
        "any_hit",
    )


def encode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from the stored readings and serialize them in the JSON wire format."""
    rules = Dataset(spark, data_dir).read("alert_rules")
    alerts = generate_alerts(window_means(spark, data_dir), rules)
    return alerts.select("win_start", "code", alert_to_json().alias("record_value"))


def backfill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts from the stored readings into a date-partitioned table. Safe to rerun."""
    dataset = Dataset(spark, data_dir)
    output_path = new_temp_path(spark, "alerts")
    return alert_history.backfill(
        dataset.read("readings"), dataset.read("alert_rules"), output_path
    )


def sensor_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from per-sensor window means, so that each alert identifies its sensor."""
    dataset = Dataset(spark, data_dir)
    return alert_history.generate_sensor_alerts(
        dataset.read("readings"), dataset.read("alert_rules")
    )


def alert_top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three sensors that most influence the fleet mean per temperature alert window."""
    dataset = Dataset(spark, data_dir)
    return alert_history.rank_contributing_sensors(
        dataset.read("readings"), dataset.read("alert_rules")
    )


def masked_building_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each building's alerts that are masked by the fleet-wide mean."""
    dataset = Dataset(spark, data_dir)
    return alert_history.find_masked_alerts(
        dataset.read("readings"), dataset.read("sensors"), dataset.read("alert_rules")
    )


def debounce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise a code after three consecutive firing windows; clear it after three non-firing ones."""
    rules = Dataset(spark, data_dir).read("alert_rules")
    return alert_history.debounce(window_means(spark, data_dir), rules)


def faulty_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false positives and missed alerts caused by sensor error values."""
    dataset = Dataset(spark, data_dir)
    return false_alarms.find_faulty_value_false_alarms(
        dataset.read("readings"), dataset.read("alert_rules")
    )
