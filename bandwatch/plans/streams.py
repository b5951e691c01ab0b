"""Streaming jobs that maintain tables from a dataset's logs, as one backlog or a daily replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from bandwatch.analytics import false_alarms
from bandwatch.functions.times import is_plausible_time
from bandwatch.operators.wire import decode_alerts, decode_readings
from bandwatch.schemas import POSITION_COLUMNS
from bandwatch.sources.dataset import Dataset
from bandwatch.sources.files import read_folder
from bandwatch.sources.versioned_table import VersionedTable
from bandwatch.streaming import aggregates, archive, ingest
from bandwatch.streaming.alerting import start_building_alerts
from bandwatch.streaming.compound import start_compound_alerts
from bandwatch.streaming.cooldown import NOTIFICATIONS_SCHEMA, start_cooldown
from bandwatch.streaming.feeds import start_reading_feed
from bandwatch.streaming.replay import Replay
from bandwatch.streaming.runner import BACKLOG_TRIGGER, LIVE_TRIGGER, finish
from bandwatch.streaming.silence import start_silence_alarms
from bandwatch.streaming.stores import AlertStore, HourlyRollup, LatestReadings
from bandwatch.streaming.window_store import WindowStore
from bandwatch.workspace import new_temp_path


def _new_table_and_checkpoint_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base_dir = new_temp_path(spark, label)
    return f"{base_dir}/table", f"{base_dir}/checkpoint"


def _build_daily_replay(
    spark: SparkSession, data_dir: str, log: str = "sensor_records"
) -> Replay:
    return Replay.by_arrival_date(Dataset(spark, data_dir).read(log))


def _archive_sensor_log(spark: SparkSession, data_dir: str) -> str:
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "archive")
    records = Dataset(spark, data_dir).stream("sensor_records")
    archive.run_archive(records, table, checkpoint, BACKLOG_TRIGGER)
    return table


def archive_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw sensor log, partitioned by date, and return a summary of the archive."""
    return archive.summarize_archive(spark, _archive_sensor_log(spark, data_dir))


def compact_sensor_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the sensor log, compact it into sorted, deduplicated files, and summarize them."""
    compacted_path = new_temp_path(spark, "compacted")
    archive.compact_archive(spark, _archive_sensor_log(spark, data_dir), compacted_path)
    return archive.summarize_archive(spark, compacted_path)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sensor log into clean readings and rejects, and return the rejects with reasons."""
    quarantine_path, checkpoint = _new_table_and_checkpoint_paths(spark, "quarantine")
    records = Dataset(spark, data_dir).stream("sensor_records")
    clean_path = new_temp_path(spark, "clean")
    finish(
        ingest.start_quarantine(
            records, clean_path, quarantine_path, checkpoint, BACKLOG_TRIGGER
        )
    )
    return read_folder(spark, quarantine_path, ingest.QUARANTINE_SCHEMA).select(
        *POSITION_COLUMNS, "reason"
    )


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries and redeliveries in the sensor log so that each reading counts once."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "deduplicated")
    records = Dataset(spark, data_dir).stream("sensor_records")
    finish(ingest.start_deduplication(records, table, checkpoint, BACKLOG_TRIGGER))
    return spark.read.parquet(table)


def stream_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each window's means once, when the watermark closes the window."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "windows")
    readings = decode_readings(Dataset(spark, data_dir).stream("sensor_records"))
    finish(aggregates.start_window_means(readings, table, checkpoint, BACKLOG_TRIGGER))
    return spark.read.parquet(table)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window means in daily batches; readings a day late count only in open windows."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "windows")
    with _build_daily_replay(spark, data_dir) as replay:
        readings = decode_readings(replay.stream())
        replay.feed(aggregates.start_window_means(readings, table, checkpoint))
    return spark.read.parquet(table)


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write windows in daily batches, then correct them with late-arriving readings."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "windows")
    store = WindowStore(spark, table)
    with _build_daily_replay(spark, data_dir) as replay:
        replay.feed(store.start(decode_readings(replay.stream()), checkpoint))
    return store.repair(
        decode_readings(Dataset(spark, data_dir).read("sensor_records"))
    )


def repair_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed and false alerts caused by late-arriving readings."""
    rules = Dataset(spark, data_dir).read("alert_rules")
    return false_alarms.find_late_data_false_alarms(
        repair_late_windows(spark, data_dir), rules
    )


def stream_readings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit every record as a decoded reading as soon as it arrives."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "feed")
    with _build_daily_replay(spark, data_dir) as replay:
        replay.feed(
            start_reading_feed(
                decode_readings(replay.stream()), table, checkpoint, LIVE_TRIGGER
            )
        )
    return spark.read.parquet(table)


def stream_means_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a snapshot of all window means, including open windows and late readings."""
    path, checkpoint = _new_table_and_checkpoint_paths(spark, "snapshot")
    snapshot = VersionedTable(spark, path)
    with _build_daily_replay(spark, data_dir) as replay:
        readings = decode_readings(replay.stream())
        replay.feed(
            aggregates.start_means_snapshot(
                readings, snapshot, checkpoint, LIVE_TRIGGER
            )
        )
    return snapshot.read().drop("n_readings")


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings, emitting a session after its inactivity gap elapses."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "sessions")
    readings = decode_readings(Dataset(spark, data_dir).stream("sensor_records"))
    finish(aggregates.start_sessions(readings, table, checkpoint, BACKLOG_TRIGGER))
    return spark.read.parquet(table)


def stream_building_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map streaming readings to buildings and raise alerts on the per-building means."""
    dataset = Dataset(spark, data_dir)
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "building-alerts")
    inputs = (
        dataset.stream("readings"),
        dataset.read("sensors"),
        dataset.read("alert_rules"),
    )
    finish(
        start_building_alerts(
            *inputs, table, checkpoint, BACKLOG_TRIGGER, dataset.read("readings")
        )
    )
    return spark.read.parquet(table)


def stream_building_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm whenever a registered building has sent no readings for ten minutes."""
    dataset = Dataset(spark, data_dir)
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "silence")
    history = dataset.read("readings").filter(is_plausible_time("event_time"))
    (min_event_seconds,) = history.agg(unix_seconds(F.min("event_time"))).first()
    inputs = dataset.stream("readings"), dataset.read("sensors")
    finish(
        start_silence_alarms(
            *inputs,
            table,
            checkpoint,
            BACKLOG_TRIGGER,
            since=min_event_seconds,
            history=history,
        )
    )
    return spark.read.parquet(table)


def incremental_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's records into an hourly rollup per sensor, regardless of lateness."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "rollup")
    rollup = HourlyRollup(spark, table)
    with _build_daily_replay(spark, data_dir) as replay:
        replay.feed(rollup.start(decode_readings(replay.stream()), checkpoint))
    return rollup.read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per sensor; a late record never overwrites a newer one."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "latest")
    store = LatestReadings(spark, table)
    with _build_daily_replay(spark, data_dir) as replay:
        replay.feed(store.start(decode_readings(replay.stream()), checkpoint))
    return store.read()


def upsert_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert feed into one current row per alert; retries and replays are idempotent."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "alert-store")
    store = AlertStore(spark, table)
    with _build_daily_replay(spark, data_dir, "alert_records") as replay:
        replay.feed(store.start(decode_alerts(replay.stream()), checkpoint))
    return store.read()


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the alert feed to at most one notification per site and code every five minutes."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "notifications")
    records = Dataset(spark, data_dir).stream("alert_records")
    finish(start_cooldown(records, table, checkpoint, BACKLOG_TRIGGER))
    return read_folder(spark, table, NOTIFICATIONS_SCHEMA)


def stream_compound_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a site's temperature and humidity alerts that start within a minute of each other."""
    table, checkpoint = _new_table_and_checkpoint_paths(spark, "compound")
    records = Dataset(spark, data_dir).stream("alert_records")
    finish(start_compound_alerts(records, table, checkpoint, BACKLOG_TRIGGER))
    return spark.read.parquet(table)
