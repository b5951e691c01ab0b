"""Run the alerting service on a dataset's sensor log in one-shot, resume, replay and live modes."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_seconds

from bandwatch.operators.windows import get_latest_day_start
from bandwatch.operators.wire import decode_alerts, inspect_readings
from bandwatch.schemas import ALERT_COLUMNS, RULE_COLUMNS
from bandwatch.sources.dataset import SITE, Dataset
from bandwatch.sources.files import FileSystemClient
from bandwatch.sources.record_folder import RecordFolder
from bandwatch.streaming import feeds
from bandwatch.streaming.alerting import AlertService
from bandwatch.streaming.replay import Replay
from bandwatch.streaming.runner import BACKLOG_TRIGGER, process_all_available, finish
from bandwatch.topics import COMBINED_ROUTE, ROUTES, sensor_topic
from bandwatch.workspace import new_temp_path


class _Deployment:
    """An alerting service instance with its own rule file, alert topics and checkpoints."""

    def __init__(self, spark: SparkSession, data_dir: str, *routes: str) -> None:
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.service = AlertService(SITE, routes)
        self.folder = new_temp_path(spark, "alerting")
        self.rule_file = f"{self.folder}/rules.csv"
        self.topics = RecordFolder(f"{self.folder}/topics")
        self._segments_read: set[str] = set()

    def install_rules(self, newest: bool = True) -> int | None:
        """Write the newest or oldest revision to the rule file and return its revision number."""
        revisions = self.data.read("rule_files").orderBy(
            "revision", ascending=not newest
        )
        empty_revision = (None, ",".join(RULE_COLUMNS))
        revision, csv_text = (
            revisions.select("revision", "csv_text").first() or empty_revision
        )
        FileSystemClient(self.spark).write_text(
            self.rule_file, csv_text, overwrite=True
        )
        return revision

    def sensor_log(
        self, path: str | None = None, until: int | None = None
    ) -> RecordFolder:
        """Return the site's sensor topic, backed by the dataset's records or a copy at `path`."""
        path = path or self.data.path("sensor_records")
        return RecordFolder(path, topic=sensor_topic(SITE), until=until)

    def run(self, source: RecordFolder, checkpoint: str = "checkpoint") -> DataFrame:
        """Process the backlog in `source`, stop, and return the alerts published by this run."""
        query = self.service.start(
            self.spark,
            source,
            self.topics,
            self.rule_file,
            f"{self.folder}/{checkpoint}",
            BACKLOG_TRIGGER,
        )
        finish(query)
        return self.new_alerts()

    def new_alerts(self) -> DataFrame:
        """Return the alerts published since the last call."""
        new_segments = self.topics.segments(self.spark) - self._segments_read
        self._segments_read |= new_segments
        records = self.topics.read_segments(self.spark, new_segments)
        return decode_alerts(records).select("topic", *ALERT_COLUMNS)


def _run_alert_service(spark: SparkSession, data_dir: str, *routes: str) -> DataFrame:
    deployment = _Deployment(spark, data_dir, *routes)
    deployment.install_rules()
    return deployment.run(deployment.sensor_log())


def _union_with_labels(
    name: str, kind: str, runs: list[tuple[int | None, DataFrame]]
) -> DataFrame:
    labelled_alerts = [
        alerts.select(lit(label).cast(kind).alias(name), *ALERT_COLUMNS)
        for label, alerts in runs
    ]
    return functools.reduce(DataFrame.union, labelled_alerts)


def stream_alerts_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the sensor log and publish alerts to the combined topic."""
    return _run_alert_service(spark, data_dir, COMBINED_ROUTE).drop("topic")


def stream_alerts_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the sensor log and publish alerts to the temperature topic."""
    return _run_alert_service(spark, data_dir, "temperature").drop("topic")


def stream_alerts_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the sensor log and publish alerts to the humidity topic."""
    return _run_alert_service(spark, data_dir, "humidity").drop("topic")


def stream_alerts_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to the combined, temperature and humidity topics in one pass over the sensor log."""
    return _run_alert_service(spark, data_dir, *ROUTES)


def stream_ingest_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records, deduplicate retries, and publish alerts to all three topics."""
    deployment = _Deployment(spark, data_dir, *ROUTES)
    deployment.install_rules()
    source_and_sink = deployment.sensor_log(), deployment.topics
    paths = f"{deployment.folder}/quarantine", f"{deployment.folder}/checkpoint"
    finish(
        deployment.service.start_vetted(
            spark, *source_and_sink, deployment.rule_file, *paths, BACKLOG_TRIGGER
        )
    )
    return deployment.new_alerts()


def stream_alerts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop before the log's last day, then resume twice from one checkpoint without duplicates."""
    deployment = _Deployment(spark, data_dir, COMBINED_ROUTE)
    deployment.install_rules()
    runs = []
    with Replay.by_arrival_date(deployment.data.read("sensor_records")) as replay:
        for run_no, remaining_days in ((1, 1), (2, 0), (3, 0)):
            replay.deliver(hold_back=remaining_days)
            runs.append((run_no, deployment.run(deployment.sensor_log(replay.inbox))))
    return _union_with_labels("run_no", "int", runs)


def stream_alerts_rule_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop before the log's last day, swap the oldest rule file for the newest, and resume."""
    deployment = _Deployment(spark, data_dir, COMBINED_ROUTE)
    runs = []
    with Replay.by_arrival_date(deployment.data.read("sensor_records")) as replay:
        for use_newest, remaining_days in ((False, 1), (True, 0)):
            revision = deployment.install_rules(use_newest)
            replay.deliver(hold_back=remaining_days)
            runs.append((revision, deployment.run(deployment.sensor_log(replay.inbox))))
    return _union_with_labels("revision", "bigint", runs)


def stream_alerts_rule_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start with the oldest rule file and hot-reload the newest before the log's last day."""
    deployment = _Deployment(spark, data_dir, COMBINED_ROUTE)
    checkpoint = f"{deployment.folder}/checkpoint"
    revision_alerts = []
    with Replay.by_arrival_date(deployment.data.read("sensor_records")) as replay:
        source = deployment.sensor_log(replay.inbox)
        revision = deployment.install_rules(newest=False)
        replay.deliver(hold_back=1)
        query = deployment.service.start_reloading(
            spark, source, deployment.topics, deployment.rule_file, checkpoint
        )
        try:
            process_all_available(query)
            revision_alerts.append((revision, deployment.new_alerts()))
            revision = deployment.install_rules(newest=True)
            replay.feed(query)
            revision_alerts.append((revision, deployment.new_alerts()))
        finally:
            query.stop()
    return _union_with_labels("revision", "bigint", revision_alerts)


def stream_alerts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop before the log's last day, then republish everything from a new checkpoint."""
    deployment = _Deployment(spark, data_dir, COMBINED_ROUTE)
    deployment.install_rules()
    last_day_start = get_latest_day_start(
        deployment.data.read("sensor_records"), "arrived_at"
    )
    runs = [
        (
            run_no,
            deployment.run(deployment.sensor_log(until=until), f"checkpoint-{run_no}"),
        )
        for run_no, until in ((1, last_day_start), (2, None))
    ]
    return _union_with_labels("run_no", "int", runs)


def stream_alerts_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored readings in three batches through a single running query."""
    deployment = _Deployment(spark, data_dir, COMBINED_ROUTE)
    rules = deployment.data.read("alert_rules")
    checkpoint = f"{deployment.folder}/checkpoint"
    with Replay.in_time_order(deployment.data.read("readings"), deliveries=3) as replay:
        query = deployment.service.start_on(
            replay.stream(), rules, deployment.topics, checkpoint
        )
        replay.feed(query)
    return decode_alerts(deployment.topics.read(spark)).select(*ALERT_COLUMNS)


def preview_alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sensor log, printing and counting alerts per route without publishing them."""
    deployment = _Deployment(spark, data_dir, *ROUTES)
    deployment.install_rules()
    return deployment.service.preview(
        spark, deployment.sensor_log(), deployment.rule_file
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored readings to the sensor topic, and read the records back."""
    topics = RecordFolder(new_temp_path(spark, "topics"))
    feeds.publish_readings(Dataset(spark, data_dir).read("readings"), topics, SITE)
    return inspect_readings(
        topics.read(spark).select("topic", "record_key", "record_value")
    )


def publish_keyed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish earlier days, then the last day, partitioned by sensor and ordered by event time."""
    topics = RecordFolder(new_temp_path(spark, "topics"))
    readings = Dataset(spark, data_dir).read("readings")
    before_last_day = unix_seconds("event_time") < get_latest_day_start(
        readings, "event_time"
    )
    for batch_filter in (before_last_day, ~before_last_day.eqNullSafe(True)):
        # Sorting only by time gives per-sensor ordering and spreads hot keys across all tasks.
        feeds.publish_readings(
            readings.filter(batch_filter).orderBy("event_time"), topics, SITE
        )
    return inspect_readings(topics.read(spark)).selectExpr(
        "partition_no",
        "log_offset",
        """bigint(btrim(record_key, '"')) AS sensor_id""",
        "temperature",
        "humidity",
        "timestamp_micros(event_micros) AS event_time",
    )


def listen_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the three alert topics of every site into a table."""
    return _run_listener(
        spark, RecordFolder(Dataset(spark, data_dir).path("alert_records"))
    )


def readings_to_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publisher, alerting service and listener in sequence, connected only by topics."""
    deployment = _Deployment(spark, data_dir, *ROUTES)
    sensor_log = RecordFolder(f"{deployment.folder}/sensors")
    feeds.publish_readings(deployment.data.read("readings"), sensor_log, SITE)

    readings = feeds.read_sensor_stream(spark, sensor_log, SITE)
    rules = deployment.data.read("alert_rules")
    checkpoint = f"{deployment.folder}/checkpoint"
    finish(
        deployment.service.start_on(
            readings, rules, deployment.topics, checkpoint, BACKLOG_TRIGGER
        )
    )
    return _run_listener(spark, deployment.topics).select("route", *ALERT_COLUMNS)


def _run_listener(spark: SparkSession, source: RecordFolder) -> DataFrame:
    work_dir = new_temp_path(spark, "listener")
    finish(
        feeds.start_listener(
            spark,
            source,
            f"{work_dir}/table",
            f"{work_dir}/checkpoint",
            BACKLOG_TRIGGER,
        )
    )
    return spark.read.schema(feeds.RECEIVED_ALERTS_SCHEMA).parquet(f"{work_dir}/table")
