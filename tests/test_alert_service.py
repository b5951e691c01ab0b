"""Tests for the alert service on record folders: window closing, restarts and failures."""

import json
import logging

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_micros

from bandwatch import schemas
from bandwatch.analytics.topic_load import find_multi_partition_sensors
from bandwatch.operators.wire import decode_alerts, decode_readings
from bandwatch.plans import alerting as alerting_plans
from bandwatch.sources.dataset import Dataset
from bandwatch.sources.files import read_folder
from bandwatch.sources.record_folder import RecordFolder
from bandwatch.streaming import feeds
from bandwatch.streaming.alerting import AlertService
from bandwatch.streaming.ingest import QUARANTINE_SCHEMA
from bandwatch.streaming.progress import follow
from bandwatch.streaming.runner import (
    BACKLOG_TRIGGER,
    LIVE_TRIGGER,
    process_all_available,
    finish,
)
from tests.building import (
    SITE,
    append_records,
    make_alert_record,
    at,
    collect_multiset,
    make_df,
    make_reading_record,
    make_record,
    collect_rows,
)
from tests.restarting import delete_last_commit


class AlertServiceHarness:
    """Runs an alert service with one rule matching any temperature, so every window alerts."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.service = AlertService(SITE, ("output",))
        self.source = RecordFolder(str(folder / "in"))
        self.target = RecordFolder(str(folder / "out"))
        self.set_code(1)

    def set_code(self, code: int) -> None:
        (self.folder / "rules.csv").write_text(
            f"header\n1,-999,-999,-500,500,{code},any\n"
        )

    def send(self, *readings: tuple) -> None:
        append_records(
            self.spark, self.source.path, [make_reading_record(*r) for r in readings]
        )

    def start(self, trigger: str, reloading: bool = False):
        rules_path = str(self.folder / "rules.csv")
        checkpoint_path = str(self.folder / "checkpoint")
        start_query = self.service.start_reloading if reloading else self.service.start
        return start_query(
            self.spark, self.source, self.target, rules_path, checkpoint_path, trigger
        )

    def published(self, column: str = "avg_temp") -> list[tuple]:
        alerts = collect_rows(
            decode_alerts(self.target.read(self.spark)), "win_start", column
        )
        return sorted(
            ((start - at(0)).total_seconds(), value) for start, value in alerts
        )

    def run(self, *readings: tuple) -> list[tuple]:
        if readings:
            self.send(*readings)
        finish(self.start(BACKLOG_TRIGGER))
        return self.published()


@pytest.fixture
def site(spark, tmp_path):
    return AlertServiceHarness(spark, tmp_path)


def test_windows_close_once_and_survive_restarts(site):
    assert site.run((5, 10), (35, 20)) == []
    closed_windows = [(-30, 10.0), (0, 15.0)]
    assert site.run((70, 30)) == closed_windows
    # The reading at second 1 is dropped as late; the one at second 40 counts only in the open window.
    assert site.run((40, 100), (1, -100)) == closed_windows
    closed_windows += [(30, 50.0), (60, 30.0)]
    assert site.run((200, 0)) == closed_windows
    assert site.run() == closed_windows


def test_out_of_order_readings_are_kept_within_one_backlog_run(site):
    readings = [(5, 10), (35, 20), (70, 30), (40, 100), (1, -100), (200, 0)]
    assert site.run(*readings) == [(-30, -45.0), (0, 7.5), (30, 50.0), (60, 30.0)]


def test_reprocessed_batch_publishes_no_duplicates(site):
    published = site.run((5, 10), (70, 30))
    delete_last_commit(site.folder / "checkpoint")
    assert site.run() == published == [(-30, 10.0), (0, 10.0)]


def test_other_topics_and_out_of_range_timestamps_do_not_close_windows(site):
    epoch_millis_record = make_record(
        '"1"', '{"temperature": 1, "event_time": 1704067200000}'
    )
    other_topic_record = make_reading_record(500, 1, topic="other_building_sensors")
    append_records(
        site.spark, site.source.path, [epoch_millis_record, other_topic_record]
    )
    assert site.run((5, 10)) == []


@pytest.mark.parametrize("max_lead, mean", [(None, 10.0), (10, 20.0)])
def test_future_timestamp_closes_windows_early_unless_filtered_by_max_lead(
    site, max_lead, mean
):
    site.service = AlertService(SITE, ("output",), max_lead=max_lead)
    append_records(
        site.spark, site.source.path, [make_reading_record(45, 0, arrived=5)]
    )
    site.run((5, 10))
    assert site.run((20, 30), (45, 0)) == [(-30, mean)]


def test_live_query_ignores_rule_changes_until_restart(site):
    site.send((5, 10), (45, 10))
    query = site.start(LIVE_TRIGGER)
    try:
        process_all_available(query)
        site.set_code(2)
        site.send((70, 10))
        process_all_available(query)
        assert query.isActive
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    finally:
        query.stop()
    site.run((100, 10))
    assert site.published("code") == [(-30, 1), (0, 1), (30, 2)]


def test_open_window_state_survives_run_without_rules(site):
    (site.folder / "rules.csv").write_text("header\n")
    assert site.run((5, 10), (45, 20)) == []
    site.set_code(1)
    assert site.run((70, 30)) == [(0, 15.0)]


def test_reloading_query_applies_rule_file_changes(site):
    site.run((5, 10), (45, 10))
    query = site.start(LIVE_TRIGGER, reloading=True)
    try:
        (site.folder / "rules.csv").write_text("header\n")
        site.send((70, 10))
        process_all_available(query)
        site.set_code(2_000_000)
        site.send((100, 10))
        process_all_available(query)
    finally:
        query.stop()
    site.set_code(3)
    delete_last_commit(site.folder / "checkpoint")
    finish(site.start(BACKLOG_TRIGGER, reloading=True))
    assert site.published("code") == [(-30, 1), (30, 2_000_000)]


def test_mirrored_log_can_be_read_with_topic_override(site):
    mirrored_records = [
        make_reading_record(second, 10, topic="mirror") for second in (5, 45)
    ]
    append_records(site.spark, site.source.path, mirrored_records)
    site.source = RecordFolder(site.source.path, topic="lab_building_sensors")
    assert site.run() == [(-30, 10.0)]


def test_alerts_are_published_as_json_with_null_key(site):
    site.run((5, 10), (45, 10))
    published_df = site.target.read(site.spark)
    ((key, value, topic),) = collect_rows(
        published_df, "record_key", "record_value", "topic"
    )
    assert (key, topic) == (None, "lab_output_alerts")
    assert list(json.loads(value)) == list(schemas.ALERT_COLUMNS)


@pytest.mark.parametrize("wait", [finish, follow])
def test_query_failure_propagates_to_caller(site, wait):
    (site.folder / "in").mkdir()
    (site.folder / "in" / "broken.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(StreamingQueryException):
        wait(site.start(LIVE_TRIGGER))


def test_preview_prints_each_route(site, capsys):
    site.send((5, 10), (70, 30))
    counts_df = AlertService(SITE).preview(
        site.spark, site.source, str(site.folder / "rules.csv")
    )
    assert dict(collect_rows(counts_df, "route", "alerts")) == dict(
        output=2, temperature=2, humidity=0
    )
    stdout = capsys.readouterr().out
    assert stdout.count("win_start") == 3 and "lab_temperature_alerts" in stdout


def test_progress_log_reports_watermark_and_late_drops(site, caplog):
    site.run((5, 10), (200, 30))
    site.send((6, 10))
    with caplog.at_level(logging.INFO, "bandwatch"):
        follow(site.start(BACKLOG_TRIGGER))
    (line,) = caplog.messages
    assert line.startswith("batch 2: 1 rows in ")
    assert line.endswith("watermark 2024-01-01T00:03:10.000Z, 2 late groups dropped")


def test_session_config_is_unchanged_after_run(site):
    original_partitions = site.spark.conf.get("spark.sql.shuffle.partitions")
    site.run((5, 10))
    assert site.spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_unknown_routes_are_rejected():
    with pytest.raises(ValueError):
        AlertService(SITE, ("pressure",))


def test_streaming_readings_are_published_once(spark, tmp_path):
    table_path = str(tmp_path / "readings")
    topic = RecordFolder(str(tmp_path / "topic"))
    reader = spark.readStream.schema(schemas.READINGS_SCHEMA)
    for temperature in (1, 2):
        make_df(
            spark, [(9, temperature, 50, at(0))], schemas.READINGS_SCHEMA
        ).write.parquet(table_path, "append")
        checkpoint_path = str(tmp_path / "checkpoint")
        finish(
            feeds.publish_readings(
                reader.parquet(table_path),
                topic,
                SITE,
                checkpoint_path,
                BACKLOG_TRIGGER,
            )
        )
    assert collect_multiset(
        decode_readings(topic.read(spark)), "id", "temperature"
    ) == {(9, 1): 1, (9, 2): 1}
    with pytest.raises(ValueError, match="checkpoint"):
        feeds.publish_readings(reader.parquet(table_path), topic, SITE)


def test_each_sensor_is_published_to_one_partition_in_event_time_order(
    spark, sample_dir
):
    published_df = alerting_plans.publish_keyed_partitions(spark, sample_dir)
    readings_df = Dataset(spark, sample_dir).read("readings")
    assert collect_multiset(published_df, *readings_df.columns) == collect_multiset(
        readings_df
    )
    assert (
        max(collect_multiset(published_df, "partition_no", "log_offset").values()) == 1
    )

    ordered_df = published_df.orderBy("log_offset").withColumn(
        "micros", unix_micros("event_time")
    )
    event_times_df = ordered_df.select("sensor_id", "partition_no", "micros").dropna()
    by_sensor = event_times_df.toPandas().groupby("sensor_id")
    assert by_sensor["micros"].is_monotonic_increasing.all()
    assert (by_sensor["partition_no"].nunique() == 1).all()
    assert set(by_sensor["partition_no"].first()) == set(range(5))


def test_multiple_tasks_and_writers_keep_sensor_partitioning_and_unique_offsets(
    spark, tmp_path
):
    for run, num_tasks in enumerate((4, 1, 3)):
        rows = [(i % 20, run, 50, at(i)) for i in range(100)]
        topic = RecordFolder(str(tmp_path))
        feeds.publish_readings(
            make_df(spark, rows, schemas.READINGS_SCHEMA).repartition(num_tasks),
            topic,
            SITE,
        )
    assert find_multi_partition_sensors(topic.read(spark)).isEmpty()
    runs_by_offset = sorted(
        dict(
            collect_rows(
                decode_readings(topic.read(spark)), "log_offset", "temperature"
            )
        ).items()
    )
    assert [run for _, run in runs_by_offset] == [0] * 100 + [1] * 100 + [2] * 100


def test_vetted_service_quarantines_invalid_records_deduplicates_and_is_idempotent(
    site,
):
    paths = [
        str(site.folder / name) for name in ("rules.csv", "quarantine", "checkpoint")
    ]
    future_record = make_reading_record(9_000, 0, arrived=0)
    append_records(
        site.spark, site.source.path, [future_record, make_record('"1"', '{"made up')]
    )
    site.send((5, 10), (5, 10), (6, 20), (7, 850), (70, 30))
    for _ in range(2):
        query = site.service.start_vetted(
            site.spark, site.source, site.target, *paths, BACKLOG_TRIGGER
        )
        finish(query)
        delete_last_commit(site.folder / "checkpoint")

    assert site.published() == [(-30, 15.0), (0, 15.0)]
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [1, 2]
    quarantined_rows = collect_rows(
        read_folder(site.spark, paths[1], QUARANTINE_SCHEMA)
    )
    assert sorted(row[-1] for row in quarantined_rows) == [
        "future_time",
        "malformed",
        "out_of_range",
    ]
    assert (*future_record, "future_time") in quarantined_rows


def test_listener_resumes_from_checkpoint(spark, tmp_path):
    source = RecordFolder(str(tmp_path / "topics"))
    table_path = str(tmp_path / "table")
    batches = [
        [make_alert_record(0, 1), make_alert_record(0, 9, site="other")],
        [
            make_record(None, "made up: not JSON", topic="lab_humidity_alerts"),
            make_alert_record(0, 2),
        ],
    ]
    for records in batches:
        append_records(spark, source.path, records)
        checkpoint_path = str(tmp_path / "checkpoint")
        finish(
            feeds.start_listener(
                spark, source, table_path, checkpoint_path, BACKLOG_TRIGGER, SITE
            )
        )
    received_df = spark.read.parquet(table_path).orderBy(col("code").asc_nulls_first())
    assert collect_rows(received_df, "route", "code") == [
        ("humidity", None),
        ("output", 1),
        ("output", 2),
    ]
