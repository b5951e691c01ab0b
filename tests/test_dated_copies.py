"""Tests that jobs partitioning a log by arrival date write records without buffering them."""

from collections import Counter

import pytest

from bandwatch import schemas
from bandwatch.functions.times import DAY
from bandwatch.plans import discover_plans
from bandwatch.sources.record_folder import RecordFolder
from bandwatch.streaming.archive import start_archive
from bandwatch.streaming.runner import BACKLOG_TRIGGER, finish
from tests.building import collect_multiset, make_df, make_reading_record
from tests.task_memory import recorded_tasks

RECORD_COUNT = 101

COPYING_PLANS = [
    "archive_sensor_records",
    "incremental_hourly_rollup",
    "repair_late_alerts",
    "repair_late_windows",
    "stream_alerts_rule_reload",
    "stream_late_data",
    "stream_latest_readings",
    "stream_readings_feed",
]


def write_log(spark, path: str, days: int) -> list[tuple]:
    """Write synthetic records with interleaved arrival dates to one file and return them."""
    records = [
        make_reading_record(i, 20, offset=i, arrived=i % days * DAY)
        for i in range(RECORD_COUNT)
    ]
    make_df(spark, records, schemas.RECORDS_SCHEMA).coalesce(1).write.parquet(path)
    return records


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("two-days")
    write_log(spark, f"{data_dir}/sensor_records.parquet", days=2)
    make_df(spark, [], schemas.RULES_SCHEMA).write.parquet(
        f"{data_dir}/alert_rules.parquet"
    )
    make_df(spark, [], schemas.RULE_FILES_SCHEMA).write.parquet(
        f"{data_dir}/rule_files.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", COPYING_PLANS)
def test_log_copy_task_does_not_sort(spark, two_days, tmp_path, name):
    with recorded_tasks(spark, tmp_path) as tasks:
        discover_plans()[name](spark, two_days)
    assert [task.peak_bytes for task in tasks if task.rows_written == RECORD_COUNT] == [
        0
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_archive_keeps_all_records_when_dates_exceed_concurrent_writer_limit(
    spark, tmp_path
):
    log_path, archive_path, checkpoint_path = (
        str(tmp_path / name) for name in ("log", "archive", "checkpoint")
    )
    records = write_log(spark, log_path, days=40)
    finish(
        start_archive(
            RecordFolder(log_path).stream(spark),
            archive_path,
            checkpoint_path,
            BACKLOG_TRIGGER,
        )
    )
    assert collect_multiset(RecordFolder(archive_path).read(spark)) == Counter(records)
