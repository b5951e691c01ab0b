"""Tests that a log with more dates than the per-task writer limit replays fully without a sort."""

from collections import Counter

import pytest

from bandwatch import schemas
from bandwatch.functions.times import DAY
from bandwatch.plans import discover_plans
from bandwatch.sources.dataset import Dataset
from bandwatch.sources.files import CONCURRENT_WRITERS_SETTINGS, read_folder
from bandwatch.streaming.replay import Replay
from tests.building import collect_multiset, make_df, make_reading_record
from tests.comparing import assert_matches_definition
from tests.task_memory import recorded_tasks

REPLAYING_PLANS = [
    "incremental_hourly_rollup",
    "repair_late_alerts",
    "repair_late_windows",
    "stream_alerts_rule_reload",
    "stream_late_data",
    "stream_readings_feed",
]


@pytest.fixture
def few_open_files(monkeypatch):
    """Lower the concurrent writer limit so that three dates are too many for one task."""
    monkeypatch.setitem(
        CONCURRENT_WRITERS_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters", "3"
    )


def assert_replayed_without_a_sort(spark, folder, days: list[int]) -> None:
    """Assert that duplicated synthetic records with interleaved arrival dates replay without a sort."""
    record_by_day = {
        day: make_reading_record(i, 20, offset=i, arrived=day * DAY)
        for i, day in enumerate(days)
    }
    records_df = make_df(
        spark, list(record_by_day.values()) * 2, schemas.RECORDS_SCHEMA
    ).coalesce(1)
    with recorded_tasks(spark, folder) as tasks, Replay.by_arrival_date(
        records_df
    ) as replay:
        for num_delivered in (1, len(days) // 2, len(days) - 1, len(days)):
            replay.deliver(hold_back=len(days) - num_delivered)
            expected = Counter(
                {record_by_day[day]: 2 for day in sorted(days)[:num_delivered]}
            )
            assert (
                collect_multiset(
                    read_folder(spark, replay.inbox, schemas.RECORDS_SCHEMA)
                )
                == expected
            )
    assert {task.granted_bytes for task in tasks} == {0}


@pytest.mark.parametrize("count", [31, 32, 40])
def test_replay_of_month_or_more_does_not_sort(spark, tmp_path, count):
    assert_replayed_without_a_sort(spark, tmp_path, list(range(count)))


def test_multi_pass_replay_of_sparse_dates_does_not_sort(
    spark, tmp_path, few_open_files
):
    assert_replayed_without_a_sort(
        spark, tmp_path, [5, -20_000, 0, 900, 1, -19_999, 7, 6, 30]
    )


@pytest.mark.parametrize("name", REPLAYING_PLANS)
def test_plan_with_low_writer_limit_avoids_sort_and_matches_definition(
    spark, sample_dir, tmp_path, few_open_files, name
):
    record_count = Dataset(spark, sample_dir).read("sensor_records").count()
    with recorded_tasks(spark, tmp_path) as tasks:
        result_df = discover_plans()[name](spark, sample_dir)
    assert [
        task.granted_bytes for task in tasks if task.rows_written == record_count
    ] == [0]
    assert_matches_definition(result_df.toArrow(), name, sample_dir)
