"""Tests for burst-based sessionization and its memory usage."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bandwatch import schemas
from bandwatch.sources.files import stream_folder
from bandwatch.streaming import aggregates
from bandwatch.streaming.runner import BACKLOG_TRIGGER, finish
from bandwatch.streaming.silence import start_silence_alarms
from bandwatch.workspace import session_settings
from tests.building import T0, at, collect_multiset, make_df
from tests.task_memory import recorded_tasks


def sessions(readings, table, checkpoint):
    renamed = readings.withColumnRenamed("sensor_id", "id")
    return aggregates.start_sessions(renamed, table, checkpoint, BACKLOG_TRIGGER)


def silences(readings, table, checkpoint):
    sensors = make_df(
        readings.sparkSession, [(1, 77, None, None)], schemas.SENSORS_SCHEMA
    )
    return start_silence_alarms(
        readings, sensors, table, checkpoint, BACKLOG_TRIGGER, since=T0
    )


def run(start_query, readings, work_dir):
    """Stream `readings` from a single file through `start_query` and return the output table."""
    spark = readings.sparkSession
    readings.coalesce(1).write.parquet(f"{work_dir}/inbox")
    stream = stream_folder(spark, f"{work_dir}/inbox", schemas.READINGS_SCHEMA)
    finish(start_query(stream, f"{work_dir}/table", f"{work_dir}/checkpoint"))
    return spark.read.parquet(f"{work_dir}/table")


@pytest.mark.parametrize("start", [sessions, silences])
def test_peak_memory_does_not_grow_with_session_length(spark, tmp_path, start):
    peak_bytes = []
    for count in (1_000, 100_000):
        readings = spark.range(count).selectExpr(
            "1L AS sensor_id",
            "20 AS temperature",
            "50 AS humidity",
            f"timestamp_seconds({T0} + id) AS event_time",
        )
        with recorded_tasks(spark, tmp_path) as tasks:
            run(start, readings, tmp_path / str(count))
        peak_bytes.append(
            max(task.peak_bytes for task in tasks if task.rows_read == count)
        )
    assert peak_bytes[1] <= peak_bytes[0]


def test_latest_reading_of_open_session_closes_other_sessions(spark, tmp_path):
    active_rows = [(1, 5, 50, at(second)) for second in range(0, 101, 20)]
    just_closed = (2, 7, None, at(60))
    still_open = (3, 9, 50, at(61))
    readings = make_df(
        spark, [*active_rows, just_closed, still_open], schemas.READINGS_SCHEMA
    )
    assert collect_multiset(run(sessions, readings, tmp_path)) == {
        (2, at(60), at(90), 1, 7.0, None): 1
    }


@pytest.mark.parametrize("rows_held", [1, 40, 1_000])
def test_sessions_are_independent_of_task_buffer_size(spark, monkeypatch, rows_held):
    rng = random.Random(3)
    rows = [(None, 1, 1, at(0)), (1, 1, 1, None)]
    expected = Counter()
    for sensor in range(3):
        second = 0
        for _ in range(20):
            second += rng.choice([30.25, 31, 500])
            session_start = second
            count = rng.randint(1, 9)
            temperature = rng.choice([None, -4, 21])
            rows.append((sensor, temperature, None, at(second)))
            for _ in range(count - 1):
                second += rng.choice([0, 0.25, 7, 30])
                rows.append((sensor, rng.choice([None, temperature]), 50, at(second)))
            humidity = 50 if count > 1 else None
            expected[
                sensor, at(session_start), at(second + 30), count, temperature, humidity
            ] += 1
    rng.shuffle(rows)

    monkeypatch.setattr("bandwatch.streaming.bursts.ROWS_HELD", rows_held)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        readings = make_df(spark, rows, schemas.READINGS_SCHEMA).coalesce(2)
        assert (
            collect_multiset(aggregates.sessionize_readings(readings, "sensor_id"))
            == expected
        )
