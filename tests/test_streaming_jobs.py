"""Tests for streaming jobs that maintain tables: restarts, batch replays and state size."""

import random
import re
from collections import Counter

import pytest

from bandwatch import schemas
from bandwatch.operators.wire import decode_alerts, decode_readings
from bandwatch.sources.files import read_folder
from bandwatch.sources.record_folder import RecordFolder
from bandwatch.streaming import aggregates, archive, ingest
from bandwatch.streaming.alerting import start_building_alerts
from bandwatch.streaming.compound import start_compound_alerts
from bandwatch.streaming.cooldown import start_cooldown
from bandwatch.streaming.runner import BACKLOG_TRIGGER, process_all_available
from bandwatch.streaming.silence import start_silence_alarms
from bandwatch.streaming.stores import AlertStore, HourlyRollup, LatestReadings
from bandwatch.streaming.window_store import WindowStore
from tests.building import (
    T0,
    append_records,
    make_alert_record,
    at,
    collect_multiset,
    make_df,
    get_physical_plan,
    make_reading_record,
    make_record,
    collect_rows,
)
from tests.restarting import RestartableJob

DAY = 86_400


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def job(spark, tmp_path):
    return lambda start_query: RestartableJob(spark, tmp_path, start_query)


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_archive_preserves_raw_bytes_and_supports_replay(spark, job, table):
    archive_job = job(
        lambda r, checkpoint: archive.start_archive(
            r, table, checkpoint, BACKLOG_TRIGGER
        )
    )
    # Synthetic records, including one with a non-UTF-8 payload.
    first_batch = [make_record(None, b"\xff\x00"), *[make_record(b"", None, 1)] * 2]
    next_day_record = make_record("k", "v", 2, DAY)
    archive_job.run(*first_batch)
    archive_job.run(next_day_record)
    archive_job.repeat_last_batch()
    assert collect_multiset(RecordFolder(table).read(spark)) == Counter(
        [*first_batch, next_day_record]
    )
    assert collect_multiset(RecordFolder(table, until=T0 + DAY).read(spark)) == Counter(
        first_batch
    )
    assert sorted(collect_rows(archive.summarize_archive(spark, table), "records")) == [
        (1,),
        (3,),
    ]


def test_compaction_sorts_archive_and_can_be_rerun(spark, job, table, tmp_path):
    archive_job = job(
        lambda r, checkpoint: archive.start_archive(
            r, table, checkpoint, BACKLOG_TRIGGER
        )
    )
    compacted_path = str(tmp_path / "compacted")
    records = [
        make_record(None, None, offset, arrived=offset * DAY / 3) for offset in range(6)
    ]
    archive_job.run(records[2], records[0], records[2], records[3])
    archive_job.run(records[1], records[0])
    archive.compact_archive(spark, table, compacted_path)
    archive_job.run(records[5], records[4])
    archive.compact_archive(spark, table, compacted_path, since=at(DAY).date())

    files = sorted(RecordFolder(compacted_path).read(spark).inputFiles())
    assert [collect_rows(RecordFolder(file).read(spark)) for file in files] == [
        records[:3],
        records[3:],
    ]


def test_quarantine_splits_stream_without_loss_or_duplicates(
    spark, job, table, tmp_path
):
    clean_path = str(tmp_path / "clean")
    quarantine_job = job(
        lambda r, checkpoint: ingest.start_quarantine(
            r, clean_path, table, checkpoint, BACKLOG_TRIGGER
        )
    )
    truncated_record = make_record('"1"', '{"made up')
    quarantine_job.run(
        make_reading_record(10, 100, 20, arrived=0),
        make_reading_record(0, 5, arrived=DAY),
        truncated_record,
    )
    quarantine_job.run(
        make_reading_record(11, 5, arrived=0), make_reading_record(0, 101)
    )
    quarantine_job.repeat_last_batch()

    assert collect_multiset(read_folder(spark, clean_path, "temperature INT")) == {
        (100,): 1,
        (5,): 1,
    }
    rejected = read_folder(spark, table, ingest.QUARANTINE_SCHEMA)
    assert collect_multiset(rejected, "reason") == {
        ("malformed",): 1,
        ("future_time",): 1,
        ("out_of_range",): 1,
    }
    assert collect_rows(rejected.filter("reason = 'malformed'").drop("reason")) == [
        truncated_record
    ]


def test_deduplication_drops_retries_and_evicts_expired_state(spark, job, table):
    dedup_job = job(
        lambda r, checkpoint: ingest.start_deduplication(
            r, table, checkpoint, BACKLOG_TRIGGER
        )
    )
    old = make_reading_record(0, 1)
    recent = make_reading_record(100, 2)
    keyless = [make_record(key, recent[1]) for key in (None, None, b"")]
    query = dedup_job.run(
        old, old, recent, make_reading_record(100, 2, offset=9), *keyless
    )
    assert count_state_rows(query) == 3
    dedup_job.run(old, recent, *keyless, make_reading_record(101, 3))
    deduplicated = collect_multiset(spark.read.parquet(table), "id", "temperature")
    assert deduplicated == {(1, 1): 1, (1, 2): 1, (None, 2): 2, (1, 3): 1}


def test_open_session_survives_restart(spark, job, table):
    session_job = job(
        lambda r, c: aggregates.start_sessions(
            decode_readings(r), table, c, BACKLOG_TRIGGER
        )
    )
    session_job.run(make_reading_record(0, 10), make_reading_record(20, 20))
    other_sensor_record = make_reading_record(90, 0, sensor=2)
    query = session_job.run(
        make_reading_record(50, 60), make_reading_record(81, 0), other_sensor_record
    )
    closed_sessions = collect_rows(
        spark.read.parquet(table), "session_start", "session_end", "avg_temp"
    )
    assert closed_sessions == [(at(0), at(80), 30.0)]
    assert count_state_rows(query) == 2


def test_building_alerts_continue_after_registry_is_overwritten(spark, table, tmp_path):
    input_dir = tmp_path / "inbox"
    registry_path = str(tmp_path / "register")
    make_df(spark, [(1, 77, None, None)], schemas.SENSORS_SCHEMA).write.parquet(
        registry_path
    )
    append_records(spark, input_dir, [make_reading_record(5, 10)])
    readings = decode_readings(RecordFolder(str(input_dir)).stream(spark))
    query = start_building_alerts(
        readings.withColumnRenamed("id", "sensor_id"),
        spark.read.parquet(registry_path),
        make_df(spark, [(1, None, None, 0, 50, 7, "any")], schemas.RULES_SCHEMA),
        table,
        str(tmp_path / "checkpoint"),
    )
    try:
        process_all_available(query)
        make_df(spark, [], schemas.SENSORS_SCHEMA).write.parquet(
            registry_path, mode="overwrite"
        )
        append_records(spark, input_dir, [make_reading_record(45, 10)])
        process_all_available(query)
    finally:
        query.stop()
    assert collect_rows(spark.read.parquet(table), "building_id", "win_start") == [
        (77, at(-30))
    ]


def test_large_registry_is_not_copied_or_shuffled_per_batch(
    spark, job, table, no_broadcasts
):
    sensors = spark.range(500).selectExpr("id AS sensor_id", "id AS building_id")
    rules = make_df(spark, [(1, None, None, 0, 50, 7, "any")], schemas.RULES_SCHEMA)

    def start_query(records, checkpoint):
        readings = decode_readings(records).withColumnRenamed("id", "sensor_id")
        return start_building_alerts(
            readings, sensors, rules, table, checkpoint, BACKLOG_TRIGGER
        )

    alert_job = job(start_query)
    alert_job.run(make_reading_record(5, 10, sensor=77), make_reading_record(45, 10))
    assert collect_rows(spark.read.parquet(table), "building_id", "win_start") == [
        (77, at(-30))
    ]
    assert (
        read_folder(
            spark, f"{alert_job.checkpoint}/register", "sensor_id BIGINT"
        ).count()
        == 500
    )
    plan = get_physical_plan(alert_job.run(make_reading_record(44, 10)))
    assert (
        "Bucketed: true" in plan
        and len(re.findall(r"Exchange \S*sensor_id", plan)) == 1
    )


def test_silence_alarms_fire_once_and_ignore_clock_resets(spark, job, table):
    sensor_rows = [(sensor, sensor, None, None) for sensor in (1, 2, 3)] + [
        (4, 4, None, at(DAY))
    ]

    def start_query(records, checkpoint):
        readings = decode_readings(records).withColumnRenamed("id", "sensor_id")
        sensors = make_df(spark, sensor_rows, schemas.SENSORS_SCHEMA)
        return start_silence_alarms(
            readings, sensors, table, checkpoint, BACKLOG_TRIGGER, since=since
        )

    silence_job, since = job(start_query), T0
    # Building 1 reports exactly every ten minutes, 2 reports once, and 3 has only a 1970 timestamp.
    periodic_records = [
        make_reading_record(second, 1) for second in range(0, 2_401, 600)
    ]
    silence_job.run(
        *periodic_records[:3],
        make_reading_record(5, 1, sensor=2),
        make_reading_record(9 - T0, 1, sensor=3),
    )
    sensor_rows, since = [*sensor_rows, (5, 5, None, None)], T0 + 1_200
    silence_job.run(*periodic_records[3:])
    assert sorted(collect_rows(spark.read.parquet(table))) == [
        (2, at(5), at(605), 1),
        (3, None, at(600), 0),
        (5, None, at(1_800), 0),
    ]


def test_rollup_merges_each_batch_exactly_once(spark, job, table):
    rollup = HourlyRollup(spark, table)
    rollup_job = job(
        lambda r, checkpoint: rollup.start(
            decode_readings(r), checkpoint, BACKLOG_TRIGGER
        )
    )
    rollup_job.run(make_reading_record(0, 10), make_reading_record(DAY, 1))
    rollup_job.run(make_reading_record(5, 21, arrived=2 * DAY))
    rollup_job.repeat_last_batch()
    assert collect_multiset(
        rollup.read(), "hour_start", "n_readings", "min_temp", "avg_temp"
    ) == {
        (at(0), 2, 10, 15.5): 1,
        (at(DAY), 1, 1, 1.0): 1,
    }


def test_late_record_does_not_overwrite_newer_record(spark, job, table):
    store = LatestReadings(spark, table)
    upsert_job = job(
        lambda r, checkpoint: store.start(
            decode_readings(r), checkpoint, BACKLOG_TRIGGER
        )
    )
    upsert_job.run(make_reading_record(50, None), make_reading_record(50, 7, sensor=2))
    upsert_job.run(
        make_reading_record(49, 1, arrived=99),
        make_reading_record(50, 8, sensor=2, arrived=99),
    )
    upsert_job.repeat_last_batch()
    assert collect_multiset(store.read(), "id", "temperature") == {
        (1, None): 1,
        (2, 8): 1,
    }


def test_alert_store_counts_each_offset_once(spark, job, table):
    store = AlertStore(spark, table)
    upsert_job = job(
        lambda r, checkpoint: store.start(decode_alerts(r), checkpoint, BACKLOG_TRIGGER)
    )
    upsert_job.run(*[make_alert_record(0, 1, offset=1, arrived=70)] * 2)
    upsert_job.run(make_alert_record(0, 1, offset=2, arrived=DAY))
    upsert_job.repeat_last_batch()
    assert collect_rows(store.read(), "first_seen", "last_seen", "copies") == [
        (at(70), at(DAY), 2)
    ]


def test_repair_corrects_windows_and_is_idempotent(spark, job, table):
    store = WindowStore(spark, table)
    window_job = job(
        lambda r, checkpoint: store.start(
            decode_readings(r), checkpoint, BACKLOG_TRIGGER
        )
    )
    window_job.run(make_reading_record(5, 10), make_reading_record(200, 0))
    window_job.run(make_reading_record(35, 20))
    readings = decode_readings(RecordFolder(str(window_job.inbox)).read(spark))

    repairs = collect_rows(store.repair(readings), "win_start", "repair_kind")
    assert sorted(repairs) == [(at(0), "update"), (at(30), "insert")]
    assert store.repair(readings).isEmpty()
    stored = sorted(collect_rows(store.read(), "win_start", "avg_temp"))
    assert stored == [(at(-30), 10.0), (at(0), 15.0), (at(30), 20.0)]


def test_repair_is_noop_for_truncated_log_or_other_dates(spark, job, table):
    store = WindowStore(spark, table)
    window_job = job(
        lambda r, checkpoint: store.start(
            decode_readings(r), checkpoint, BACKLOG_TRIGGER
        )
    )
    records = [
        make_reading_record(35, 10),
        make_reading_record(36, 30),
        make_reading_record(200, 0),
    ]
    window_job.run(*records)

    truncated, duplicated = (
        decode_readings(make_df(spark, r, schemas.RECORDS_SCHEMA))
        for r in (records[1:], records * 2)
    )
    assert store.repair(truncated).isEmpty()
    assert store.repair(duplicated, (at(DAY).date(), at(DAY).date())).isEmpty()
    assert collect_multiset(store.read(), "n_readings", "avg_temp") == {(2, 20.0): 2}
    assert store.repair(duplicated, (at(0).date(), at(0).date())).count() == 2


def test_cooldowns_persist_across_day_boundaries_and_restarts(spark, job, table):
    rng = random.Random(8)
    midnights = [day * DAY for day in (0, 1, 2, 5) for _ in range(50)]
    window_starts = sorted(
        {midnight + 30 * rng.randrange(-40, 40) for midnight in midnights}
    )
    expected = Counter()
    last_sent = None
    suppressed = 0
    for start in window_starts:
        if last_sent is None or start - last_sent >= 300:
            expected[at(start), suppressed] += 1
            last_sent, suppressed = start, 0
        else:
            suppressed += 1

    cooldown_job = job(
        lambda records, checkpoint: start_cooldown(
            records, table, checkpoint, BACKLOG_TRIGGER
        )
    )
    midpoint = len(window_starts) // 2
    for batch in (window_starts[:midpoint], window_starts[midpoint - 5 :]):
        cooldown_job.run(
            *(make_alert_record(start, 1) for start in rng.sample(batch, len(batch)))
        )
    cooldown_job.repeat_last_batch()
    assert (
        collect_multiset(spark.read.parquet(table), "win_start", "suppressed_before")
        == expected
    )


def test_cooldown_throttles_high_frequency_alerts(spark, job, table):
    cooldown_job = job(
        lambda records, checkpoint: start_cooldown(
            records, table, checkpoint, BACKLOG_TRIGGER
        )
    )
    cooldown_job.run(*(make_alert_record(DAY - 400 + n / 64, 1) for n in range(64_000)))
    notifications = sorted(
        collect_rows(spark.read.parquet(table), "win_start", "suppressed_before")
    )
    assert notifications == [
        (at(DAY - 400 + 300 * n), 19_199 if n else 0) for n in range(4)
    ]


def test_compound_alerts_join_across_restarts_and_evict_expired_state(
    spark, job, table
):
    compound_job = job(
        lambda r, checkpoint: start_compound_alerts(
            r, table, checkpoint, BACKLOG_TRIGGER
        )
    )
    temperature_alert = make_alert_record(90, 1, "temperature")
    compound_job.run(
        temperature_alert,
        make_alert_record(30, 2, "humidity"),
        make_alert_record(0, 3, "humidity"),
    )
    compound_job.run(
        temperature_alert,
        make_alert_record(150, 4, "humidity"),
        make_alert_record(90, 5, "humidity", "other"),
    )
    assert collect_multiset(spark.read.parquet(table), "temp_code", "hum_code") == {
        (1, 2): 1,
        (1, 4): 1,
    }

    query = compound_job.run(
        make_alert_record(DAY, 1, "temperature"),
        make_alert_record(DAY + 90, 2, "humidity"),
    )
    assert count_state_rows(query) <= 5
