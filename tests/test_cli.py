"""Tests for the CLI commands, run against record folders."""

from pathlib import Path

import pytest

from bandwatch import schemas
from bandwatch.cli import main
from bandwatch.plans import discover_plans
from bandwatch.streaming.runner import finish
from bandwatch.topics import ROUTES
from tests.building import (
    append_records,
    make_alert_record,
    at,
    collect_multiset,
    make_df,
    make_reading_record,
)

RULES_PATH = Path(__file__).parents[1] / "examples" / "rules.csv"


def run(command: str) -> None:
    main(command.split())


@pytest.fixture
def readings(spark, tmp_path) -> Path:
    rows = [(1, 5, 50, at(35)), (2, 20, 50, at(200))]
    make_df(spark, rows, schemas.READINGS_SCHEMA).write.parquet(
        str(tmp_path / "readings")
    )
    return tmp_path / "readings"


@pytest.fixture
def once(tmp_path):
    """Factory for CLI options that make job `name` drain the record folder `source` and stop."""
    return lambda name, source="topics": (
        f"--site lab --source {tmp_path}/{source} --checkpoint {tmp_path}/{name}-checkpoint "
        "--trigger backlog"
    )


@pytest.fixture
def topics(spark, tmp_path) -> Path:
    alerts = [make_alert_record(0, 1, route) for route in ROUTES]
    append_records(
        spark,
        tmp_path / "topics",
        [make_reading_record(35, 5), make_reading_record(200, 850)],
    )
    append_records(spark, tmp_path / "topics", alerts)
    return tmp_path / "topics"


def test_publish_archive_alert_and_listen_end_to_end(spark, tmp_path, readings, once):
    run(f"publish --site lab --readings {readings} --target {tmp_path}/topics")
    run(f"archive {once('archive')} --table {tmp_path}/archive")
    run(f"compact --source {tmp_path}/archive --target {tmp_path}/compacted")
    for source, reload_flag in (("archive", ""), ("compacted", "--reload")):
        options = once(f"{source}-alerts", source)
        run(
            f"alerts {options} {reload_flag} --rules {RULES_PATH} --target {tmp_path}/topics"
        )
    run(f"listen {once('listen')} --table {tmp_path}/heard")
    received_alerts = collect_multiset(
        spark.read.parquet(f"{tmp_path}/heard"), "route", "code"
    )
    assert received_alerts == {("output", 110): 4, ("temperature", 110): 4}


@pytest.mark.parametrize("dates", ["", "--dates 2024-01-01 2024-01-02"])
def test_backfill(spark, tmp_path, readings, dates):
    run(
        f"backfill --readings {readings} --rules {RULES_PATH} --table {tmp_path}/alerts {dates}"
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/alerts"), "code") == {
        (110,): 2
    }


@pytest.mark.parametrize(
    "kind, n_rows",
    [
        ("readings", 2),
        ("distinct-readings", 2),
        ("sessions", 1),
        ("notifications", 1),
        ("compound-alerts", 1),
    ],
)
def test_keep_writes_append_only_table(spark, tmp_path, topics, once, kind, n_rows):
    run(f"keep {kind} {once(kind)} --table {tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == n_rows


@pytest.mark.parametrize("kind, n_rows", [("hourly", 1), ("latest", 1), ("alerts", 3)])
def test_keep_and_export_merged_table(spark, tmp_path, topics, once, kind, n_rows):
    run(f"keep {kind} {once(kind)} --table {tmp_path}/table")
    run(f"export {kind} --table {tmp_path}/table --output {tmp_path}/rows")
    assert spark.read.parquet(f"{tmp_path}/rows").count() == n_rows


def test_repair_updates_stored_windows_with_late_data(spark, tmp_path, topics, once):
    run(f"keep windows {once('windows')} --table {tmp_path}/table")
    append_records(spark, topics, [make_reading_record(36, 15, arrived=900)])
    run(f"repair --site lab --source {topics} --table {tmp_path}/table")
    run(f"export windows --table {tmp_path}/table --output {tmp_path}/rows")
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/rows"), "avg_temp") == {
        (10.0,): 2
    }


def test_quarantine(spark, tmp_path, topics, once):
    run(
        f"quarantine {once('split')} --clean {tmp_path}/clean --table {tmp_path}/rejects"
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/clean"), "temperature") == {
        (5,): 1
    }
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/rejects"), "reason") == {
        ("out_of_range",): 1
    }


def test_max_files_per_trigger_splits_backlog_into_micro_batches(
    tmp_path, topics, once
):
    output_options = f"--clean {tmp_path}/clean --table {tmp_path}/rejects"
    run(
        f"quarantine {once('split')} {output_options} --read-option maxFilesPerTrigger 3"
    )
    assert (tmp_path / "split-checkpoint/commits/1").exists()


def test_vetted_alerts(spark, tmp_path, topics, once):
    append_records(
        spark, topics, [make_reading_record(35, 5), make_reading_record(201, 5)]
    )
    output_options = f"--table {tmp_path}/rejects --target {tmp_path}/alerts"
    run(
        f"vetted-alerts {once('vetted')} --rules {RULES_PATH} {output_options} --routes output"
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/alerts"), "topic") == {
        ("lab_output_alerts",): 2
    }
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/rejects"), "reason") == {
        ("out_of_range",): 1
    }


def test_silence(spark, tmp_path, topics, once):
    make_df(spark, [(1, 77, None, None)], schemas.SENSORS_SCHEMA).write.parquet(
        f"{tmp_path}/sensors"
    )
    append_records(spark, topics, [make_reading_record(900, 5)])
    run(
        f"silence {once('silence')} --sensors {tmp_path}/sensors --table {tmp_path}/table"
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/table")) == {
        (77, at(200), at(800), 2): 1
    }


def test_leftovers_lists_obsolete_files_without_deleting_them(
    tmp_path, topics, once, capsys
):
    run(f"keep latest {once('latest')} --table {tmp_path}/table")
    run(f"leftovers --table {tmp_path}/table")
    (listed_path,) = capsys.readouterr().out.split()
    assert Path(listed_path).is_file() and Path(listed_path).parent.name == "_manifests"


def test_building_alerts(spark, tmp_path, topics, once):
    make_df(spark, [(1, 77, None, None)], schemas.SENSORS_SCHEMA).write.parquet(
        f"{tmp_path}/sensors"
    )
    input_options = f"--sensors {tmp_path}/sensors --rules {RULES_PATH}"
    run(f"building-alerts {once('buildings')} {input_options} --table {tmp_path}/table")
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/table"), "building_id", "code"
    ) == {(77, 110): 2}


@pytest.mark.parametrize("view, mode", [("readings", "update"), ("means", "complete")])
def test_watch_writes_to_console_sink(spark, tmp_path, monkeypatch, view, mode):
    queries = []

    def finish_and_capture(query) -> None:
        finish(query)
        queries.append(query)

    monkeypatch.setattr("bandwatch.commands.finish", finish_and_capture)
    append_records(spark, tmp_path, [make_reading_record(0, 5)])
    run(f"watch {view} --site lab --source {tmp_path} --trigger backlog")
    assert "Console" in queries[0].lastProgress.sink.description
    assert (
        queries[0].lastProgress.sink.numOutputRows == {"update": 1, "complete": 2}[mode]
    )


def test_run_writes_plan_output(spark, tmp_path, awkward_dir):
    run(f"run validate_rules --data {awkward_dir} --output {tmp_path}/checked")
    assert "can_fire" in spark.read.parquet(f"{tmp_path}/checked").columns


def test_plans_lists_every_plan_with_description(capsys):
    run("plans")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_plans())


def test_alerts_fails_without_broker_credentials(monkeypatch, tmp_path):
    monkeypatch.delenv("KAFKA_PASSWORD", raising=False)
    with pytest.raises(ValueError, match="password"):
        run(f"alerts --site lab --rules {RULES_PATH} --checkpoint {tmp_path}")
