"""Helpers for building small test inputs and collecting results as plain Python values."""

import contextlib
import io
import json
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bandwatch import schemas

T0 = 1_704_067_200
SITE = "lab"
SENSOR_TOPIC = "lab_building_sensors"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def from_epoch_seconds(epoch_seconds: float) -> datetime:
    return _EPOCH + timedelta(seconds=epoch_seconds)


def at(seconds: float) -> datetime:
    """The instant `seconds` after 2024-01-01T00:00:00Z."""
    return from_epoch_seconds(T0) + timedelta(seconds=seconds)


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = to_arrow_schema(spark.createDataFrame([], ddl).schema)
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = df.select(*columns or df.columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset that ignores order and counts duplicates."""
    return Counter(collect_rows(df, *columns))


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def _as_bytes(text: str | bytes | None) -> bytes | None:
    return text.encode() if isinstance(text, str) else text


def make_record(
    key, value, offset: int = 0, arrived: float = 0, topic: str = SENSOR_TOPIC
) -> tuple:
    return _as_bytes(key), _as_bytes(value), topic, 0, offset, at(arrived)


def make_reading_record(
    event_seconds: float, temperature, humidity=50, sensor: int = 1, **metadata
) -> tuple:
    payload = {
        "id": str(sensor),
        "temperature": temperature,
        "humidity": humidity,
        "event_time": T0 + event_seconds,
    }
    return make_record(
        f'"{sensor}"', json.dumps(payload), **({"arrived": event_seconds} | metadata)
    )


def make_alert_record(
    start_seconds: float, code: int, route: str = "output", site=SITE, **metadata
) -> tuple:
    payload = {
        "win_start": at(start_seconds).isoformat(),
        "win_end": at(start_seconds + 60).isoformat(),
        "avg_temp": 1.5,
        "avg_hum": 50.0,
        "code": code,
        "message": "made up",
    }
    value = json.dumps(payload, separators=(",", ":"))
    return make_record(None, value, topic=f"{site}_{route}_alerts", **metadata)


def append_records(spark: SparkSession, records_dir, records: list[tuple]) -> None:
    """Append `records` to `records_dir` as Parquet."""
    make_df(spark, records, schemas.RECORDS_SCHEMA).write.parquet(
        str(records_dir), mode="append"
    )
