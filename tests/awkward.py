"""A synthetic dataset of edge cases that are rare in real data.

The tables are skewed by one hot sensor, one hot site and one heavily duplicated record. They include
nulls in every nullable column, 32-bit boundary values, pre-1970 timestamps and corrupted text.
"""

import json
import math
import random
from datetime import timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bandwatch.sources.dataset import TABLE_SCHEMAS
from tests.building import T0, at, from_epoch_seconds

DAY = 86_400
HOT_SENSOR_ID = 7
INT_MAX = 2**31 - 1

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

_EDGE_CASE_KEYS = [
    None,
    b"",
    b'"12',
    b"12",
    b'" 12 "',
    b'""12""',
    b'"-3"',
    b'"9999999999"',
    b"\xff",
]
_EDGE_CASE_VALUES = [
    None,
    b"",
    b"null",
    b"{}",
    b"warming up",
    b'{"temperature": 5, "event_',
    b'{"temperature": 5, "room": "\xff", "event_time": NOW}',
    b'[{"temperature": 5, "event_time": NOW}]',
    b'{"temperature": 5, "event_time": NOW} and more',
    b'{"id": "7", "temperature": 25.0, "humidity": "25", "event_time": NOW}',
    b'{"id": "8", "temperature": 2147483647, "humidity": -2147483648, "event_time": NOW}',
    b'{"id": 9, "temperature": 2147483648, "humidity": 1e2, "event_time": "NOW"}',
    b' { "event_time" : NOW , "temperature" : -3 , "board" : {"humidity": 9, "a": [true]} } ',
    b'{"id": "x", "Temperature": 5, "humidity": null, "event_time": NOW, "battery": 3}',
    b'{"id": "7", "temperature": 5, "humidity": 50, "event_time": NOW000}',
    b'{"id": "7", "temperature": 5, "humidity": 50, "event_time": "2024-01-01T00:00:00Z"}',
    b'{"id": "7", "temperature": 5, "humidity": 50, "event_time": 12.5}',
    b'{"id": "7", "temperature": 5, "humidity": 50, "event_time": -100.75}',
    b'{"id": "7", "temperature": 5, "humidity": 50, "event_time": 1.7040672E9, "on": false}',
]
_MESSAGES = [
    "plain",
    'say "stop", then \\ go',
    " padded ",
    "Schwül 蒸し暑い 🌡",
    "a\tb",
    "",
    None,
]

_RULES = [
    (1, -999, -999, -30, 18, 10, _MESSAGES[1]),
    (1, -999, -999, -30, 18, 10, _MESSAGES[1]),
    (2, 55, 70, 24, 40, 20, _MESSAGES[3]),
    (3, None, None, 30, 60, 20, _MESSAGES[2]),
    (None, 20, 45, None, None, None, _MESSAGES[4]),
    (5, 45, 55, 18, -999, 30, None),
    (6, 80, 40, 20, 20, 40, "never fires"),
    (7, -INT_MAX - 1, 0, 1000, INT_MAX, -999, ""),
    (None, None, None, None, None, None, None),
]
_HEADER = "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message"
_RULE_FILES = [
    (-2, at(600), f"\n{_HEADER}\n1,-999,-999,-30,20,10,cold\n2,50,70,,,20"),
    (3, at(DAY), f"{_HEADER}\n"),
    (
        4,
        at(DAY),
        'A,B\r\n1,n/a,60,12.5,30,10,x,extra\r\n\r\n2,+40,60,-999,-999,-999,"a, b"\r\n',
    ),
    (5, at(5 * DAY), ""),
    (
        9,
        at(2 * DAY),
        f'{_HEADER}\n1,40,55,15,25,10," both, ""really"" "\n1,40,55,15,25,10,again\n'
        "2,-999,-999,25,2147483647,tbd,蒸し暑い\n3,0,45\njust a remark\n",
    ),
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "readings": _generate_readings(rng),
        "sensors": _generate_sensors(),
        "sensor_records": _generate_sensor_records(rng),
        "alert_records": _generate_alert_records(rng),
        "reading_history": _generate_reading_history(rng),
        "alert_rules": _RULES,
        "rule_files": _RULE_FILES,
    }


def write_dataset(output_dir: Path, rows: dict[str, list[tuple]]) -> str:
    """Write every table as a Parquet file. Tables missing from `rows` are written empty."""
    for table, ddl in TABLE_SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
        )
        row_dicts = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def _generate_sensors() -> list[tuple]:
    regular_sensors = [
        (s, 1 if s < 9 else -2, f"m{s % 2}", at(-s * 90 * DAY)) for s in range(1, 13)
    ]
    return [
        *regular_sensors,
        (13, None, None, None),
        (2**62, 2**62, "m0", at(0)),
        (-1, 3, "m1", at(0)),
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for hour in range(0, 72, 4):
        # Bursts span the top of the hour, so they cross minute, block and day boundaries.
        for sensor in [*range(1, 15), -1, *[HOT_SENSOR_ID] * 7]:
            temperature_offset = 12 * math.sin(hour / 3 + sensor // 4) + sensor / 2
            burst_start = hour * 3600 - rng.randrange(150)
            for step in range(rng.randrange(3, 12)):
                event_seconds = (
                    burst_start
                    + step * rng.choice([10, 20, 30])
                    + rng.choice([0, 0, 0.25])
                )
                values = round(
                    20 + temperature_offset + rng.gauss(0, 1)
                ), rng.randrange(35, 70)
                rows.append((sensor, *values, at(event_seconds)))
    rows += [(3, 21, 50, at(DAY + 7200 + step * 40)) for step in range(-20, 20)]
    rows += [
        (HOT_SENSOR_ID, t, 50, at(5000)) for t in (-60, 0, 60, INT_MAX, -INT_MAX - 1)
    ]
    rows += [
        (4, 850, 255, at(DAY + 3)),
        (5, INT_MAX, INT_MAX, at(9000)),
        (6, None, None, at(9900)),
    ]
    rows += [
        (HOT_SENSOR_ID, 10, 30, from_epoch_seconds(s))
        for s in (-86_400.5, -61, -30, -0.5, 0, 0.5, 29.999999)
    ]
    rows += [
        (15, 20, 50, at(event_seconds)) for event_seconds in (0, DAY // 2, 2 * DAY)
    ]
    for row in rng.sample(rows, 80):
        null_index = rng.randrange(4)
        rows.append(
            tuple(None if i == null_index else value for i, value in enumerate(row))
        )
    rows += [rows[0]] * 300 + [(None, None, None, None)]
    rng.shuffle(rows)
    return rows


def _generate_reading_history(rng: random.Random) -> list[tuple]:
    rows = [
        (None, 1, 50, at(-DAY)),
        (1, 1, 50, None),
        (1, 850, 255, at(-DAY)),
        (1, 1, 50, from_epoch_seconds(-5)),
    ]
    for hour in range(-12 * 24, -24):
        anomaly_offset = 9 * (-50 <= hour < -44) - 7 * (-100 <= hour < -90)
        for sensor in rng.choices(
            [1, 2, HOT_SENSOR_ID, HOT_SENSOR_ID, 9, 10, 13, 99], k=rng.randrange(9)
        ):
            temperature = 20 + hour % 24 // 3 + anomaly_offset + rng.randrange(-2, 3)
            humidity = rng.choice([None, 40, 50, 60])
            rows.append(
                (
                    sensor,
                    temperature,
                    humidity,
                    at(hour * 3600 + rng.choice([0, 3599.5])),
                )
            )
    return rows + rows[-50:]


def _generate_sensor_records(rng: random.Random) -> list[tuple]:
    messages = []
    for midnight in (0, DAY, 2 * DAY):
        for _ in range(400):
            sensor = HOT_SENSOR_ID if rng.random() < 1 / 3 else rng.randrange(1, 13)
            event_seconds = midnight + rng.uniform(-400, 400)
            payload = {
                "id": str(sensor),
                "temperature": rng.randrange(0, 45),
                "humidity": rng.randrange(15, 90),
                "event_time": round(T0 + event_seconds, 6),
            }
            key = f'"{sensor}"'.encode()
            value = json.dumps(payload).encode()
            if rng.random() < 0.06:
                key = rng.choice(_EDGE_CASE_KEYS)
            if rng.random() < 0.15:
                value = rng.choice(_EDGE_CASE_VALUES)
                value = value and value.replace(
                    b"NOW", str(T0 + int(event_seconds)).encode()
                )
            delay = rng.choice([1] * 12 + [-15, 12, 45, 200, DAY])
            n_copies = rng.choice([1, 1, 2])
            topic = "renamed_sensors" if sensor == 12 else "campus_building_sensors"
            messages += [(key, value, topic, event_seconds + delay)] * n_copies
    return _build_log_records(messages, rng)


def _generate_alert_records(rng: random.Random) -> list[tuple]:
    messages = []
    for site, n_alerts in (("big_site", 500), ("a_output", 120), ("", 40)):
        for _ in range(n_alerts):
            start_seconds = rng.choice([0, DAY, 2 * DAY]) + 30 * rng.randrange(-70, 70)
            start_seconds += rng.choice([0] * 9 + [0.5, 7])
            if rng.random() < 0.01:
                start_seconds = -T0 - 30 * rng.randrange(30)
            tz = timezone(timedelta(minutes=rng.choice([0, 330, -480])))
            payload = {
                "win_start": at(start_seconds).astimezone(tz).isoformat(),
                "win_end": at(start_seconds + 60).isoformat().replace("+00:00", "Z"),
                "avg_temp": rng.choice([-3.5, 0, 21.25, 1.5e22, "n/a", None]),
                "avg_hum": 50.0,
                "code": rng.choice([1, 1, 2, 2, 3, -INT_MAX - 1, "1", 2**31]),
                "message": rng.choice(_MESSAGES),
            }
            if rng.random() < 0.05:
                del payload[rng.choice(list(payload))]
            value = json.dumps(
                payload, separators=(",", ":"), ensure_ascii=False
            ).encode()
            if rng.random() < 0.03:
                value = rng.choice([None, b"", value[:30], b"relay test"])
            for route_suffix in rng.sample(
                ["_output", "_output", "_temperature", "_humidity", ""], 3
            ):
                key = rng.choice([None, None, b"", b"k"])
                arrival_seconds = max(start_seconds, 0) + 70
                arrival_seconds += rng.choice([rng.uniform(-80, 50)] * 9 + [DAY])
                messages.append(
                    (key, value, f"{site}{route_suffix}_alerts", arrival_seconds)
                )
    return _build_log_records(messages, rng)


def _build_log_records(messages: list[tuple], rng: random.Random) -> list[tuple]:
    """Assign non-contiguous offsets in arrival order, then add duplicates and shuffle the rows."""
    rows, offset = [], 2**22 - 500
    for key, value, topic, arrival_seconds in sorted(
        messages, key=lambda message: message[-1]
    ):
        offset += rng.choice([1] * 30 + [3, 70, 2**33])
        rows.append(
            (key, value, topic, rng.choice([0, 0, 0, 1]), offset, at(arrival_seconds))
        )
    rows += rng.sample(rows, 30) + [rows[len(rows) // 2]] * 300
    rng.shuffle(rows)
    return rows
