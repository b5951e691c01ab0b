"""Tests for the wire formats. All keys and payloads, including corrupted ones, are synthetic."""

import json
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, unix_seconds

from bandwatch import schemas
from bandwatch.analytics.schema_drift import profile_field_types
from bandwatch.operators import wire
from tests.building import (
    T0,
    at,
    collect_multiset,
    make_df,
    from_epoch_seconds,
    make_record,
    collect_rows,
)

ALERTS_SCHEMA = (
    "win_start TIMESTAMP, win_end TIMESTAMP, avg_temp DOUBLE, avg_hum DOUBLE, code INT, "
    "message STRING"
)
NULL_READING = (None, None, None)

READING = (
    '{"id": "100001", "temperature": -25, "humidity": 50, "event_time": 1704067205.25}'
)
ALERT = (
    '{"win_start":"2024-01-01T00:00:00.000Z","win_end":"2024-01-01T01:01:00.000+01:00",'
    '"avg_temp":-25.07,"avg_hum":50.0,"code":103,"message":"Say \\"cold\\", then go"}'
)

KEYS = [
    ('"12"', 12),
    ("12", 12),
    ('"12', 12),
    ('" +12 "', 12),
    ('"-2147483648"', -(2**31)),
    ('"2147483648"', None),
    ('""12""', None),
    (' "12"', None),
    ('"12.7"', None),
    ('"١٢"', None),
    ("", None),
    (None, None),
    (b"\xff", None),
]

VALUES = [
    (
        '{"id": "1", "temperature": 25, "humidity": 50, "event_time": 29.987654}',
        (25, 50, 29),
    ),
    ('{"id": "1", "temperature": -0, "event_time": -0.9}', (0, None, 0)),
    (
        '{"id": "1", "temperature": 1, "event_time": -1.9, "temperature": 2}',
        (2, None, -1),
    ),
    (
        '{"temperature": 1, "temperature": "x", "humidity": [], "humidity": 3}',
        (None, 3, None),
    ),
    ('{"temperature": 25.0, "humidity": "25", "event_time": "29.5"}', (None, None, 29)),
    (
        '{"temperature": 1e1, "humidity": 2147483648, "event_time": 1.5E2}',
        (None, None, 150),
    ),
    (
        '{"Temperature": 25, "board": {"temperature": 3}, "event_time": "1e2"}',
        (None, None, 100),
    ),
    ('{"\\u0074emperature": 4, "note": "\\"humidity\\": 9"}', (4, None, None)),
    (' {\n"humidity" :\t50 } ', (None, 50, None)),
    ('{"humidity": 50, "event_time": "2024-01-01T00:00:05Z"}', (None, 50, None)),
    ('{"humidity": 50, "event_time": " 5"}', (None, 50, None)),
    ('{"humidity": 50, "event_time": true}', (None, 50, None)),
    ('{"id": "1", "event_time": 253402300799.9}', (None, None, 253402300799)),
    ('{"id": "1", "event_time": 253402300800}', NULL_READING),
    ('{"id": "1", "event_time": -62135596801}', NULL_READING),
    ('{"id": "1", "event_time": 1e999}', NULL_READING),
    ('{"temperature": {"a": 1, "a": 2}, "humidity": 50}', (None, 50, None)),
    ('{"humidity": 50, "event_time": "5 s"}', (None, 50, None)),
    ('{"temperature": true, "event_time": 9.99999999999999999999}', (None, None, 9)),
    ('{"temperature": 25}}', NULL_READING),
    ('{"temperature": 25},{}', NULL_READING),
    ('"{}"', NULL_READING),
    ('{"temperature": 25, "humidity": 5', NULL_READING),
    ('{"temperature": 25} {"humidity": 5}', NULL_READING),
    ('{"temperature": 25},{"_stop": 1}]}', NULL_READING),
    ('{"temperature": 25,}', NULL_READING),
    ('{"temperature": 025}', NULL_READING),
    ('{"temperature": 25, "humidity": NaN}', NULL_READING),
    ("{'temperature': 25}", NULL_READING),
    ('[{"temperature": 25}]', NULL_READING),
    (b'{"id": "\xff", "temperature": 25}', NULL_READING),
    ("", NULL_READING),
    (None, NULL_READING),
]


def decode_values(spark, values) -> list[tuple]:
    records = make_df(
        spark,
        [make_record(None, v, i) for i, v in enumerate(values)],
        schemas.RECORDS_SCHEMA,
    )
    readings = wire.decode_readings(records).withColumn(
        "second", unix_seconds("event_time")
    )
    return collect_rows(
        readings.orderBy("log_offset"), "temperature", "humidity", "second"
    )


def test_decodes_reading_keys(spark):
    records = make_df(
        spark,
        [make_record(k, None, i) for i, (k, _) in enumerate(KEYS)],
        schemas.RECORDS_SCHEMA,
    )
    ids = collect_rows(wire.decode_readings(records).orderBy("log_offset"), "id")
    assert ids == [(expected,) for _, expected in KEYS]


def test_decodes_reading_payloads(spark):
    values = [value for value, _ in VALUES]
    assert list(zip(values, decode_values(spark, values))) == VALUES


def test_large_payload_is_not_truncated(spark):
    padding = 'a \\"quoted\\" word, ' * 20_000
    reading = f'{{"note": "{padding}", "humidity": 7}}'
    assert decode_values(spark, [reading]) == [(None, 7, None)]
    drift = profile_field_types(
        make_df(spark, [make_record(None, reading)], schemas.RECORDS_SCHEMA)
    )
    field_types = dict(collect_rows(drift, "field_name", "json_kind"))
    assert field_types == {"note": "string", "humidity": "integer"}

    alert = ALERT.replace("Say", padding)
    records = make_df(
        spark,
        [make_record(None, alert, topic="a_output_alerts")],
        schemas.RECORDS_SCHEMA,
    )
    assert collect_rows(wire.decode_alerts(records), "message") == [
        (json.loads(alert)["message"],)
    ]


PATHOLOGICAL_JSON = {
    "digits": "9" * 1_200,
    "nesting": "[" * 100_000 + "]" * 100_000,
    "objects": '{"a": ' * 5_000 + "1" + "}" * 5_000,
    "name": '{"' + 'n\\":[' * 20_000 + '": 1}',
}


@pytest.mark.parametrize("monster", PATHOLOGICAL_JSON.values(), ids=PATHOLOGICAL_JSON)
def test_pathological_field_does_not_affect_other_fields(spark, monster):
    values = [
        f'{{"{name}": {monster}, "humidity": 7}}'
        for name in ("temperature", "x" * 60_000)
    ]
    malformed = values[0].replace(", ", " ")
    assert decode_values(spark, [*values, malformed]) == [
        (None, 7, None),
        (None, 7, None),
        NULL_READING,
    ]

    message = 'x": [' * 300
    alert = f'{{"code": {monster}, "avg_temp": 1.5, "message": {json.dumps(message)}}}'
    records = make_df(
        spark,
        [make_record(None, alert, topic="a_output_alerts")],
        schemas.RECORDS_SCHEMA,
    )
    fields = collect_rows(wire.decode_alerts(records), "code", "avg_temp", "message")
    assert fields == [(None, 1.5, message)]


def parse_json_object(text: str) -> dict:
    """Parse `text` with Python's JSON parser, returning an empty dict unless it is a valid object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(text, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return {}
    return payload if isinstance(payload, dict) else {}


def int32_or_none(value) -> int | None:
    return value if type(value) is int and -(2**31) <= value < 2**31 else None


def generate_corrupted_payloads(valid_payload: str, *extra_fragments: str) -> list[str]:
    """Fuzz `valid_payload` with one or two edits per copy, using JSON tokens or `extra_fragments`."""
    rng = random.Random(1)
    fragments = [*'{}[]":,.-+e0 \\\n', "null", "", *extra_fragments]
    values = []
    for _ in range(5_000):
        text = valid_payload
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start] + rng.choice(fragments) + text[start + rng.randrange(3) :]
            )
        values.append(text)
    return values


@pytest.mark.parametrize("padding", [0, 1_000])
def test_corrupted_reading_decoding_matches_json_parser(spark, padding):
    fragments = ', "humidity": 3', '"temperature": ', ', "humidity": [{"a": {}}]'
    values = [
        value + " " * padding
        for value in generate_corrupted_payloads(READING, *fragments)
    ]
    for value, actual in zip(values, decode_values(spark, values), strict=True):
        payload = parse_json_object(value)
        metrics = [
            int32_or_none(payload.get(name)) for name in ("temperature", "humidity")
        ]
        event_time = payload.get("event_time")
        in_range = (
            type(event_time) in (int, Decimal)
            and -62135596801 < event_time < 253402300800
        )
        assert actual == (*metrics, int(event_time) if in_range else None), value


def test_corrupted_alert_decoding_matches_json_parser(spark):
    values = generate_corrupted_payloads(ALERT, ',"code":3', '\\"code\\":', "\\u00e9")
    records = [
        make_record(None, v, i, topic="a_output_alerts") for i, v in enumerate(values)
    ]
    alerts = wire.decode_alerts(
        make_df(spark, records, schemas.RECORDS_SCHEMA)
    ).orderBy("log_offset")
    for value, actual in zip(
        values, collect_rows(alerts, "avg_temp", "code", "message"), strict=True
    ):
        payload = parse_json_object(value)
        mean = payload.get("avg_temp")
        message = payload.get("message")
        assert actual == (
            float(mean) if type(mean) in (int, Decimal) else None,
            int32_or_none(payload.get("code")),
            message if isinstance(message, str) else None,
        ), value


def test_schema_drift_types_match_json_parser(spark):
    json_types = {
        int: "integer",
        Decimal: "fraction",
        str: "string",
        list: "array",
        dict: "object",
    }
    json_types |= {bool: "boolean", type(None): "null"}
    values = generate_corrupted_payloads(
        '{"id": "1\\"0", "t": -25, "h": 5.05, "on": true, "b": {"a": 1, "a": [2]}}'
    )
    drift = profile_field_types(
        make_df(spark, [make_record(None, v) for v in values], schemas.RECORDS_SCHEMA)
    )
    expected = Counter(
        (name, json_types[type(value)])
        for v in values
        for name, value in parse_json_object(v).items()
    )
    actual = collect_rows(drift, "field_name", "json_kind", "records")
    assert {(name, json_type): n for name, json_type, n in actual} == expected


def test_schema_drift_counts_duplicate_field_once_using_last_type(spark):
    values = [
        '{"a": 1, "a": "x", "b": 1e3, "c": 99999999999999999999}',
        '{"a": "y", "": {}}',
        "{}",
    ]
    drift = profile_field_types(
        make_df(spark, [make_record(None, v) for v in values], schemas.RECORDS_SCHEMA)
    )
    assert set(collect_rows(drift, "field_name", "json_kind", "records")) == {
        ("a", "string", 2),
        ("b", "fraction", 1),
        ("c", "integer", 1),
        ("", "object", 1),
    }


def test_schema_drift_reports_field_names_of_any_length(spark):
    name = 'n":[é' * 20_000
    ascii_name = json.dumps(name)
    unicode_name = json.dumps(name, ensure_ascii=False)
    values = [
        f'{{{ascii_name}: 1, "a": "x", {unicode_name} \n: [2]}}',
        f'{{"a": {{{unicode_name}: null}}}}',
        f'{{{unicode_name}: 1 "a": 2}}',
        f'{{"\\x{unicode_name[1:]}: 1, "a": 2}}',
    ]
    drift = profile_field_types(
        make_df(spark, [make_record(None, v) for v in values], schemas.RECORDS_SCHEMA)
    )
    actual = set(collect_rows(drift, "field_name", "json_kind", "records"))
    assert actual == {(name, "array", 1), ("a", "string", 1), ("a", "object", 1)}


def test_reading_wire_format(spark):
    readings = make_df(
        spark, [(100001, 25, None, at(5.25)), (None,) * 4], schemas.READINGS_SCHEMA
    )
    expected_payload = (
        f'{{"id":"100001","temperature":25,"event_time":{T0 + 5}.250000}}'.encode()
    )
    assert set(collect_rows(wire.encode_readings(readings, "t"))) == {
        (b'"100001"', expected_payload, "t"),
        (None, b"{}", "t"),
    }


def test_alert_wire_format(spark):
    rows = [
        (at(0), at(60), 25.0, None, 103, 'It\'s "cold"\\\x1f\n寒'),
        (at(0), at(60), -0.07, 1.5e7, None, None),
    ]
    window_prefix = (
        '{"win_start":"2024-01-01T00:00:00.000Z","win_end":"2024-01-01T00:01:00.000Z",'
    )
    assert set(
        collect_rows(make_df(spark, rows, ALERTS_SCHEMA).select(wire.alert_to_json()))
    ) == {
        (
            window_prefix
            + r""""avg_temp":25.0,"code":103,"message":"It's \"cold\"\\\u001F\n寒"}""",
        ),
        (window_prefix + '"avg_temp":-0.07,"avg_hum":1.5E7}',),
    }


def test_alert_encode_decode_round_trip(spark):
    messages = [
        "",
        " a, b} ",
        '"',
        '\\"',
        "a\\",
        '","code":7',
        "🌡�",
        "\n",
        "null",
        None,
    ]
    rows = [
        (at(0), at(60), -3.5, None, i, message) for i, message in enumerate(messages)
    ]
    rows.append(
        (from_epoch_seconds(-30), from_epoch_seconds(30), 2147483647.0, 0.0, None, "x")
    )
    alerts = make_df(spark, rows, ALERTS_SCHEMA)
    records = wire.encode_alerts(alerts.withColumn("topic", lit("lab_output_alerts")))
    records_with_metadata = records.selectExpr(
        "*", "0 AS partition_no", "0 AS log_offset", "0 AS arrived_at"
    )
    assert collect_multiset(
        wire.decode_alerts(records_with_metadata), *schemas.ALERT_COLUMNS
    ) == collect_multiset(alerts)


@pytest.mark.parametrize(
    "topic, expected",
    [
        ("a_b_humidity_alerts", [("a_b", "humidity")]),
        ("a_output_alerts_output_alerts", [("a_output_alerts", "output")]),
        ("a_Output_alerts", []),
        ("output_alerts", []),
        ("a_alerts", []),
    ],
)
def test_parses_site_and_route_from_alert_topic(spark, topic, expected):
    records = make_df(
        spark, [make_record(None, "{}", topic=topic)], schemas.RECORDS_SCHEMA
    )
    assert collect_rows(wire.decode_alerts(records), "site", "route") == expected


def test_alert_timestamps_require_time_zone(spark):
    timestamps = {
        "2024-01-01T05:30:00+05:30": at(0),
        "2023-12-31T16:00:00.5-0800": at(0.5),
        "2024-01-01T00:01Z": at(60),
        "2024-01-01T00:00:00": None,
        "2024-02-30T00:00:00Z": None,
        "2024": None,
    }
    records = [
        make_record(t, json.dumps({"win_start": t}), topic="a_output_alerts")
        for t in timestamps
    ]
    alerts = wire.decode_alerts(make_df(spark, records, schemas.RECORDS_SCHEMA))
    assert dict(collect_rows(alerts, "alert_key", "win_start")) == timestamps
