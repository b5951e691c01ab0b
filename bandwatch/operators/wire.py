"""JSON serialization and deserialization of readings and alerts, for batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    left,
    length,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    to_json,
    unix_micros,
    when,
)

from bandwatch.functions.parsing import sensor_id
from bandwatch.functions.times import MICROS_PER_SECOND
from bandwatch.operators import payloads
from bandwatch.operators.payloads import Field, decode_fields
from bandwatch.schemas import ALERT_COLUMNS
from bandwatch.topics import COMBINED_ROUTE, ROUTES, Subscription, alert_topic_suffix

# {"id": "100001", "temperature": 25, "humidity": 50, "event_time": 1704067205.25}
READING_FIELDS = (
    Field("temperature", payloads.INTEGER),
    Field("humidity", payloads.INTEGER),
    Field("event_time", payloads.EPOCH_TIME),
)
READING_LAYOUT = (Field("id", payloads.DIGITS), *READING_FIELDS)

# {"win_start":"2024-01-01T00:00:00.000Z","win_end":"2024-01-01T00:01:00.000Z",
#  "avg_temp":25.0,"avg_hum":50.0,"code":103,"message":"Too cold"}
ALERT_LAYOUT = (
    Field("win_start", payloads.ISO_TIME),
    Field("win_end", payloads.ISO_TIME),
    Field("avg_temp", payloads.DOUBLE),
    Field("avg_hum", payloads.DOUBLE),
    Field("code", payloads.INTEGER),
    Field("message", payloads.TEXT),
)

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}
_OMIT_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def decode_readings(records: DataFrame, also: Sequence[Field] = ()) -> DataFrame:
    """Add `id`, `temperature`, `humidity`, `event_time` and the fields in `also` to records.

    The id is parsed from the record key, and the event time is truncated to whole seconds.
    Invalid fields become null; malformed records are never dropped and never fail the job.
    """
    decoded = decode_fields(records, READING_LAYOUT, (*READING_FIELDS, *also))
    return decoded.withColumn("id", sensor_id(col("record_key")))


def encode_readings(readings: DataFrame, topic: str) -> DataFrame:
    """Serialize readings for `topic`, keyed by sensor, with microsecond-precision event times."""
    sensor_key = col("sensor_id").cast("string")
    epoch_seconds = unix_micros("event_time").cast("decimal(19,0)") * expr("0.000001BD")
    payload = struct(
        sensor_key.alias("id"),
        "temperature",
        "humidity",
        epoch_seconds.alias("event_time"),
    )
    return readings.select(
        concat(lit('"'), sensor_key, lit('"')).cast("binary").alias("record_key"),
        to_json(payload, _OMIT_NULLS_OPTIONS).cast("binary").alias("record_value"),
        lit(topic).alias("topic"),
    )


def inspect_readings(records: DataFrame) -> DataFrame:
    """Cast `encode_readings` records to strings and add their payload fields at full precision."""
    schema = "id STRING, temperature INT, humidity INT, event_time DECIMAL(19, 6)"
    string_records = records.withColumns(
        {name: col(name).cast("string") for name in ("record_key", "record_value")}
    )
    return string_records.withColumn(
        "payload", from_json("record_value", schema)
    ).select(
        *records.columns,
        col("payload.id").alias("payload_id"),
        "payload.temperature",
        "payload.humidity",
        (col("payload.event_time") * MICROS_PER_SECOND)
        .cast("bigint")
        .alias("event_micros"),
    )


def alert_to_json() -> Column:
    """Serialize the alert columns as compact JSON, with UTC timestamps and null fields omitted."""
    return to_json(struct(*ALERT_COLUMNS), _UTC_TIMESTAMP_OPTIONS | _OMIT_NULLS_OPTIONS)


def encode_alerts(alerts: DataFrame) -> DataFrame:
    """Serialize alerts as records with null keys. The input must have a `topic` column."""
    return alerts.select(
        lit(None).cast("binary").alias("record_key"),
        alert_to_json().cast("binary").alias("record_value"),
        "topic",
    )


def decode_alerts(
    records: DataFrame,
    routes: Sequence[str] = ROUTES,
    columns: Sequence[str] = ALERT_COLUMNS,
) -> DataFrame:
    """Decode records on the alert topics for `routes` into `site`, `route` and the alert `columns`.

    Records from other topics are filtered out before parsing. Invalid fields become null.
    """
    alert_records = records.filter(
        Subscription.to_alerts(routes=routes).covers(col("topic"))
    )
    fields = tuple(field for field in ALERT_LAYOUT if field.name in columns)
    route = coalesce(
        *(when(col("topic").endswith(alert_topic_suffix(r)), r) for r in routes)
    )
    site = left("topic", length("topic") - length(route) - len(alert_topic_suffix("")))
    key = nullif(make_valid_utf8(col("record_key").cast("string")), lit(""))
    return decode_fields(alert_records, ALERT_LAYOUT, fields).select(
        "topic",
        site.alias("site"),
        route.alias("route"),
        "partition_no",
        "log_offset",
        "arrived_at",
        key.alias("alert_key"),
        *columns,
    )


def decode_combined_alerts(records: DataFrame) -> DataFrame:
    """Decode `site`, `code` and `win_start` from combined topics, dropping rows with any null."""
    alerts = decode_alerts(records, [COMBINED_ROUTE], ["win_start", "code"])
    return alerts.select("site", "code", "win_start").dropna()
