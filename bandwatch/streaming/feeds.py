"""Topic producers and consumers: publish readings, and consume readings and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.times import utc_date
from bandwatch.operators.wire import decode_alerts, decode_readings, encode_readings
from bandwatch.schemas import READING_COLUMNS
from bandwatch.sources.transport import Transport
from bandwatch.streaming.runner import (
    LIVE_TRIGGER,
    REFRESH_TRIGGER,
    start,
    start_parquet_sink,
)
from bandwatch.topics import Subscription, sensor_topic

# Schema of the table written by `start_listener`.
RECEIVED_ALERTS_SCHEMA = (
    "site STRING, route STRING, partition_no INT, log_offset BIGINT, arrived_at TIMESTAMP, "
    "alert_key STRING, win_start TIMESTAMP, win_end TIMESTAMP, avg_temp DOUBLE, avg_hum DOUBLE, "
    "code INT, message STRING"
)


def publish_readings(
    readings: DataFrame,
    target: Transport,
    site: str,
    checkpoint: str | None = None,
    trigger: str = LIVE_TRIGGER,
) -> StreamingQuery | None:
    """Publish readings to the site's sensor topic.

    A batch DataFrame is written immediately. A stream requires a `checkpoint`, and its query is
    returned.
    """
    records = encode_readings(readings, sensor_topic(site))
    if not readings.isStreaming:
        target.publish(records)
        return None
    if checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint")
    return start(readings.sparkSession, target.writer(records), checkpoint, trigger)


def read_sensor_stream(spark: SparkSession, source: Transport, site: str) -> DataFrame:
    """Stream decoded readings from the site's sensor topic, starting at the earliest offset."""
    return decode_readings(source.stream(spark, Subscription.to_readings(site)))


def start_reading_feed(
    readings: DataFrame, table: str, checkpoint: str, trigger: str = REFRESH_TRIGGER
) -> StreamingQuery:
    """Append decoded readings to `table` as they arrive, including late and incomplete ones."""
    feed = readings.select(
        utc_date("arrived_at").alias("arrival_date"), *READING_COLUMNS
    )
    return start_parquet_sink(feed, table, checkpoint, trigger)


def start_listener(
    spark: SparkSession,
    source: Transport,
    table: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    site: str | None = None,
) -> StreamingQuery:
    """Append decoded alerts from the three alert topics of `site` (default: all sites) to `table`."""
    alerts = decode_alerts(source.stream(spark, Subscription.to_alerts(site)))
    return start_parquet_sink(alerts.drop("topic"), table, checkpoint, trigger)
