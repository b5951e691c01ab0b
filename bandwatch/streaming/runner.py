"""Helpers for starting, awaiting and stopping streaming queries."""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bandwatch.workspace import new_temp_path, session_settings

# A trigger is BACKLOG_TRIGGER (process available data, then stop) or a processing-time interval.
BACKLOG_TRIGGER = "backlog"
LIVE_TRIGGER = "0 seconds"
REFRESH_TRIGGER = "5 seconds"

_settings_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: str,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start `writer`, applying `settings` to this query only.

    An existing `checkpoint` restores offsets, watermark and state. A new one starts from the
    earliest offset.
    """
    trigger_kwargs = (
        {"availableNow": True}
        if trigger == BACKLOG_TRIGGER
        else {"processingTime": trigger}
    )
    # A query copies the session's settings on start, so they can be restored immediately.
    with _settings_lock, session_settings(spark, settings or {}):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_kwargs)
            .start()
        )


def start_parquet_sink(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append `stream` to the Parquet table at `table` with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", table)
    return start(stream.sparkSession, writer, checkpoint, trigger, settings)


def start_console_sink(
    stream: DataFrame,
    output_mode: str = "append",
    trigger: str = REFRESH_TRIGGER,
    rows: int = 20,
) -> StreamingQuery:
    """Print the first `rows` rows of each micro-batch. Every call starts from the earliest offset."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("console").outputMode(output_mode)
    writer = writer.options(truncate=False, numRows=rows)
    return start(spark, writer, new_temp_path(spark, "console"), trigger)


def process_all_available(query: StreamingQuery) -> None:
    """Block until a running query has processed all data added so far, raising if it fails."""
    # The first call may return after a trigger that polled the source before the data was added.
    query.processAllAvailable()
    query.processAllAvailable()


def finish(query: StreamingQuery) -> None:
    """Block until `query` terminates, raising if it fails. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
