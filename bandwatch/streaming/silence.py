"""Alarms for buildings that have stopped reporting or have never reported.

An empty window matches no rule, so an outage would otherwise go undetected. Detection relies on
readings from other buildings to advance the watermark: a fleet-wide outage stalls it, and is only
reported once at least one building resumes sending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    make_interval,
    session_window,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.times import MINUTE, is_plausible_time, plus_seconds
from bandwatch.operators.register import with_building
from bandwatch.sources.files import FileSystemClient, read_folder, stream_folder
from bandwatch.streaming.bursts import bursts
from bandwatch.streaming.runner import LIVE_TRIGGER, start_parquet_sink
from bandwatch.streaming.state import (
    CLOCK_OFFSET_SECONDS,
    get_keyed_state_settings,
    clock_to_event_time,
)

_MONITORED_BUILDINGS_SCHEMA = "building_id BIGINT, since TIMESTAMP"


def start_silence_alarms(
    readings: DataFrame,
    sensors: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    timeout_seconds: int = 10 * MINUTE,
    since: int | None = None,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Append an alarm to `table` whenever a building sends nothing for more than `timeout_seconds`.

    Each registered building is monitored from `since` (epoch seconds, default now) or from its
    first sensor installation, whichever is later. If it sends nothing from then on, its alarm has a
    null `last_heard`. New buildings are picked up on restart. Readings with implausible timestamps
    from reset clocks are ignored. See `with_building` for `history`.
    """
    valid_readings = readings.filter(is_plausible_time("event_time"))
    enriched_readings = with_building(
        valid_readings, sensors, f"{checkpoint}/register", history
    )
    reading_bursts = bursts(
        enriched_readings, "building_id", timeout_seconds, {"readings": lit(1)}
    )
    # The start of monitoring opens a session like a reading, but does not advance the watermark.
    monitored_buildings = _stream_monitored_buildings(
        sensors, since, f"{checkpoint}/watched"
    )
    session_gap = make_interval(secs=lit(timeout_seconds))
    session_events = reading_bursts.select(
        "building_id", "clock", "reach", "readings"
    ).union(
        monitored_buildings.select(
            "building_id",
            plus_seconds("since", CLOCK_OFFSET_SECONDS),
            session_gap,
            lit(0),
        )
    )
    alarm_at = clock_to_event_time("session_window.end")
    last_reading_at = when(
        col("readings_before") > 0, plus_seconds(alarm_at, -timeout_seconds)
    )
    alarms = (
        session_events.groupBy("building_id", session_window("clock", col("reach")))
        .agg(F.sum("readings").alias("readings_before"))
        .withColumns({"last_heard": last_reading_at, "alarm_at": alarm_at})
        .select("building_id", "last_heard", "alarm_at", "readings_before")
    )
    return start_parquet_sink(
        alarms,
        table,
        checkpoint,
        trigger,
        get_keyed_state_settings(readings.sparkSession),
    )


def _stream_monitored_buildings(
    sensors: DataFrame, since: int | None, path: str
) -> DataFrame:
    """Append any new buildings to the table at `path`, and return that table as a stream."""
    spark = sensors.sparkSession
    FileSystemClient(spark).make_folder(path)
    start_time = current_timestamp() if since is None else timestamp_seconds(lit(since))
    new_buildings = (
        sensors.filter("building_id IS NOT NULL")
        .groupBy("building_id")
        .agg(F.min(greatest("installed_at", start_time)).alias("since"))
        .join(
            read_folder(spark, path, _MONITORED_BUILDINGS_SCHEMA), "building_id", "anti"
        )
    )
    new_buildings.write.parquet(path, mode="append")
    return stream_folder(spark, path, _MONITORED_BUILDINGS_SCHEMA)
