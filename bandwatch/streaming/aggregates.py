"""Sliding-window and session-window means over a stream of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, session_window
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.means import (
    total_increments,
    merge_totals,
    rounded_means,
    total_aggregates,
)
from bandwatch.operators.windows import (
    ALERT_WINDOWS,
    LATENESS_SECONDS,
    SlidingWindowSpec,
)
from bandwatch.sources.versioned_table import VersionedTable
from bandwatch.streaming.bursts import bursts
from bandwatch.streaming.runner import (
    LIVE_TRIGGER,
    REFRESH_TRIGGER,
    start,
    start_parquet_sink,
)
from bandwatch.streaming.state import (
    CLOCK_OFFSET_SECONDS,
    get_fleet_state_settings,
    get_keyed_state_settings,
    clock_to_event_time,
    with_watermark,
)

SESSION_GAP_SECONDS = 30


def compute_streaming_means(
    readings: DataFrame,
    group_cols: Sequence[str] = (),
    windows: SlidingWindowSpec = ALERT_WINDOWS,
    lateness: int = LATENESS_SECONDS,
    digits: int = 2,
) -> DataFrame:
    """Compute the streaming equivalent of `compute_window_means`.

    In append mode, a window is emitted once and its state evicted when the maximum event time is
    `lateness` seconds past its end. Late readings are excluded from closed windows but still
    count toward open ones. In complete mode, windows never close.
    """
    return compute_watermarked_means(
        with_watermark(readings, lateness), group_cols, windows, digits
    )


def compute_watermarked_means(
    readings: DataFrame,
    group_cols: Sequence[str] = (),
    windows: SlidingWindowSpec = ALERT_WINDOWS,
    digits: int = 2,
) -> DataFrame:
    """Like `compute_streaming_means`, for readings that already have a watermark on `clock`."""
    window = F.window(
        "clock",
        f"{windows.length} seconds",
        f"{windows.slide} seconds",
        f"{CLOCK_OFFSET_SECONDS % windows.slide} seconds",
    )
    return (
        readings.groupBy(*group_cols, window)
        .agg(*total_aggregates())
        .select(
            *group_cols,
            clock_to_event_time("window.start").alias("win_start"),
            clock_to_event_time("window.end").alias("win_end"),
            *rounded_means(digits),
            "n_readings",
        )
    )


def start_window_means(
    readings: DataFrame, table: str, checkpoint: str, trigger: str = LIVE_TRIGGER
) -> StreamingQuery:
    """Append each fleet-wide window to `table` when it closes."""
    settings = get_fleet_state_settings(readings.sparkSession)
    return start_parquet_sink(
        compute_streaming_means(readings), table, checkpoint, trigger, settings
    )


def start_means_snapshot(
    readings: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    trigger: str = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Overwrite `table` with all windows on each trigger. Late readings are never dropped."""
    spark = readings.sparkSession
    means = compute_streaming_means(readings)
    table.create(means.schema)
    writer = means.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda snapshot, _: table.replace(snapshot))
    return start(spark, writer, checkpoint, trigger, get_fleet_state_settings(spark))


def sessionize_readings(
    readings: DataFrame,
    key_col: str = "id",
    gap_seconds: int = SESSION_GAP_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute session means per non-null `key_col`, splitting on gaps longer than `gap_seconds`."""
    return (
        bursts(
            readings.filter(isnotnull(key_col)),
            key_col,
            gap_seconds,
            total_increments(),
            lateness,
        )
        .groupBy(key_col, session_window("clock", col("reach")))
        .agg(*merge_totals())
        .select(
            key_col,
            clock_to_event_time("session_window.start").alias("session_start"),
            clock_to_event_time("session_window.end").alias("session_end"),
            "n_readings",
            *rounded_means(),
        )
    )


def start_sessions(
    readings: DataFrame, table: str, checkpoint: str, trigger: str = LIVE_TRIGGER
) -> StreamingQuery:
    """Append each sensor session to `table` after its inactivity gap elapses."""
    settings = get_keyed_state_settings(readings.sparkSession)
    return start_parquet_sink(
        sessionize_readings(readings), table, checkpoint, trigger, settings
    )
