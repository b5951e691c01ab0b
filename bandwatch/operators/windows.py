"""Sliding event-time windows over stored readings."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from bandwatch.functions.means import merge_totals, rounded_means, total_aggregates
from bandwatch.functions.times import DAY, period_number, period_start, plus_seconds


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Epoch-aligned windows [start, start + length) that start every `slide` seconds."""

    length: int = 60
    slide: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain a single timestamp."""
        return math.ceil(self.length / self.slide)


ALERT_WINDOWS = SlidingWindowSpec()
# Watermark delay: a streaming window closes once the max event time is this far past its end.
LATENESS_SECONDS = 10


def assign_windows(
    rows: DataFrame, windows: SlidingWindowSpec = ALERT_WINDOWS
) -> DataFrame:
    """Explode each row into one row per window containing its `event_time`, adding `win_start`."""
    latest_window_index = period_number("event_time", windows.slide)
    start_seconds = (latest_window_index - col("_slides_back")) * windows.slide
    return (
        rows.filter("event_time IS NOT NULL")
        .withColumn("_slides_back", explode(sequence(lit(0), lit(windows.overlap - 1))))
        .filter(unix_seconds("event_time") < start_seconds + windows.length)
        .withColumn("win_start", timestamp_seconds(start_seconds))
        .drop("_slides_back")
    )


def compute_window_totals(
    readings: DataFrame,
    keys: Sequence[str] = (),
    windows: SlidingWindowSpec = ALERT_WINDOWS,
) -> DataFrame:
    """Compute counts and sums per non-empty window, grouped by `keys`.

    When many windows overlap, readings are pre-aggregated into panes: intervals that never cross
    a window boundary. Only the pane totals are then exploded into windows, not the raw readings.
    """
    if windows.overlap <= 2:
        return (
            assign_windows(readings, windows)
            .groupBy(*keys, "win_start")
            .agg(*total_aggregates())
        )
    pane_start = period_start("event_time", math.gcd(windows.length, windows.slide))
    pane_totals = readings.groupBy(*keys, pane_start.alias("event_time")).agg(
        *total_aggregates()
    )
    return (
        assign_windows(pane_totals, windows)
        .groupBy(*keys, "win_start")
        .agg(*merge_totals())
    )


def compute_window_means(
    readings: DataFrame,
    keys: Sequence[str] = (),
    windows: SlidingWindowSpec = ALERT_WINDOWS,
    digits: int = 2,
) -> DataFrame:
    """Compute the rounded mean temperature and humidity per non-empty window.

    Without `keys`, the mean covers all sensors and weights every reading equally. Null metrics
    and readings with a null event time are ignored.
    """
    return compute_means_from_totals(
        compute_window_totals(readings, keys, windows), keys, windows, digits
    )


def compute_means_from_totals(
    totals: DataFrame,
    keys: Sequence[str] = (),
    windows: SlidingWindowSpec = ALERT_WINDOWS,
    digits: int = 2,
) -> DataFrame:
    """Convert `compute_window_totals` output to the format returned by `compute_window_means`."""
    return totals.select(
        *keys,
        "win_start",
        plus_seconds("win_start", windows.length).alias("win_end"),
        *rounded_means(digits),
        "n_readings",
    )


def join_offset_windows(
    means: DataFrame, keys: Sequence[str], columns: Sequence[str], **offsets: int
) -> DataFrame:
    """Return each window's `columns` with their lag or lead values at fixed time offsets.

    `before=-60` adds `<column>_before` from the window that starts 60 seconds earlier, or null if
    there is none. Windows are matched by key, which avoids sorting a whole series in one task.
    """
    shifts = lit([0, *offsets.values()])
    shifted_means = means.withColumn("_shift", explode(shifts)).withColumn(
        "win_start", plus_seconds("win_start", -col("_shift"))
    )
    offset_by_suffix = {"": 0} | {
        f"_{name}": offset for name, offset in offsets.items()
    }
    pivot_aggs = [
        F.max(when(col("_shift") == offset, col(column))).alias(column + suffix)
        for suffix, offset in offset_by_suffix.items()
        for column in columns
    ]
    return (
        shifted_means.groupBy(*keys, "win_start")
        .agg(expr("bool_or(_shift = 0) AS _exists"), *pivot_aggs)
        .filter("_exists")
        .drop("_exists")
    )


def get_latest_day_start(rows: DataFrame, time_col: str = "win_start") -> int:
    """Return the start of the latest UTC day in `time_col` as epoch seconds, or 0 if empty."""
    return (rows.agg(period_number(F.max(time_col), DAY)).first()[0] or 0) * DAY
