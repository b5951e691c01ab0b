"""Estimates of the late data a streaming job's watermark would drop, from the raw sensor log.

The job is assumed to run a micro-batch every few seconds. A batch's *high watermark* is the maximum
event time in earlier batches. A reading is dropped from any window that ends at or before the high
watermark minus the allowed delay. Readings in the same batch and 30-second pane have the same
outcome, so only their count is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    floor,
    inline,
    least,
    lit,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from bandwatch.functions.times import HOUR, period_number
from bandwatch.operators.ordered import with_max_before
from bandwatch.operators.windows import ALERT_WINDOWS, LATENESS_SECONDS
from bandwatch.operators.wire import decode_readings
from bandwatch.workspace import materialize

CANDIDATE_DELAYS = (0, 10, 30, 60, 300, 3600)
BATCH_SECONDS = 5


def sweep_watermark_delays(
    records: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the readings included in both, one or none of their windows per watermark delay."""
    arrivals = _count_arrivals(records)

    def count_outcomes(delay: int) -> Column:
        missed_windows = _count_missed_windows(col("frontier"), delay)
        counts = [
            zeroifnull(F.sum(when(missed_windows == n, col("readings")))).alias(name)
            for n, name in enumerate(["fully_counted", "partly_lost", "fully_lost"])
        ]
        return struct(lit(delay).alias("delay_seconds"), *counts)

    return (
        arrivals.join(
            _compute_high_watermarks(arrivals, col("latest"), "frontier"), "batch"
        )
        .agg(array(*map(count_outcomes, delays)).alias("fates"))
        .select(inline("fates"))
    )


def compute_clock_skew_losses(
    records: DataFrame, delay: int = LATENESS_SECONDS
) -> DataFrame:
    """Count the readings across the fleet made late by each sensor whose clock ran ahead.

    One fast clock closes windows early for all sensors. Losses are measured against a high
    watermark with event times capped at arrival time, and attributed to the sensor that set the
    actual one, with ties going to the highest `id`. Records with invalid keys share a null `id`.
    """
    skewed_sensor_id = when(col("event_time") > col("arrived_at"), col("id")).alias(
        "id"
    )
    arrivals = _count_arrivals(records, skewed_sensor_id)
    actual_watermark = col("real.latest")
    capped_watermark = col("fair")
    return (
        arrivals.join(
            _compute_high_watermarks(arrivals, struct("latest", "id"), "real"), "batch"
        )
        .join(
            _compute_high_watermarks(arrivals, col("latest_possible"), "fair"), "batch"
        )
        .filter(
            _count_missed_windows(actual_watermark, delay)
            > _count_missed_windows(capped_watermark, delay)
        )
        .groupBy(col("real.id").alias("id"))
        .agg(
            F.sum("readings").alias("readings_made_late"),
            count_distinct("batch").alias("batches"),
            F.max(actual_watermark - capped_watermark).alias("max_lead_seconds"),
        )
    )


def _count_arrivals(records: DataFrame, *group_cols: Column) -> DataFrame:
    """Count timestamped readings per `batch` and `pane` (later window start, in epoch seconds)."""
    event_seconds = unix_seconds("event_time")
    pane = period_number("event_time", ALERT_WINDOWS.slide) * ALERT_WINDOWS.slide
    arrivals = (
        decode_readings(records)
        .filter("event_time IS NOT NULL")
        .groupBy(
            period_number("arrived_at", BATCH_SECONDS).alias("batch"),
            pane.alias("pane"),
            *group_cols
        )
        .agg(
            count("*").alias("readings"),
            F.max(event_seconds).alias("latest"),
            F.max(least(event_seconds, unix_seconds("arrived_at"))).alias(
                "latest_possible"
            ),
        )
    )
    return materialize(arrivals, "arrivals")


def _compute_high_watermarks(
    arrivals: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Return each `batch` with the maximum `value` over all earlier batches as `output_col`."""
    batch_max = arrivals.groupBy("batch").agg(F.max(value).alias("greatest"))
    hour = floor(col("batch") * BATCH_SECONDS / HOUR)
    running_max = with_max_before(batch_max, [], ["batch"], hour, col("greatest"))
    return running_max.select("batch", col("max_before").alias(output_col))


def _count_missed_windows(high_watermark: Column, delay: int) -> Column:
    pane_age = high_watermark - delay - col("pane")
    return (
        when(pane_age >= ALERT_WINDOWS.length, 2)
        .when(pane_age >= ALERT_WINDOWS.slide, 1)
        .otherwise(0)
    )
