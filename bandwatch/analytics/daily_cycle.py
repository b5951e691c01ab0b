"""Detection of deviations from a building's daily baseline, which fixed bands miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    percentile,
    pmod,
    row_number,
    timestamp_seconds,
    when,
)

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.times import HOUR, period_number
from bandwatch.operators.register import get_assigned_sensors
from bandwatch.schemas import METRICS

_SERIES_KEYS = ["building_id", "metric"]


def detect_baseline_deviations(
    readings: DataFrame,
    sensors: DataFrame,
    lookback_days: int = 7,
    min_days: int = 4,
    min_deviation: float = 5,
    min_hours: int = 3,
) -> DataFrame:
    """Find runs of `min_hours` or more that stay at least `min_deviation` above or below baseline.

    The baseline is the median of the same UTC hour over the previous `lookback_days`, of which at
    least `min_days` must have readings. Only one row per building, metric and hour is sorted.
    """
    hour_of_day_window = Window.partitionBy(*_SERIES_KEYS, pmod("hour", 24))
    lookback_window = hour_of_day_window.orderBy("hour").rangeBetween(
        -24 * lookback_days, -1
    )
    baseline = when(
        count("*").over(lookback_window) >= min_days,
        percentile("value", 0.5).over(lookback_window),
    )
    rank = row_number().over(
        Window.partitionBy(*_SERIES_KEYS, "direction").orderBy("hour")
    )
    return (
        _compute_hourly_medians(readings, sensors)
        .withColumn("departure", col("value") - baseline)
        .filter(F.abs("departure") >= min_deviation)
        .withColumn("direction", expr("if(departure > 0, 'above', 'below')"))
        .withColumn("run", col("hour") - rank)
        .groupBy(*_SERIES_KEYS, "direction", "run")
        .agg(
            timestamp_seconds(F.min("hour") * HOUR).alias("run_start"),
            timestamp_seconds((F.max("hour") + 1) * HOUR).alias("run_end"),
            max_by("departure", F.abs("departure")).alias("peak_departure"),
            count("*").alias("hours"),
        )
        .filter(col("hours") >= min_hours)
        .select(*_SERIES_KEYS, "run_start", "run_end", "direction", "peak_departure")
    )


def _compute_hourly_medians(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute exact hourly medians per building and metric.

    Plausible values are low-cardinality integers, so their frequency counts are sufficient.
    """
    plausible_cols = [when(is_plausible(m), col(m.name)).alias(m.name) for m in METRICS]
    return (
        readings.filter("event_time IS NOT NULL")
        .select(
            "sensor_id",
            period_number("event_time", HOUR).alias("hour"),
            *plausible_cols
        )
        .unpivot(["sensor_id", "hour"], None, "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("sensor_id", "hour", "metric", "value")
        .count()
        .join(get_assigned_sensors(sensors), "sensor_id")
        .groupBy(*_SERIES_KEYS, "hour")
        .agg(percentile("value", 0.5, col("count")).alias("value"))
    )
