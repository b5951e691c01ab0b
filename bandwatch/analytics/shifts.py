"""Detect sustained level shifts in a building's baseline temperature or humidity.

Readings are aggregated to one level per building and hour, adjusted for weather and for which
sensors reported. Each series is split into stable segments. A change point between two segments
is reported if most of the building's sensors also shifted relative to their own earlier values.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    percentile_approx,
    pmod,
    timestamp_seconds,
    when,
)

import bandwatch
from bandwatch.analytics.steps import detect_change_points
from bandwatch.functions.bands import is_plausible
from bandwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    is_plausible_time,
    period_number,
)
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.register import get_assigned_sensors
from bandwatch.schemas import METRICS
from bandwatch.workspace import materialize

# The weather effect is the deviation common to all buildings within a time slot of this length.
SLOT_SECONDS = 20 * MINUTE
# With fewer buildings in a slot, a single building's shift could be mistaken for weather.
WEATHER_MIN_BUILDINGS = 3
# Fleet-wide changes that last longer than this are treated as level shifts rather than weather.
WEATHER_SECONDS = 2 * DAY

_SERIES_KEYS = ["building_id", "metric"]


def climate_shifts(
    readings: DataFrame,
    sensors: DataFrame,
    min_segment_hours: int = 48,
    min_shift: float = 3.0,
    min_score: float = 3.5,
) -> DataFrame:
    """Detect sustained level shifts and their start hours for each building and metric.

    A shift must be at least `min_shift` degrees or percentage points and `min_score` standard
    errors, and the levels on both sides must last for `min_segment_hours`. Changes closer than
    that to either end of the data are indistinguishable from transients and are not reported.
    Gradual drift is not reported either.
    """
    # Pickle the helpers by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(bandwatch)
    slot_means = materialize(_compute_sensor_slot_means(readings, sensors), "cells")

    def detect_series_shifts(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
        levels = series.set_index("hour")["level"].sort_index()
        series_shifts = detect_change_points(
            levels, min_segment_hours, min_shift, min_score
        )
        return series_shifts.assign(**dict(zip(_SERIES_KEYS, key)))

    schema = """building_id BIGINT, metric STRING, hour BIGINT, level_before DOUBLE,
                level_after DOUBLE, shift DOUBLE, score DOUBLE, hours_before BIGINT,
                hours_after BIGINT, first_hour BIGINT, last_hour BIGINT"""
    change_points = materialize(
        _compute_adjusted_levels(slot_means)
        .groupBy(*_SERIES_KEYS)
        .applyInPandas(detect_series_shifts, schema),
        "steps",
    )
    return (
        change_points.join(
            _filter_by_sensor_majority(change_points, slot_means),
            [*_SERIES_KEYS, "hour"],
            "semi",
        )
        .withColumn("hour", timestamp_seconds(col("hour") * HOUR))
        .withColumnRenamed("hour", "shifted_at")
        .drop("first_hour", "last_hour")
    )


def _compute_sensor_slot_means(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Average plausible values by metric and slot for each sensor assigned to a building."""
    return (
        readings.where(is_plausible_time("event_time"))
        .groupBy("sensor_id", period_number("event_time", SLOT_SECONDS).alias("slot"))
        .agg(*(avg(when(is_plausible(m), col(m.name))).alias(m.name) for m in METRICS))
        .join(get_assigned_sensors(sensors), "sensor_id")
        .unpivot(["building_id", "sensor_id", "slot"], None, "metric", "value")
        .where("value IS NOT NULL")
    )


def _compute_adjusted_levels(slot_means: DataFrame) -> DataFrame:
    """Compute the weather-adjusted `level` per building, metric and `hour` since the epoch.

    The level is the building's overall mean plus the median deviation of its sensors from their
    own means, so adding or retiring a single sensor does not shift it.
    """
    sensor_baseline = avg("value").over(Window.partitionBy("sensor_id", "metric"))
    deviations = (
        slot_means.withColumn("usual", sensor_baseline)
        .groupBy(*_SERIES_KEYS, "slot")
        .agg(
            _approx_median(expr("value - usual")).alias("departure"),
            avg("usual").alias("usual"),
        )
    )
    deviations = materialize(deviations, "departures")
    building_baseline = avg("usual").over(Window.partitionBy(*_SERIES_KEYS))
    return (
        join_lookup(
            deviations,
            materialize(_estimate_weather_effect(deviations), "weather"),
            "metric",
            "slot",
        )
        .groupBy(*_SERIES_KEYS, _slot_to_hour().alias("hour"))
        .agg(expr("avg(departure - weather) AS departure"), avg("usual").alias("usual"))
        .select(
            *_SERIES_KEYS, "hour", (building_baseline + col("departure")).alias("level")
        )
    )


def _filter_by_sensor_majority(
    change_points: DataFrame, slot_means: DataFrame
) -> DataFrame:
    """Keep change points where a majority of sensors show at least half of the shift.

    Only sensors that reported in both segments are counted.
    """
    is_before = _slot_to_hour() < col("hour")
    mean_before, mean_after = (
        avg(when(in_segment, col("value"))) for in_segment in (is_before, ~is_before)
    )
    return (
        join_lookup(slot_means, change_points, *_SERIES_KEYS)
        .where(_slot_to_hour().between(col("first_hour"), col("last_hour")))
        .groupBy(*_SERIES_KEYS, "hour", "shift", "sensor_id")
        .agg(((mean_after - mean_before) / col("shift") >= 0.5).alias("moved"))
        .groupBy(*_SERIES_KEYS, "hour")
        .agg(expr("count_if(moved) > count_if(NOT moved) AS most"))
        .where("most")
    )


def _estimate_weather_effect(deviations: DataFrame) -> DataFrame:
    """Estimate the transient deviation shared across buildings, per metric and slot.

    Slots with too few reporting buildings fall back to the fleet's mean deviation for that time
    of day. The result has 72 rows per metric and day, regardless of fleet size.
    """
    radius_slots = WEATHER_SECONDS // SLOT_SECONDS
    rolling_window = (
        Window.partitionBy("metric")
        .orderBy("slot")
        .rangeBetween(-radius_slots, radius_slots)
    )
    time_of_day_window = Window.partitionBy("metric", pmod("slot", DAY // SLOT_SECONDS))
    daily_cycle = col("cycle")
    fleet_deviation = col("shared")
    transient = fleet_deviation - _approx_median(fleet_deviation - daily_cycle).over(
        rolling_window
    )
    weather = when(col("buildings") >= WEATHER_MIN_BUILDINGS, transient).otherwise(
        daily_cycle
    )
    return (
        deviations.groupBy("metric", "slot")
        .agg(
            _approx_median(col("departure")).alias("shared"),
            count("*").alias("buildings"),
        )
        .withColumn("cycle", avg(fleet_deviation).over(time_of_day_window))
        .select("metric", "slot", weather.alias("weather"))
    )


def _slot_to_hour() -> Column:
    return floor(col("slot") * SLOT_SECONDS / HOUR)


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, 1_000)
