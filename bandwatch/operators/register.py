"""Map readings to buildings by joining with the device register."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.means import merge_totals, total_aggregates
from bandwatch.functions.times import HOUR, period_number, period_start
from bandwatch.operators.lookup import join_snapshot
from bandwatch.operators.windows import (
    ALERT_WINDOWS,
    assign_windows,
    compute_means_from_totals,
)
from bandwatch.schemas import TEMPERATURE, Metric


def get_assigned_sensors(sensors: DataFrame) -> DataFrame:
    return sensors.select("sensor_id", "building_id").filter("building_id IS NOT NULL")


def with_building(
    readings: DataFrame,
    sensors: DataFrame,
    snapshot_dir: str,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add `building_id` to streaming readings, dropping those whose sensor has no known building.

    The register is snapshotted to `snapshot_dir`. If it is too large to broadcast, past readings
    in `history` are used to identify hot sensor keys.
    """
    return join_snapshot(
        readings, get_assigned_sensors(sensors), "sensor_id", snapshot_dir, history
    )


def aggregate_building_panes(
    readings: DataFrame, sensors: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute `total_aggregates` and `extra_aggs` per assigned sensor and pane (slide interval).

    Aggregating before the register join avoids skew: each sensor has at most one row per pane.
    """
    pane_start = period_start("event_time", ALERT_WINDOWS.slide).alias("event_time")
    return (
        readings.filter("event_time IS NOT NULL")
        .groupBy("sensor_id", pane_start)
        .agg(*total_aggregates(), *extra_aggs)
        .join(get_assigned_sensors(sensors), "sensor_id")
    )


def compute_building_means(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute window means per building, in the same format as `compute_window_means`."""
    grouped = assign_windows(aggregate_building_panes(readings, sensors)).groupBy(
        "building_id", "win_start"
    )
    return compute_means_from_totals(grouped.agg(*merge_totals()), ["building_id"])


def compute_hourly_sensor_means(
    readings: DataFrame, sensors: DataFrame, metric: Metric = TEMPERATURE
) -> DataFrame:
    """Compute the mean `value` of plausible readings per assigned sensor and epoch `hour`.

    Aggregating before the register join avoids skew: each sensor has at most one row per hour.
    """
    return (
        readings.filter(is_plausible(metric) & col("event_time").isNotNull())
        .groupBy("sensor_id", period_number("event_time", HOUR).alias("hour"))
        .agg(avg(metric.name).alias("value"))
        .join(get_assigned_sensors(sensors), "sensor_id")
    )
