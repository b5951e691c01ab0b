"""Temperature bias and drift of each sensor relative to the other sensors in its building."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.quantiles import exact_median
from bandwatch.operators.register import compute_hourly_sensor_means
from bandwatch.workspace import materialize

_BUILDING_HOUR_KEYS = ["building_id", "hour"]


def estimate_sensor_bias(
    readings: DataFrame, sensors: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate sensor bias by alternately fitting hourly building levels and sensor offsets.

    Levels use partial aggregation, and each window partition holds only one sensor's hourly
    means, so this scales to buildings of any size.
    """
    hourly_means = materialize(compute_hourly_sensor_means(readings, sensors), "cells")
    bias = expr("avg(value - level) OVER (PARTITION BY sensor_id)")
    fitted = hourly_means.withColumn("bias", lit(0.0))
    for _ in range(iterations):
        levels = fitted.groupBy(*_BUILDING_HOUR_KEYS).agg(
            expr("avg(value - bias) AS level")
        )
        with_levels = join_lookup(
            hourly_means, materialize(levels, "levels"), *_BUILDING_HOUR_KEYS
        )
        fitted = with_levels.withColumn("bias", bias)
    return fitted.groupBy("sensor_id", "building_id").agg(
        count("*").alias("n_hours"), F.max("bias").alias("bias")
    )


def compute_drift_trends(
    readings: DataFrame, sensors: DataFrame, min_sensors: int = 3, min_hours: int = 5
) -> DataFrame:
    """Compute each sensor's mean residual and daily drift relative to its building's median."""
    hourly_means = materialize(compute_hourly_sensor_means(readings, sensors), "cells")
    medians = exact_median(hourly_means, _BUILDING_HOUR_KEYS, "value").filter(
        f"n >= {min_sensors}"
    )
    return (
        join_lookup(hourly_means, materialize(medians, "medians"), *_BUILDING_HOUR_KEYS)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n_hours"),
            expr("avg(value - median) AS mean_residual"),
            expr("24 * regr_slope(value - median, hour) AS drift_per_day"),
        )
        .filter(f"n_hours >= {min_hours}")
    )
