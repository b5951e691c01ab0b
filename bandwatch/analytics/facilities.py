"""Reports for facilities management and sensor procurement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    timestamp_seconds,
    year,
)

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.times import HOUR, is_plausible_time, utc_date
from bandwatch.operators.register import compute_hourly_sensor_means
from bandwatch.schemas import METRICS


def compute_degree_hours(
    readings: DataFrame, sensors: DataFrame, min_temp: int = 18, max_temp: int = 26
) -> DataFrame:
    """Compute degree hours outside the comfort range per building and UTC date.

    A building's hourly temperature is the mean of its sensors' means. Each degree below
    `min_temp` or above `max_temp` for an hour is one degree hour. Readings with implausible
    timestamps from clock resets are excluded.
    """
    return (
        compute_hourly_sensor_means(
            readings.filter(is_plausible_time("event_time")), sensors
        )
        .groupBy("building_id", "hour")
        .agg(avg("value").alias("level"))
        .withColumn("reading_date", utc_date(timestamp_seconds(col("hour") * HOUR)))
        .groupBy("building_id", "reading_date")
        .agg(
            count("*").alias("hours"),
            expr(f"sum(greatest({min_temp} - level, 0)) AS cold_degree_hours"),
            expr(f"sum(greatest(level - {max_temp}, 0)) AS warm_degree_hours"),
        )
    )


def compute_model_reliability(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the non-reporting sensor count and fault rate per model and installation year.

    A reading is faulty if it lacks a timestamp or a plausible value for either metric. Fault rates
    are averaged over sensors, so one high-volume sensor cannot dominate its model's result.
    """
    is_valid = coalesce(is_plausible(*METRICS) & isnotnull("event_time"), lit(False))
    sensor_counts = readings.groupBy("sensor_id").agg(
        count("*").alias("n"), count_if(~is_valid).alias("faulty")
    )
    return (
        sensors.join(sensor_counts, "sensor_id", "left")
        .groupBy("model", year(utc_date("installed_at")).alias("installed_year"))
        .agg(
            count("*").alias("sensors"),
            count_if(isnull("n")).alias("mute_sensors"),
            expr("coalesce(sum(n), 0) AS n_readings"),
            expr("avg(faulty / n) AS faulty_share"),
        )
    )
