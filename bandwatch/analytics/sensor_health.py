"""Detect sensor faults that threshold alerts miss: outages, stuck values, jumps and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    isnull,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.times import (
    DAY,
    HOUR,
    is_plausible_time,
    period_number,
    seconds_between,
)
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.ordered import (
    SENSOR_BLOCK_SECONDS,
    find_runs,
    with_previous_row,
    with_previous_row_within,
)
from bandwatch.schemas import METRICS
from bandwatch.workspace import materialize

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_SCORE_THRESHOLD = 13.82
# Above this squared correlation the metrics are collinear and Mahalanobis distance is meaningless.
MAX_SQUARED_CORRELATION = 0.999

PERIODS_PER_BLOCK = 1_000


def find_reading_gaps(
    readings: DataFrame, threshold_seconds: int = 60, keys: Sequence[str] = ()
) -> DataFrame:
    """Find gaps between readings longer than `threshold_seconds`, per group of non-null `keys`.

    Readings are bucketed into periods of that length. No such gap fits inside one period, so only
    the first and last timestamp of each period are needed.
    """
    periods = (
        readings.dropna(subset=[*keys, "event_time"])
        .groupBy(*keys, period_number("event_time", threshold_seconds).alias("period"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    block = floor(col("period") / PERIODS_PER_BLOCK)
    return (
        with_previous_row(periods, keys, ["period"], block)
        .selectExpr(*keys, "previous.last AS gap_start", "first AS gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def find_outages(readings: DataFrame, threshold_seconds: int = 12 * HOUR) -> DataFrame:
    """Run `find_reading_gaps` per sensor, ignoring implausible timestamps from clock resets."""
    return find_reading_gaps(
        readings.filter(is_plausible_time("event_time")),
        threshold_seconds,
        ["sensor_id"],
    )


def classify_liveness(
    readings: DataFrame, sensors: DataFrame, timeout_seconds: int = DAY
) -> DataFrame:
    """Classify sensors as unregistered, never seen, silent or live, as of the latest reading."""
    activity = (
        readings.filter("sensor_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("sensor_id")
        .agg(count("*").alias("n_readings"), F.max("event_time").alias("last_seen"))
    )
    activity = materialize(activity, "seen")
    latest_event_time = activity.agg(F.max("last_seen")).scalar()
    status = (
        when(isnull("registered"), "unregistered")
        .when(isnull("last_seen"), "never_seen")
        .when(
            seconds_between("last_seen", latest_event_time) > timeout_seconds, "silent"
        )
        .otherwise("live")
    )
    return (
        sensors.selectExpr("sensor_id", "building_id", "true AS registered")
        .join(activity, "sensor_id", "full")
        .select(
            "sensor_id",
            "building_id",
            "n_readings",
            "last_seen",
            status.alias("status"),
        )
        .fillna(0, ["n_readings"])
    )


def find_stuck_runs(readings: DataFrame, min_readings: int = 15) -> DataFrame:
    """Find each sensor's runs of at least `min_readings` distinct readings with constant values."""
    sort_columns = ["event_time", "temperature", "humidity"]
    runs = find_runs(
        readings.select("sensor_id", *sort_columns).dropna().distinct(),
        keys=["sensor_id"],
        order=sort_columns,
        block=period_number("event_time", SENSOR_BLOCK_SECONDS),
        continues=lambda a, b: (a.temperature == b.temperature)
        & (a.humidity == b.humidity),
        min_length=min_readings,
    )
    return runs.selectExpr(
        "sensor_id",
        "first.event_time AS run_start",
        "last.event_time AS run_end",
        "first.temperature",
        "first.humidity",
        "length AS n_readings",
    )


def detect_temperature_jumps(
    readings: DataFrame, min_jump: int = 20, max_gap_seconds: int = 10
) -> DataFrame:
    """Find readings that differ from the sensor's previous reading by at least `min_jump` degrees.

    Only readings within `max_gap_seconds` of the previous one are compared.
    """
    temperatures = readings.select(
        "sensor_id", unix_micros("event_time").alias("at"), "temperature"
    )
    deduplicated = temperatures.dropna().distinct()
    return (
        with_previous_row_within(
            deduplicated, ["sensor_id"], ["at", "temperature"], max_gap_seconds
        )
        .select(
            "sensor_id",
            timestamp_micros("at").alias("event_time"),
            "temperature",
            timestamp_micros("previous_at").alias("previous_time"),
            "previous_temperature",
            (col("temperature").cast("bigint") - col("previous_temperature")).alias(
                "jump"
            ),
        )
        .filter(F.abs("jump") >= min_jump)
    )


def fit_sensor_models(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute the mean and sample covariance of each sensor's plausible temperature and humidity.

    Moments use exact integer arithmetic, so a stuck sensor's variance is exactly zero rather than
    floating-point noise.
    """

    def covariance(a: Column, b: Column) -> Column:
        n, decimal_type = count("*"), "decimal(19,0)"
        numerator = n.cast(decimal_type) * F.sum(a * b) - F.sum(a).cast(
            decimal_type
        ) * F.sum(b)
        return try_divide(numerator.cast("double") / n, n - 1)

    temperature = col("temperature")
    humidity = col("humidity")
    return (
        readings.filter(is_plausible(*METRICS))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n"),
            avg(temperature).alias("mean_temp"),
            avg(humidity).alias("mean_hum"),
            covariance(temperature, temperature).alias("var_temp"),
            covariance(humidity, humidity).alias("var_hum"),
            covariance(temperature, humidity).alias("cov"),
        )
        .filter(col("n") >= min_readings)
        .filter(
            col("cov") ** 2 < MAX_SQUARED_CORRELATION * col("var_temp") * col("var_hum")
        )
    )


def detect_anomalies(
    readings: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
) -> DataFrame:
    """Find readings whose squared Mahalanobis distance from the sensor mean exceeds `threshold`."""
    columns = ["sensor_id", "event_time", "temperature", "humidity"]
    complete_readings = readings.select(*columns).dropna()
    models = materialize(fit_sensor_models(complete_readings), "models")
    score_expr = """(dt * dt * var_hum - 2 * dt * dh * cov + dh * dh * var_temp)
        / (var_temp * var_hum - cov * cov) AS score"""
    return (
        join_lookup(complete_readings, models, "sensor_id")
        .selectExpr("*", "temperature - mean_temp AS dt", "humidity - mean_hum AS dh")
        .selectExpr(*columns, score_expr)
        .filter(col("score") > threshold)
    )
