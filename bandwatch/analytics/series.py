"""Resample, smooth and aggregate irregular sensor time series."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    period_start,
)
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.ordered import with_previous_row_within
from bandwatch.operators.quantiles import exact_median
from bandwatch.operators.rules import match_codes
from bandwatch.operators.windows import assign_windows
from bandwatch.schemas import METRICS, TEMPERATURE
from bandwatch.workspace import materialize

_HAS_SENSOR_ID_AND_EVENT_TIME = "sensor_id IS NOT NULL AND event_time IS NOT NULL"


def resample(
    readings: DataFrame, step_seconds: int = 10, max_gap_seconds: int = 60
) -> DataFrame:
    """Resample each sensor's temperature every `step_seconds` using linear interpolation.

    Gaps longer than `max_gap_seconds` are not filled.
    """
    samples = (
        readings.filter(f"{_HAS_SENSOR_ID_AND_EVENT_TIME} AND temperature IS NOT NULL")
        .groupBy("sensor_id", unix_micros("event_time").alias("at"))
        .agg(avg("temperature").alias("value"))
    )
    step_micros = step_seconds * MICROS_PER_SECOND
    ts = col("at")
    value = col("value")
    grid_ts = col("tick")
    prev_ts = col("previous_at")
    prev_value = col("previous_value")
    # Each sample generates the grid timestamps in the interval (prev_ts, ts].
    interval_start = coalesce(prev_ts, ts - 1)
    first_grid_ts = interval_start - pmod(interval_start, step_micros) + step_micros
    interpolated_value = prev_value + (value - prev_value) * (grid_ts - prev_ts) / (
        ts - prev_ts
    )
    return (
        with_previous_row_within(samples, ["sensor_id"], ["at"], max_gap_seconds)
        .filter(first_grid_ts <= ts)
        .withColumn("tick", explode(sequence(first_grid_ts, ts, lit(step_micros))))
        .select(
            "sensor_id",
            timestamp_micros(grid_ts).alias("grid_time"),
            when(grid_ts == ts, value)
            .otherwise(interpolated_value)
            .alias("temperature"),
            (grid_ts != ts).alias("interpolated"),
        )
    )


def smooth_exponentially(readings: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Exponentially smooth each sensor's per-minute mean temperature with smoothing factor `alpha`.

    Within a block the recurrence has a closed form: the block's local contribution (`own`) plus
    `decay` times its initial value. Initial values are computed from one summary row per block.
    """
    if not 0 < alpha < 1:
        raise ValueError("the weight must lie between 0 and 1")
    # Limit the block length so that the cumulative decay does not underflow to a subnormal double.
    block_seconds = min(DAY, MINUTE * int(-250 / math.log10(1 - alpha)))
    keys = ["sensor_id", "block"]
    block_window = Window.partitionBy(*keys).orderBy("minute_start")
    rescaled_mean = col("mean_temp") / col("decay")
    minute_means = (
        readings.filter(_HAS_SENSOR_ID_AND_EVENT_TIME)
        .filter(is_plausible(TEMPERATURE))
        .groupBy("sensor_id", period_start("event_time", MINUTE).alias("minute_start"))
        .agg(avg("temperature").alias("mean_temp"))
        .withColumn("block", period_number("minute_start", block_seconds))
        .withColumn("decay", F.pow(lit(1 - alpha), row_number().over(block_window)))
        .withColumn(
            "own", alpha * col("decay") * F.sum(rescaled_mean).over(block_window)
        )
    )
    # Each block has at least one minute of data, so older blocks decay below double precision.
    lookback_blocks = math.ceil(-20 / math.log10(1 - alpha))
    lookback_window = (
        Window.partitionBy("sensor_id")
        .orderBy("block")
        .rowsBetween(-lookback_blocks, 0)
    )
    initial_values = (
        minute_means.groupBy(*keys)
        .agg(
            min_by("mean_temp", "minute_start").alias("opening"),
            max_by("own", "minute_start").alias("own"),
            F.min("decay").alias("decay"),
        )
        .withColumn(
            "blocks",
            collect_list(struct("opening", "own", "decay")).over(lookback_window),
        )
        .selectExpr(
            *keys,
            """aggregate(
                slice(blocks, 1, size(blocks) - 1),
                blocks[0].opening,
                (value, earlier) -> earlier.own + earlier.decay * value
            ) AS beginning""",
        )
    )
    # Use a left join: an inner join would add a null filter to one side and prevent scan reuse.
    return minute_means.join(initial_values, keys, "left").selectExpr(
        "sensor_id",
        "minute_start",
        "mean_temp",
        "own + decay * beginning AS smoothed_temp",
    )


def compute_time_in_band(
    readings: DataFrame, rules: DataFrame, max_hold_seconds: int = 30
) -> DataFrame:
    """Compute the time each sensor spends in the bands of each rule code.

    A reading is carried forward until the sensor's next reading, for at most `max_hold_seconds`.
    """
    # Negate the timestamp so that the previous row in sort order is the next sample in time.
    time_reversed = readings.filter(_HAS_SENSOR_ID_AND_EVENT_TIME).withColumn(
        "ago", -unix_micros("event_time")
    )
    mean_exprs = [avg(metric.name).alias(metric.mean) for metric in METRICS]
    samples = time_reversed.groupBy("sensor_id", "ago").agg(*mean_exprs)
    series_ends = materialize(
        time_reversed.groupBy("sensor_id").agg(F.min("ago").alias("last")),
        "series-ends",
    )

    micros_to_next = coalesce(
        expr("ago - previous_ago"), lit(max_hold_seconds * MICROS_PER_SECOND)
    )
    hold_micros = when(col("ago") == col("last"), 0).otherwise(micros_to_next)
    samples_with_next = with_previous_row_within(
        samples, ["sensor_id"], ["ago"], max_hold_seconds
    )
    intervals = join_lookup(
        samples_with_next, series_ends, "sensor_id", history=time_reversed
    ).withColumn("held", hold_micros)
    # Including `block` in the keys deduplicates each sample's codes without a shuffle.
    return (
        match_codes(intervals, rules, ["block", "sensor_id", "ago", "held"])
        .groupBy("sensor_id", "code")
        .agg(count("*").alias("instants"), F.sum("held").alias("micros_in_band"))
    )


def compute_balanced_means(readings: DataFrame) -> DataFrame:
    """Compute the mean and median of the per-sensor means in each window."""
    sensor_means = materialize(
        assign_windows(readings.filter(_HAS_SENSOR_ID_AND_EVENT_TIME))
        .groupBy("win_start", "sensor_id")
        .agg(*(avg(metric.name).alias(metric.short) for metric in METRICS))
        .drop("sensor_id"),
        "sensor-means",
    )
    metric_names = [metric.short for metric in METRICS]
    means = sensor_means.groupBy("win_start").agg(
        count("*").alias("n_sensors"),
        *(avg(name).alias(f"balanced_{name}") for name in metric_names),
    )
    unpivoted = sensor_means.unpivot("win_start", metric_names, "metric", "value")
    medians = (
        exact_median(unpivoted, ["win_start", "metric"], "value")
        .groupBy("win_start")
        .pivot("metric", metric_names)
        .max("median")
        .withColumnsRenamed({name: f"median_{name}" for name in metric_names})
    )
    return means.join(medians, "win_start", "left")
