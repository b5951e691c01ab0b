"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    struct,
)

from bandwatch.functions.times import DAY, HOUR, period_start, utc_date
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.register import get_assigned_sensors
from bandwatch.operators.windows import LATENESS_SECONDS
from bandwatch.operators.wire import decode_readings
from bandwatch.schemas import METRICS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14


def build_hourly_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of sensor IDs for each UTC hour."""
    return (
        readings.filter("sensor_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy(period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg("sensor_id", HLL_PRECISION).alias("sensors"),
        )
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and total distinct sensors from `build_hourly_sensor_sketches`."""
    return (
        sketches.withColumn("day_start", period_start("hour_start", DAY))
        .selectExpr(
            "n_readings",
            "sensors",
            """stack(3,
                'hour', hour_start, hour_start,
                'day', day_start, day_start,
                'total', NULL, day_start
            ) AS (grain, period, start)""",
        )
        .groupBy("grain", "period")
        .agg(
            F.min("start").alias("period_start"),
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("sensors")).alias("active_sensors"),
        )
        .drop("period")
    )


def estimate_metric_quantiles(
    readings: DataFrame, sensors: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate percentiles per building, date and metric, with rank error of about 1/`accuracy`."""
    timestamped_readings = readings.filter("event_time IS NOT NULL")
    building_readings = join_lookup(
        timestamped_readings, get_assigned_sensors(sensors), "sensor_id"
    )
    summary_exprs = [
        struct(
            count(metric.name).alias("n"),
            percentile_approx(metric.name, [0.05, 0.5, 0.95], accuracy).alias("p"),
        ).alias(metric.name)
        for metric in METRICS
    ]
    keys = ["building_id", "reading_date"]
    return (
        building_readings.groupBy(
            "building_id", utc_date("event_time").alias("reading_date")
        )
        .agg(*summary_exprs)
        .unpivot(keys, None, "metric", "summary")
        .filter("summary.n > 0")
        .select(*keys, "metric", "summary.*")
        .selectExpr(
            *keys,
            "metric",
            "n AS n_readings",
            "p[0] AS p05",
            "p[1] AS p50",
            "p[2] AS p95",
        )
    )


def summarize_arrival_delay(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Count readings over the allowed lateness and estimate delay percentiles per arrival hour."""
    return (
        decode_readings(records)
        .filter("event_time IS NOT NULL")
        .withColumn(
            "delay", expr("unix_seconds(arrived_at) - unix_seconds(event_time)")
        )
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("records"),
            count_if(col("delay") > LATENESS_SECONDS).alias("over_allowance"),
            percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("p"),
        )
        .selectExpr(
            "hour_start",
            "records",
            "over_allowance",
            "p[0] AS p50",
            "p[1] AS p95",
            "p[2] AS p99",
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all keys that account for at least `min_share` of a topic partition's records.

    Keys below half of `min_share` are never reported. A frequent-items sketch that tracks m keys
    overcounts by at most 3.5 / m of the records. The sketch is sized to keep that error below a
    quarter of `min_share`, and keys are filtered at three quarters of `min_share`.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    return (
        records.filter("octet_length(record_key) > 0")
        .groupBy("topic", "partition_no")
        .agg(
            count("*").alias("partition_records"),
            expr(
                f"approx_top_k(hex(record_key), {top_k}, {max_items_tracked}) AS frequent"
            ),
        )
        .selectExpr(
            "topic",
            "partition_no",
            "inline(frequent) AS (key_hex, est_records)",
            "partition_records",
        )
        .filter(col("est_records") >= 0.75 * min_share * col("partition_records"))
    )
