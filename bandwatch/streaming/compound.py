"""Detect sites with temperature and humidity alerts at about the same time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.times import MINUTE, period_number, plus_seconds
from bandwatch.operators.wire import decode_alerts
from bandwatch.schemas import HUMIDITY, TEMPERATURE, Metric
from bandwatch.streaming.runner import LIVE_TRIGGER, start_parquet_sink
from bandwatch.streaming.state import (
    deduplicate_with_watermark,
    get_keyed_state_settings,
)

# All sites share one watermark, so the delay must allow for the slowest site's alert job.
ALERT_LATENESS_SECONDS = 10 * MINUTE


def join_compound_alerts(
    records: DataFrame, tolerance: int = MINUTE, lateness: int = ALERT_LATENESS_SECONDS
) -> DataFrame:
    """Join each site's temperature and humidity alerts that start at most `tolerance` seconds apart.

    The join key includes a time bucket. This spreads a high-volume site across tasks, and compares
    each alert only with those close in time rather than with all of its site's alerts in state.
    """
    bucket_seconds = 2 * tolerance
    temperature = _deduplicate_alerts(records, TEMPERATURE, lateness).withColumn(
        "slot", period_number("temp_start", bucket_seconds)
    )
    candidate_buckets = [
        period_number(plus_seconds("hum_start", offset), bucket_seconds)
        for offset in (-tolerance, tolerance)
    ]
    humidity = _deduplicate_alerts(records, HUMIDITY, lateness).withColumn(
        "slot", explode(array(*candidate_buckets))
    )
    interval = f"INTERVAL {tolerance} SECONDS"
    return (
        temperature.join(humidity, ["site", "slot"])
        .filter(
            f"hum_clock >= temp_clock - {interval} AND hum_clock <= temp_clock + {interval}"
        )
        .select("site", "temp_start", "temp_code", "hum_start", "hum_code")
    )


def start_compound_alerts(
    records: DataFrame, table: str, checkpoint: str, trigger: str = LIVE_TRIGGER
) -> StreamingQuery:
    """Append each alert pair to `table` once. Alerts too old to match are evicted from state."""
    settings = get_keyed_state_settings(records.sparkSession)
    return start_parquet_sink(
        join_compound_alerts(records), table, checkpoint, trigger, settings
    )


def _deduplicate_alerts(records: DataFrame, metric: Metric, lateness: int) -> DataFrame:
    alerts = (
        decode_alerts(records, [metric.name], ["win_start", "code"])
        .filter("code IS NOT NULL")
        .selectExpr(
            "site", f"win_start AS {metric.short}_start", f"code AS {metric.short}_code"
        )
    )
    return deduplicate_with_watermark(
        alerts, lateness, f"{metric.short}_start", f"{metric.short}_clock"
    )
