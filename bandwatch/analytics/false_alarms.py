"""Detection of false alarms and missed alerts using corrected data.

Each report compares a window's published means with its corrected means. A code is a
`false_alarm` if it fires only on the published means, and `missed` if only on the corrected ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.means import rounded_ratio, total_aggregates
from bandwatch.operators.rules import match_codes
from bandwatch.operators.windows import assign_windows
from bandwatch.schemas import METRICS


def find_late_data_false_alarms(corrections: DataFrame, rules: DataFrame) -> DataFrame:
    """Find alerts changed by late readings, given the corrections from `WindowStore.repair`."""
    late_count = col("new_readings") - col("old_readings")
    return _find_changed_alerts(
        corrections.withColumn("late_readings", late_count), rules, "late_readings"
    )


def find_faulty_value_false_alarms(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find alerts that change when implausible values are excluded.

    The service does not validate ranges, so one error value such as 850 can move a window's mean
    into or out of a band.
    """
    valid_aggregates, mean_cols = [], []
    for metric in METRICS:
        valid_value = when(is_plausible(metric), col(metric.name))
        total_col = f"sound_{metric.total}"
        count_col = f"sound_{metric.count}"
        valid_aggregates += [
            F.sum(valid_value).alias(total_col),
            count(valid_value).alias(count_col),
        ]
        mean_cols += [
            rounded_ratio(metric.total, metric.count).alias(f"old_{metric.mean}"),
            rounded_ratio(total_col, count_col).alias(f"new_{metric.mean}"),
        ]
    faulty_count = sum(count_if(~is_plausible(metric)) for metric in METRICS)
    corrections = (
        assign_windows(readings)
        .groupBy("win_start")
        .agg(
            *total_aggregates(), *valid_aggregates, faulty_count.alias("faulty_values")
        )
        .filter("faulty_values > 0")
        .select("win_start", "faulty_values", *mean_cols)
    )
    return _find_changed_alerts(corrections, rules, "faulty_values")


def _find_changed_alerts(
    corrections: DataFrame, rules: DataFrame, cause_col: str
) -> DataFrame:
    """Find codes that fire on either a window's `old_` or `new_` means, but not both."""
    versions = [
        struct(
            lit(verdict).alias("verdict"),
            *(col(f"{version}_{metric.mean}").alias(metric.mean) for metric in METRICS),
        )
        for version, verdict in (("old", "false_alarm"), ("new", "missed"))
    ]
    unpivoted_means = corrections.select(
        "win_start", cause_col, inline(array(*versions))
    )
    return (
        match_codes(unpivoted_means, rules, ["win_start", cause_col, "verdict"])
        .groupBy("win_start", "code", cause_col)
        .agg(F.min("verdict").alias("verdict"), count("*").alias("versions"))
        .filter("versions = 1")
        .select("win_start", "code", "verdict", cause_col)
    )
