"""Alert backfill, attribution and debouncing over stored readings."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from bandwatch.functions.means import rounded_ratio
from bandwatch.functions.times import (
    DAY,
    period_number,
    plus_seconds,
    utc_date,
    utc_midnight,
)
from bandwatch.operators.alerts import generate_alerts
from bandwatch.operators.lookup import join_lookup
from bandwatch.operators.ordered import with_previous_row, with_sum_before
from bandwatch.operators.register import compute_building_means
from bandwatch.operators.rules import match_codes
from bandwatch.operators.windows import (
    ALERT_WINDOWS,
    assign_windows,
    compute_window_means,
    compute_window_totals,
)
from bandwatch.schemas import TEMPERATURE
from bandwatch.sources.files import overwrite_date_partitions
from bandwatch.workspace import materialize


def backfill(
    readings: DataFrame,
    rules: DataFrame,
    path: str,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Write the alerts for `readings` to the Parquet table at `path` and return the table.

    Every `alert_date` partition in which a window starts is overwritten, even if it no longer has
    alerts. Windows can span midnight, so for a partial backfill, pass all readings and an
    inclusive `date_range`. Only the readings needed for those dates are then read.
    """
    if date_range is None:
        means = compute_window_means(readings)
    else:
        start = utc_midnight(date_range[0])
        end = plus_seconds(utc_midnight(date_range[1]), DAY)
        reading_filter = col("event_time").between(
            start, plus_seconds(end, ALERT_WINDOWS.length)
        )
        window_filter = (col("win_start") >= start) & (col("win_start") < end)
        means = compute_window_means(readings.filter(reading_filter)).filter(
            window_filter
        )
    means = materialize(means.withColumn("alert_date", utc_date("win_start")), "means")
    alerts = generate_alerts(means, rules, by=["alert_date"])
    overwrite_date_partitions(alerts, path, "alert_date", covering=means)
    return (
        readings.sparkSession.read.schema(alerts.schema)
        .parquet(path)
        .select(*alerts.columns)
    )


def generate_sensor_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Generate alerts from per-sensor window means."""
    keys = ["sensor_id"]
    return generate_alerts(
        compute_window_means(readings.filter("sensor_id IS NOT NULL"), keys),
        rules,
        keys,
    )


def rank_contributing_sensors(
    readings: DataFrame, rules: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank the `top_n` contributors to the fleet mean in each window with a temperature alert.

    A sensor's contribution (`pull`) is the sum of its readings' signed deviations from the
    rounded mean. Sensors are ranked by its absolute value.
    """
    means = compute_window_totals(readings).select(
        "win_start", rounded_ratio("sum_temp", "n_temp").alias("avg_temp")
    )
    single_code_rules = rules.withColumn("code", lit(0))
    alerted_windows = materialize(
        match_codes(
            means, single_code_rules, ["win_start", "avg_temp"], [TEMPERATURE]
        ).selectExpr("win_start", "bigint(round(avg_temp * 100)) AS mean_hundredths"),
        "alerted",
    )
    windowed_readings = assign_windows(
        readings.filter("sensor_id IS NOT NULL AND temperature IS NOT NULL")
    )
    rank_window = Window.partitionBy("win_start").orderBy(
        F.abs("hundredths").desc(), "sensor_id"
    )
    return (
        join_lookup(windowed_readings, alerted_windows, "win_start")
        .groupBy("win_start", "sensor_id")
        .agg(
            count("*").alias("n_readings"),
            expr("sum(100L * temperature - mean_hundredths) AS hundredths"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr(
            "win_start", "place", "sensor_id", "n_readings", "hundredths / 100 AS pull"
        )
    )


def find_masked_alerts(
    readings: DataFrame, sensors: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count firing windows per building and code, and how many of them the fleet mean masks."""
    building_alerts = match_codes(
        compute_building_means(readings, sensors), rules, ["building_id", "win_start"]
    )
    fleet_alerts = match_codes(compute_window_means(readings), rules, ["win_start"])
    return (
        building_alerts.join(
            fleet_alerts.withColumn("fleet_wide", lit(True)),
            ["win_start", "code"],
            "left",
        )
        .groupBy("building_id", "code")
        .agg(
            count("*").alias("fired_windows"),
            count_if(isnull("fleet_wide")).alias("masked_windows"),
        )
    )


def debounce(means: DataFrame, rules: DataFrame, min_streak: int = 3) -> DataFrame:
    """Return the debounced state transitions for each code.

    A code is raised after `min_streak` consecutive firing windows and cleared after as many
    non-firing ones. State can only change when a streak reaches that length, so only the last few
    windows are checked. Candidates that repeat the previous transition are dropped.
    """
    day = period_number("win_start", DAY)
    indexed_windows = materialize(
        with_sum_before(materialize(means, "means"), [], ["win_start"], day, lit(1)),
        "numbered",
    ).withColumnRenamed("sum_before", "position")

    # Bit k of `recent` is set if the code fired k windows before this one.
    raise_mask = 2**min_streak - 1
    clear_mask = 2**min_streak
    transition = when(col("recent") == raise_mask, "raised").otherwise("cleared")
    candidate_transitions = (
        match_codes(indexed_windows, rules, ["position"])
        .selectExpr("code", "position", f"explode(sequence(0, {min_streak})) AS age")
        .groupBy("code", expr("position + age AS position"))
        .agg(expr("bit_or(shiftleft(1L, age)) AS recent"))
        .filter(f"recent IN ({raise_mask}, {clear_mask})")
        .join(indexed_windows, "position")
        .select("code", "win_start", transition.alias("transition"))
    )
    return (
        with_previous_row(candidate_transitions, ["code"], ["win_start"], day)
        .filter("transition != coalesce(previous.transition, 'cleared')")
        .drop("previous")
    )
