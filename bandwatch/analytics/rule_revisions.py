"""Evaluate saved revisions of the rule file against the same window means.

Revisions are saved manually and do not grow with reading volume, so they are sorted in a single
partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lead,
    row_number,
    when,
)

from bandwatch.operators.rules import match_rules
from bandwatch.schemas import ALERT_COLUMNS
from bandwatch.sources.rule_files import parse_revisions


def backtest_revisions(means: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Return the count and time range of the alerts each revision and code would have raised."""
    keys = ["revision", "code"]
    rules = parse_revisions(rule_files).filter("code IS NOT NULL").drop("message")
    alert_stats = (
        match_rules(means, rules)
        .groupBy(*keys)
        .agg(
            count("*").alias("alerts"),
            count_distinct("win_start").alias("windows"),
            F.min("win_start").alias("first_start"),
            F.max("win_start").alias("last_start"),
        )
    )
    return (
        rules.select(*keys)
        .distinct()
        .join(alert_stats, keys, "left")
        .fillna(0, ["alerts", "windows"])
    )


def generate_point_in_time_alerts(means: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Generate each window's alerts using the revision in effect at the window's end.

    If several revisions have the same `effective_from`, only the highest applies. The others get
    an empty validity interval.
    """
    revision_window = Window.orderBy("effective_from", "revision")
    validity_periods = rule_files.withColumn(
        "replaced_at", lead("effective_from").over(revision_window)
    )
    return (
        match_rules(means, parse_revisions(validity_periods))
        .filter(
            "effective_from <= win_end AND (replaced_at IS NULL OR win_end < replaced_at)"
        )
        .select("revision", *ALERT_COLUMNS)
    )


def compute_change_impact(means: DataFrame, rule_files: DataFrame) -> DataFrame:
    """Return the (window, code) alerts added or removed between the two highest revisions."""
    newest_first = Window.orderBy(desc("revision"))
    latest_revisions = rule_files.withColumn(
        "age", row_number().over(newest_first)
    ).filter("age <= 2")
    rules = parse_revisions(latest_revisions).filter("code IS NOT NULL").drop("message")
    return (
        match_rules(means, rules)
        .groupBy("win_start", "code", "avg_temp", "avg_hum")
        .agg(expr("bool_or(age = 1) AS by_new"), expr("bool_or(age = 2) AS by_old"))
        .filter("by_new != by_old")
        .withColumn("change_kind", when(col("by_new"), "added").otherwise("removed"))
        .select("win_start", "code", "change_kind", "avg_temp", "avg_hum")
    )
