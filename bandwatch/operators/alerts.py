"""Generate alerts from window means and rules. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from bandwatch.functions.bands import any_band_matches
from bandwatch.operators.rules import match_rules
from bandwatch.schemas import ALERT_COLUMNS, METRICS
from bandwatch.topics import ROUTE_METRICS, ROUTES, alert_topic


def generate_alerts(
    means: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one alert per window and matching rule, without merging or suppressing any."""
    return match_rules(means, rules).select(*by, *ALERT_COLUMNS)


def route_alerts(
    means: DataFrame, rules: DataFrame, site: str, routes: Sequence[str] = ROUTES
) -> DataFrame:
    """Return one alert per window, matching rule and matching route, with `route` and `topic`.

    All routes are computed from one join, so a single query can write to every topic.
    """
    metrics = [m for m in METRICS if any(m in ROUTE_METRICS[route] for route in routes)]
    destinations = [
        struct(
            lit(route).alias("route"),
            lit(alert_topic(site, route)).alias("topic"),
            any_band_matches(ROUTE_METRICS[route]).alias("reached"),
        )
        for route in routes
    ]
    return (
        match_rules(means, rules, metrics)
        .select(inline(array(*destinations)), *ALERT_COLUMNS)
        .filter("reached")
        .drop("reached")
    )
