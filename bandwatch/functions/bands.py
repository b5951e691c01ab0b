"""Predicates on alarm bands. A band is the range that raises an alert; both bounds are exclusive."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from bandwatch.schemas import METRICS, Metric


def in_band(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether `lower < value < upper`. A null value or bound yields false, never null."""
    return coalesce((value > lower) & (value < upper), lit(False))


@functools.cache
def band_hit(metric: Metric) -> Column:
    """Check whether a row's mean for `metric` falls within its rule's band for that metric."""
    return in_band(col(metric.mean), col(metric.band_min), col(metric.band_max))


def any_band_matches(metrics: Iterable[Metric] = METRICS) -> Column:
    """Check whether the mean of at least one of `metrics` falls within its band."""
    return functools.reduce(operator.or_, map(band_hit, metrics))


@functools.cache
def is_active(metric: Metric) -> Column:
    """Check whether a rule's band for `metric` has non-null bounds with min < max."""
    return coalesce(col(metric.band_min) < col(metric.band_max), lit(False))


@functools.cache
def is_plausible(*metrics: Metric) -> Column:
    """Check whether a reading's values for `metrics` are all within the valid sensor range."""
    range_checks = (
        col(metric.name).between(metric.lowest, metric.highest) for metric in metrics
    )
    return functools.reduce(operator.and_, range_checks)
