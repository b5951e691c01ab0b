"""Exact means of integer metrics, computed from mergeable sums and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from bandwatch.schemas import METRICS

TOTAL_COLUMNS = ("n_readings", *(name for m in METRICS for name in (m.total, m.count)))


def total_aggregates() -> list[Column]:
    """Return aggregate expressions for the reading count and each metric's sum and count."""
    aggregates = [count("*").alias("n_readings")]
    for metric in METRICS:
        aggregates.append(F.sum(metric.name).alias(metric.total))
        aggregates.append(count(metric.name).alias(metric.count))
    return aggregates


def total_increments() -> dict[str, Column]:
    """Return a single reading's contribution to each of the `total_aggregates`."""
    increments = {"n_readings": lit(1)}
    for metric in METRICS:
        increments[metric.total] = col(metric.name)
        increments[metric.count] = isnotnull(metric.name).cast("int")
    return increments


def merge_totals() -> list[Column]:
    """Return aggregate expressions that merge partial `total_aggregates` results."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def rounded_means(digits: int = 2) -> list[Column]:
    """Compute each metric's rounded mean from the `total_aggregates` columns."""
    return [rounded_ratio(m.total, m.count, digits).alias(m.mean) for m in METRICS]


def rounded_ratio(sum_col: str, count_col: str, digits: int = 2) -> Column:
    """Divide two integer columns, rounding half away from zero. A null `sum_col` yields null.

    Rounding uses integer arithmetic because a tie such as 41/40 has no exact floating-point
    representation, and the rounding direction can determine whether an alert is raised.
    """
    scale = 10**digits
    quotient = f"abs({sum_col}) div {count_col}"
    fraction = f"(abs({sum_col}) % {count_col} * {2 * scale} + {count_col}) div (2 * {count_col})"
    return expr(
        f"if({sum_col} < 0, -1, 1) * ({quotient} * {scale} + {fraction}) / {scale}"
    )
