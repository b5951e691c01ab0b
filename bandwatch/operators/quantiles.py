"""Exact order statistics for groups of any size.

The first pass builds a histogram to find the bin containing each requested rank. The second pass
filters to those bins and sorts their distinct values. The input is scanned twice, so it should be
cheap to recompute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    floor,
    isnotnull,
    when,
)

from bandwatch.operators.lookup import join_lookup
from bandwatch.workspace import materialize


def percentile_position(percent: int) -> Column:
    """Return the nearest-rank position `ceil(percent * n / 100)` for `select_order_statistics`."""
    return expr(f"({percent} * n + 99) div 100")


def select_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    bin_width: float = 1.0,
) -> DataFrame:
    """Return the non-null value count `n` and the value at each of `ranks` for every group.

    Each rank is an expression over `n`, 1-based in ascending order. Keys must not be null.
    Groups with no non-null values are omitted. `bin_width` affects only performance.
    """
    binned = rows.filter(isnotnull(value_col)).withColumn(
        "_bin", floor(col(value_col) / bin_width)
    )
    running_window = Window.partitionBy(*keys).orderBy("_bin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offset = col("_below")
    bin_count = col("_size")
    target_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(count("*").alias("_size"))
        .withColumns(
            {
                "_below": F.sum(bin_count).over(running_window) - bin_count,
                "n": F.sum(bin_count).over(full_window),
            }
        )
        .filter(
            exists(
                array(*ranks.values()),
                lambda rank: (rank - rank_offset).between(1, bin_count),
            )
        )
        .drop("_size")
    )
    cumulative_count = rank_offset + F.sum("count").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    rank_aggs = [
        F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        join_lookup(binned, materialize(target_bins, "bins"), *keys, "_bin")
        .groupBy(*keys, "n", "_bin", "_below", value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys, "n")
        .agg(*rank_aggs)
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, bin_width: float = 1.0
) -> DataFrame:
    """Return `n` and the `median` per group, averaging the two middle values when `n` is even."""
    middle_ranks = {"lower": expr("(n + 1) div 2"), "upper": expr("n div 2 + 1")}
    middle_values = select_order_statistics(
        rows, keys, value_col, middle_ranks, bin_width
    )
    return middle_values.selectExpr(*keys, "n", "(lower + upper) / 2 AS median")
