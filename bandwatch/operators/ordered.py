"""Skew-safe, order-dependent operators that never process a whole series in one task.

A window partitioned by key alone puts the hottest key on one core. Each operator here splits every
series into consecutive blocks, such as five-minute intervals. Blocks are processed in parallel,
and only their boundaries are combined across a key's blocks. A `block` column must be
non-decreasing along `order`, and keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from bandwatch.functions.times import MICROS_PER_SECOND

# Block size for raw readings. Splits a week of the busiest sensor's data into about 2,000 blocks.
SENSOR_BLOCK_SECONDS = 300


def with_previous_row_within(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """Add `previous_<column>` from the key's preceding row; null if over `lookback` seconds back.

    The first column of `order` is a time in microseconds. Rows near the end of a block are
    replicated into the next one, so blocks are processed independently. The result is partitioned
    by `block` and `keys`.
    """
    time, lookback = col(order[0]), lookback * MICROS_PER_SECOND
    block_micros = max(SENSOR_BLOCK_SECONDS * MICROS_PER_SECOND, 10 * lookback)
    source_block, overlap_block = (
        ts - pmod(ts, block_micros) for ts in (time, time + lookback)
    )
    block_window = Window.partitionBy("block", *keys).orderBy(*order)
    is_recent = time - lag(time).over(block_window) <= lookback
    previous_columns = {
        f"previous_{name}": when(is_recent, lag(name).over(block_window))
        for name in rows.columns
        if name not in keys
    }
    return (
        rows.withColumn(
            "block", explode(sequence(source_block, overlap_block, lit(block_micros)))
        )
        .withColumns(previous_columns)
        .filter(col("block") == source_block)
    )


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Add `previous`, a struct of the key's preceding row; null for its first row."""
    row = struct(*(name for name in rows.columns if name not in keys))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged_rows = rows.withColumn("_block", block).select(
        *rows.columns,
        lag(row).over(block_window).alias("previous"),
        lag("_block").over(block_window).isNull().alias("_first"),
        lead("_block").over(block_window).isNull().alias("_last"),
    )
    key_window = Window.partitionBy(*keys).orderBy(*order)
    boundary_rows = lagged_rows.filter("_first OR _last").withColumn(
        "previous", lag(row).over(key_window)
    )
    return (
        lagged_rows.filter("NOT _first")
        .unionByName(boundary_rows.filter("_first"))
        .drop("_first", "_last")
    )


def with_sum_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
) -> DataFrame:
    """Add `sum_before`, the sum of `value` over the key's earlier rows; 0 for its first row."""
    partials = _with_partial_prefix_aggregates(rows, keys, order, block, value, F.sum)
    return partials.selectExpr(
        *rows.columns, "coalesce(_near, 0) + coalesce(_far, 0) AS sum_before"
    )


def with_max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
) -> DataFrame:
    """Add `max_before`, the maximum `value` in the key's earlier rows; null for its first row."""
    partials = _with_partial_prefix_aggregates(rows, keys, order, block, value, F.max)
    return partials.selectExpr(*rows.columns, "greatest(_near, _far) AS max_before")


def _with_partial_prefix_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column,
    aggregate: Callable[[str], Column],
) -> DataFrame:
    """Add the aggregates of the block's earlier rows, `_near`, and of earlier blocks, `_far`."""
    block_rows = rows.withColumns({"_block": block, "_value": value})
    prefix_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks_window = prefix_frame.partitionBy(*keys).orderBy("_block")
    block_prefixes = (
        block_rows.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_value"))
        .select(
            *keys, "_block", aggregate("_value").over(prior_blocks_window).alias("_far")
        )
    )
    prior_rows_window = prefix_frame.partitionBy(*keys, "_block").orderBy(*order)
    return block_rows.withColumn(
        "_near", aggregate("_value").over(prior_rows_window)
    ).join(block_prefixes, [*keys, "_block"])


def find_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    continues: Callable[[Column, Column], Column],
    min_length: int = 1,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows that satisfy `continues(previous, row)`.

    Rows must be unique on `keys` and `order`. The result has the keys, `length`, and `first`
    and `last`, structs of the `order` columns like the arguments of `continues`.
    """

    def is_run_boundary(previous: Column, row: Column) -> Column:
        return ~coalesce(continues(previous, row), lit(False))

    block_window = Window.partitionBy("block", *keys).orderBy(*order)
    row = struct(*order)
    annotated_rows = rows.withColumn("block", block).select(
        "*",
        struct(
            row_number().over(block_window).alias("position"), row.alias("row")
        ).alias("here"),
        lag(row).over(block_window).alias("previous"),
        lead(row).over(block_window).alias("next"),
    )
    run_start = last(
        when(is_run_boundary(col("previous"), row), col("here")), ignorenulls=True
    )
    block_runs = (
        annotated_rows.withColumn(
            "opener",
            run_start.over(block_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(is_run_boundary(row, col("next")))
        .selectExpr(
            *keys,
            "block",
            "opener.row AS first",
            "here.row AS last",
            "here.position - opener.position + 1 AS length",
            "opener.position = 1 AS opens_block",
            "opener.position = 1 OR next IS NULL AS at_border",
        )
        .filter(f"at_border OR length >= {min_length}")
    )

    # Runs at a block boundary share one window partition per key so they can be merged.
    # Interior runs are already complete and stay partitioned by block.
    merge_window = Window.partitionBy(*keys, "lane").orderBy("first")
    is_run_start = ~col("opens_block") | is_run_boundary(col("previous"), col("first"))
    return (
        block_runs.withColumn("lane", expr("if(at_border, NULL, block)"))
        .withColumn("previous", lag("last").over(merge_window))
        .withColumn("run", count_if(is_run_start).over(merge_window))
        .groupBy(*keys, "lane", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
        .filter(f"length >= {min_length}")
        .drop("lane", "run")
    )
