"""Map-side pre-aggregation of rows into partial sessions (bursts), using bounded memory."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    make_interval,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import LongType, StructField, StructType

from bandwatch.functions.times import MICROS_PER_SECOND
from bandwatch.operators.windows import LATENESS_SECONDS
from bandwatch.streaming.state import with_watermark

# A task aggregates and flushes its buffer once it reaches this many rows.
ROWS_HELD = 250_000


def bursts(
    rows: DataFrame,
    key_col: str,
    gap_seconds: int,
    increments: Mapping[str, Column],
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Sum the integer `increments` per `key_col` over runs of rows at most `gap_seconds` apart.

    Session windows over the result's `clock`, with `reach` as the gap duration, have the same bounds
    and watermark as they would over the raw rows, but no task has to buffer and sort all its input.
    """
    flush_threshold = ROWS_HELD
    gap_micros = gap_seconds * MICROS_PER_SECOND
    value_cols = list(increments)
    output_cols = [
        key_col,
        "micros_min",
        "micros_max",
        *(f"{name}_sum" for name in value_cols),
    ]

    def aggregate_bursts(table: pa.Table) -> list[pa.RecordBatch]:
        keys = (
            table[key_col]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        micros = table["micros"].to_numpy()
        sort_indices = np.lexsort((micros, keys))
        is_new_burst = (np.diff(keys[sort_indices]) != 0) | (
            np.diff(micros[sort_indices]) > gap_micros
        )
        burst_ids = np.zeros_like(sort_indices)
        burst_ids[sort_indices[1:]] = np.cumsum(is_new_burst)
        groups = table.append_column("burst", [burst_ids]).group_by(
            [key_col, "burst"], use_threads=False
        )
        aggregations = [
            ("micros", "min"),
            ("micros", "max"),
            *((name, "sum") for name in value_cols),
        ]
        sums = groups.aggregate(aggregations).select(output_cols)
        # Only burst start times advance the watermark, so emit an empty burst at the latest row.
        latest = (
            table.take([micros.argmax()]).select([key_col, "micros", "micros"]).columns
        )
        watermark_row = pa.table(
            latest + [pa.nulls(1, pa.int64())] * len(value_cols), schema=sums.schema
        )
        return sums.to_batches() + watermark_row.to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += batch.num_rows
            if row_count >= flush_threshold:
                yield from aggregate_bursts(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield from aggregate_bursts(pa.Table.from_batches(buffer))

    events = rows.filter("event_time IS NOT NULL").select(
        key_col,
        unix_micros("event_time").alias("micros"),
        *(increments[n].alias(n) for n in value_cols),
    )
    output_types = [
        events.schema[key_col].dataType,
        *[LongType()] * (len(output_cols) - 1),
    ]
    aggregated = events.mapInArrow(
        aggregate_partition,
        StructType(list(map(StructField, output_cols, output_types))),
    )
    duration_seconds = expr(f"(micros_max - micros_min + {gap_micros}) * 0.000001BD")
    partial_sessions = aggregated.select(
        key_col,
        timestamp_micros("micros_min").alias("event_time"),
        make_interval(secs=duration_seconds).alias("reach"),
        *(col(f"{name}_sum").alias(name) for name in value_cols),
    )
    return with_watermark(partial_sessions, lateness)
