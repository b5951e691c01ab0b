"""Audits of raw topic logs for missing records and values that do not fit the fixed schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    from_json,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from bandwatch.functions import json_values
from bandwatch.functions.times import plus_seconds, seconds_between
from bandwatch.operators.payloads import DIGITS, DOUBLE, Field
from bandwatch.operators.quantiles import exact_median
from bandwatch.operators.windows import ALERT_WINDOWS, assign_windows
from bandwatch.operators.wire import decode_readings
from bandwatch.schemas import METRICS, POSITION_COLUMNS
from bandwatch.workspace import materialize

_OFFSETS_PER_BLOCK = 2**22
_PARTITION_KEYS = ("log_name", "topic", "partition_no")


def _as_integer_string(value: Column) -> Column:
    """Return a JSON integer of any size, or a string of digits, as a string; otherwise null."""
    is_integer = json_values.as_integer(value, "bigint").isNotNull()
    # VARIANT loses the original notation of numbers beyond 64 bits, so re-parse those ids.
    payload = from_json(
        col("record_value").cast("string"),
        "id STRING",
        json_values.UNLIMITED_PARSER_OPTIONS,
    )
    exceeds_int64 = F.abs(json_values.as_number(value, "double")) >= 2.0**63
    is_large_integer = exceeds_int64 & payload["id"].rlike(r"\A-?\d++\z")
    is_digits = json_values.as_string(value).rlike(r"\A\d++\z")
    return when(is_integer | is_large_integer | is_digits, value.cast("string"))


_PAYLOAD_ID_FIELD = Field(
    "id", DIGITS._replace(convert=_as_integer_string), alias="claimed_id"
)


def audit_offsets(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Report record counts, duplicates, offset gaps and load share per log, topic and partition.

    Offsets are aggregated map-side into 64-bit masks. The masks are converted to ranges, which are
    merged per block and then per partition, to avoid sorting all of a partition's offsets.
    """
    tagged_logs = [
        log.select(lit(name), *POSITION_COLUMNS) for name, log in logs.items()
    ]
    offset_ranges = (
        reduce(DataFrame.union, tagged_logs)
        .toDF("log_name", *POSITION_COLUMNS)
        .groupBy(*_PARTITION_KEYS, expr("log_offset & ~63 AS base"))
        .agg(
            expr("bit_or(shiftleft(1L, int(log_offset & 63))) AS mask"),
            count("*").alias("rows"),
        )
        .selectExpr("*", "length(bin(mask)) AS reach", "rtrim('0', bin(mask)) AS bits")
        .selectExpr(
            *_PARTITION_KEYS,
            "rows",
            "bit_count(mask) AS records",
            "base + (reach - length(bits)) AS first",
            "base + (reach - 1) AS last",
            "length(array_max(split(bits, '1+'))) AS longest_gap",
        )
    )
    with_block = offset_ranges.withColumn(
        "block", expr(f"first & ~{_OFFSETS_PER_BLOCK - 1}")
    )
    partition_ranges = _merge_offset_ranges(
        _merge_offset_ranges(with_block, [*_PARTITION_KEYS, "block"]), _PARTITION_KEYS
    )
    return partition_ranges.selectExpr(
        *_PARTITION_KEYS,
        "records",
        "rows - records AS repeated_rows",
        "last - first - (records - 1) AS missing_offsets",
        "longest_gap",
        "records / sum(records) OVER (PARTITION BY log_name, topic) AS load_share",
    )


def _merge_offset_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge disjoint offset ranges into one range per `keys` group."""
    gap_before = (
        col("first") - lag("last").over(Window.partitionBy(*keys).orderBy("first")) - 1
    )
    return (
        ranges.withColumn("longest_gap", greatest("longest_gap", gap_before))
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("records").alias("records"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("longest_gap").alias("longest_gap"),
        )
    )


def compute_sensor_quality(records: DataFrame) -> DataFrame:
    """Compute null field counts, payload id mismatches and median clock lag per sensor."""
    id_matches = col("claimed_id").try_cast("bigint").eqNullSafe(col("id"))
    quality_checks = materialize(
        decode_readings(records, also=[_PAYLOAD_ID_FIELD]).select(
            "id",
            isnull("temperature").alias("no_temp"),
            isnull("humidity").alias("no_hum"),
            (isnotnull("claimed_id") & ~id_matches).alias("wrong_id"),
            seconds_between("event_time", "arrived_at").alias("lag"),
        ),
        "findings",
    ).filter("id IS NOT NULL")
    counts = quality_checks.groupBy("id").agg(
        count("*").alias("records"),
        count_if("no_temp").alias("null_temps"),
        count_if("no_hum").alias("null_hums"),
        count_if(isnull("lag")).alias("null_times"),
        count_if("wrong_id").alias("id_mismatches"),
    )
    median_lags = exact_median(quality_checks, ["id"], "lag", bin_width=0.125)
    return counts.join(
        median_lags.selectExpr("id", "median AS median_lag_seconds"), "id", "left"
    )


def compute_fractional_means(records: DataFrame) -> DataFrame:
    """Compute unrounded window means over all JSON numbers, including fractional ones.

    `recovered` counts the values that the integer schema would drop.
    """
    double_fields = [Field(m.name, DOUBLE, alias=f"any_{m.short}") for m in METRICS]
    recovered_count = sum(count(f"any_{m.short}") - count(m.name) for m in METRICS)
    return (
        assign_windows(decode_readings(records, also=double_fields))
        .groupBy(
            "win_start",
            plus_seconds("win_start", ALERT_WINDOWS.length).alias("win_end"),
        )
        .agg(
            *(avg(f"any_{m.short}").alias(m.mean) for m in METRICS),
            recovered_count.alias("recovered"),
        )
    )
