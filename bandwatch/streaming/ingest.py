"""Clean the raw sensor stream by quarantining invalid records and deduplicating retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, sha2, unhex, when
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.bands import is_plausible
from bandwatch.functions.times import seconds_between
from bandwatch.operators.windows import LATENESS_SECONDS
from bandwatch.operators.wire import decode_readings
from bandwatch.schemas import METRICS, POSITION_COLUMNS, READING_COLUMNS, RECORDS_SCHEMA
from bandwatch.sources.files import write_segments
from bandwatch.sources.micro_batch import MicroBatch, build_foreach_batch_writer
from bandwatch.streaming.runner import LIVE_TRIGGER, start, start_parquet_sink
from bandwatch.streaming.state import (
    deduplicate_with_watermark,
    get_keyed_state_settings,
)

QUARANTINE_SCHEMA = f"{RECORDS_SCHEMA}, reason STRING"

_KEY_VALUE_COLUMNS = ("record_key", "record_value")
_LINEAGE_COLUMNS = (*POSITION_COLUMNS, "arrived_at")


def rejection_reason() -> Column:
    """Return the first validation failure for a decoded record, or null if it is valid.

    Late records are valid. An event time ahead of arrival by more than the allowed lateness is
    rejected because it would close windows prematurely.
    """
    return (
        when(expr("coalesce(octet_length(record_value), 0) = 0"), "empty")
        .when(~col("is_object"), "malformed")
        .when(isnull("event_time"), "bad_time")
        .when(
            seconds_between("arrived_at", "event_time") > LATENESS_SECONDS,
            "future_time",
        )
        .when(isnull("temperature") | isnull("humidity"), "bad_metric")
        .when(~is_plausible(*METRICS), "out_of_range")
        .when(isnull("id"), "bad_key")
    )


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the records that have a `rejection_reason`, with the columns of `QUARANTINE_SCHEMA`."""
    classified = decoded.withColumn("reason", rejection_reason())
    return classified.filter("reason IS NOT NULL").select(
        *_KEY_VALUE_COLUMNS, *_LINEAGE_COLUMNS, "reason"
    )


def start_quarantine(
    records: DataFrame,
    clean_table: str,
    quarantine_table: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
) -> StreamingQuery:
    """Append valid readings to `clean_table`, and rejected ones with a reason to `quarantine_table`.

    Each batch is written in a single pass without caching, regardless of backlog size. Both tables
    therefore have the same schema, but only rejected rows retain their raw key and value.
    """
    raw_payload_exprs = [
        f"if(reason IS NULL, NULL, {name}) AS {name}" for name in _KEY_VALUE_COLUMNS
    ]
    classified = (
        decode_readings(records)
        .withColumn("reason", rejection_reason())
        .selectExpr(*raw_payload_exprs, *_LINEAGE_COLUMNS, "reason", *READING_COLUMNS)
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        write_segments(
            batch_df,
            [clean_table, quarantine_table],
            isnotnull("reason").cast("int"),
            batch.name,
        )

    # With a concurrent writer for each table, tasks do not need to sort rows by destination.
    settings = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    return start(
        records.sparkSession,
        build_foreach_batch_writer(classified, write_batch),
        checkpoint,
        trigger,
        settings,
    )


def deduplicate_readings(
    decoded: DataFrame, lateness: int = LATENESS_SECONDS
) -> DataFrame:
    """Deduplicate readings by record key and value, and add a watermarked `clock` column.

    Each reading is tracked in state by its SHA-256 digest until the watermark passes it. Readings
    that are behind the watermark or have no event time are dropped.
    """
    # The length prefix makes the concatenation unambiguous and distinguishes null from empty keys.
    hash_input = expr(
        "concat(binary(concat(coalesce(octet_length(record_key), -1), ':')), "
        "coalesce(record_key, X''), record_value)"
    )
    digest = unhex(sha2(hash_input, 256)).alias("digest")
    return deduplicate_with_watermark(
        decoded.select(digest, *READING_COLUMNS), lateness
    )


def start_deduplication(
    records: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    lateness: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Decode a stream of records, apply `deduplicate_readings` and append the result to `table`."""
    readings = deduplicate_readings(decode_readings(records), lateness).select(
        *READING_COLUMNS
    )
    return start_parquet_sink(
        readings,
        table,
        checkpoint,
        trigger,
        get_keyed_state_settings(records.sparkSession),
    )
