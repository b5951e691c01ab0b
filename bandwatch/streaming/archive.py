"""Archive a topic's raw records byte for byte, partitioned by arrival date.

An archive is a record folder, so any job can replay it after the broker's retention has expired.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.times import utc_date
from bandwatch.schemas import POSITION_COLUMNS, RECORDS_SCHEMA
from bandwatch.sources.files import ROW_GROUP_OPTIONS, CONCURRENT_WRITERS_SETTINGS
from bandwatch.streaming.runner import LIVE_TRIGGER, finish, start
from bandwatch.workspace import session_settings


def start_archive(
    records: DataFrame, archive_path: str, checkpoint: str, trigger: str = LIVE_TRIGGER
) -> StreamingQuery:
    """Append every record of a stream to `archive_path`, including duplicate and malformed ones.

    Tasks sort their records by date unless `CONCURRENT_WRITERS_SETTINGS` is applied to the
    session, as in `run_archive`.
    """
    dated_records = records.withColumn("arrival_date", utc_date("arrived_at"))
    writer = dated_records.writeStream.format("parquet").partitionBy("arrival_date")
    writer = writer.options(path=archive_path, **ROW_GROUP_OPTIONS)
    return start(records.sparkSession, writer, checkpoint, trigger)


def run_archive(
    records: DataFrame,
    archive_path: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    await_query: Callable[[StreamingQuery], None] = finish,
) -> None:
    """Start the archive query and block on `await_query`, using concurrent writers to avoid a sort."""
    # On every batch, the file sink reads settings from the caller's session, not the query's clone.
    with session_settings(records.sparkSession, CONCURRENT_WRITERS_SETTINGS):
        await_query(start_archive(records, archive_path, checkpoint, trigger))


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.schema(f"{RECORDS_SCHEMA}, arrival_date DATE").parquet(
        archive_path
    )


def compact_archive(
    spark: SparkSession, archive_path: str, compacted_path: str, since: date = date.min
) -> None:
    """Copy partitions dated `since` or later to `compacted_path`, deduplicated and in log order.

    Streaming writes leave small files for every micro-batch. The compacted archive has fewer files,
    clustered by offset range. Rerunning overwrites the partitions that are copied again.
    """
    sort_cols = ["arrival_date", *POSITION_COLUMNS]
    records = read_archive(spark, archive_path).filter(
        col("arrival_date") >= since.isoformat()
    )
    sorted_records = (
        records.repartitionByRange(*sort_cols)
        .distinct()
        .sortWithinPartitions(*sort_cols)
    )
    writer = sorted_records.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(compacted_path, mode="overwrite", partitionBy="arrival_date")


def summarize_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return record counts, byte totals and offset ranges per date, topic and partition."""
    return (
        read_archive(spark, archive_path)
        .groupBy("arrival_date", "topic", "partition_no")
        .agg(
            count("*").alias("records"),
            F.sum(zeroifnull(octet_length("record_key"))).alias("key_bytes"),
            F.sum(zeroifnull(octet_length("record_value"))).alias("value_bytes"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )
