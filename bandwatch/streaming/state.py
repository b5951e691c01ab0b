"""Watermarks, deduplication, and state store settings tuned to a query's state size."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from bandwatch.functions.times import DAY, plus_seconds
from bandwatch.operators.windows import LATENESS_SECONDS

# Spark's watermark starts at the epoch, so pre-epoch events would be dropped as late even in the
# initial backlog. State therefore uses a clock shifted forward by whole 400-year calendar cycles:
# Spark's own progress reports show the year 2025 as 4025, with the date and time unchanged.
CLOCK_OFFSET_YEARS = 2_000
_DAYS_PER_400_YEARS = 146_097
CLOCK_OFFSET_SECONDS = CLOCK_OFFSET_YEARS // 400 * _DAYS_PER_400_YEARS * DAY

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Upload only the batch's changes on commit instead of a snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def with_watermark(
    rows: DataFrame,
    lateness: int = LATENESS_SECONDS,
    time_col: str = "event_time",
    clock_col: str = "clock",
) -> DataFrame:
    """Drop rows with a null `time_col` and add a watermarked `clock_col`.

    The clock is `time_col` plus `CLOCK_OFFSET_SECONDS`. The watermark delay is `lateness` seconds.
    """
    return (
        rows.filter(f"{time_col} IS NOT NULL")
        .withColumn(clock_col, plus_seconds(time_col, CLOCK_OFFSET_SECONDS))
        .withWatermark(clock_col, f"{lateness} seconds")
    )


def clock_to_event_time(clock_col: Column | str) -> Column:
    """Convert a shifted clock value back to event time."""
    return plus_seconds(clock_col, -CLOCK_OFFSET_SECONDS)


def deduplicate_with_watermark(
    rows: DataFrame,
    lateness: int = LATENESS_SECONDS,
    time_col: str = "event_time",
    clock_col: str = "clock",
) -> DataFrame:
    """Apply `with_watermark` and drop duplicate rows. State is evicted as the watermark passes it.

    On a stream, `dropDuplicates` shuffles every duplicate from a retry storm to the same task. To
    limit this skew, each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_deduplicated = rows.mapInArrow(deduplicate_batches, rows.schema)
    return with_watermark(
        locally_deduplicated, lateness, time_col, clock_col
    ).dropDuplicates()


def get_fleet_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for queries with one state row per window, regardless of fleet size.

    Tasks shuffle only partial sums, and each state partition writes a file per micro-batch. A
    small fraction of the session's shuffle partitions is therefore sufficient, and faster.
    """
    return {_SHUFFLE_PARTITIONS_KEY: str(math.isqrt(_get_shuffle_partitions(spark)))}


def get_keyed_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return off-heap (RocksDB) settings for state that grows with the fleet.

    Values already set on the session take precedence.
    """
    settings = {_SHUFFLE_PARTITIONS_KEY: str(_get_shuffle_partitions(spark))}
    if not spark.conf.get(_STATE_PROVIDER_KEY, None):
        settings |= {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_SETTINGS.items()
        }
    return settings


def _get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    State partitions are never coalesced, so local mode defaults to the number of cores.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
