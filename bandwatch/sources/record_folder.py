"""Parquet-backed topics for archiving, replaying and running without a broker."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.schemas import RECORDS_SCHEMA
from bandwatch.sources.files import (
    FileSystemClient,
    read_folder,
    stream_folder,
    write_segment,
)
from bandwatch.sources.micro_batch import MicroBatch, build_foreach_batch_writer
from bandwatch.topics import Subscription


@dataclass(frozen=True)
class RecordFolder:
    """A Parquet file or directory that stores records for any number of topics.

    Each write atomically adds one segment subdirectory. Streams name their segments after
    their micro-batches, so retrying a batch after a failure is idempotent. Multiple streams
    can share a directory, provided each topic has only one writer at a time.

    `read_options` are passed to the streaming source, e.g. `maxBytesPerTrigger`. If set, `topic`
    overrides the stored topic of every record on read, and `until` (epoch seconds) limits reads
    to records that arrived before that time.
    """

    path: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    topic: str | None = None
    until: int | None = None
    partitions: int = 5
    # Cached upper bound on the offsets in each segment scanned so far.
    _offset_bounds: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(
        self, spark: SparkSession, topics: Subscription | None = None
    ) -> DataFrame:
        return self._visible(read_folder(spark, self.path, RECORDS_SCHEMA), topics)

    def stream(
        self, spark: SparkSession, topics: Subscription | None = None
    ) -> DataFrame:
        return self._visible(
            stream_folder(spark, self.path, RECORDS_SCHEMA, **self.read_options), topics
        )

    def segments(self, spark: SparkSession) -> set[str]:
        """Return the names of the segments written so far."""
        return set(FileSystemClient(spark).names(self.path))

    def read_segments(self, spark: SparkSession, names: Iterable[str]) -> DataFrame:
        return spark.read.schema(RECORDS_SCHEMA).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        FileSystemClient(records.sparkSession).make_folder(self.path)
        return build_foreach_batch_writer(records, self.publish)

    def publish(self, records: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append `records` without a shuffle, assigning keyed records a partition by key hash.

        Offsets continue from the current maximum and increase in row order, with gaps.
        """
        start_offset = self._next_offset(records.sparkSession)
        partition_expr = (
            "if(record_key IS NULL, spark_partition_id(), hash(record_key))"
        )
        log_records = records.selectExpr(
            "record_key",
            "record_value",
            "topic",
            f"pmod({partition_expr}, {self.partitions}) AS partition_no",
            f"{start_offset} + monotonically_increasing_id() AS log_offset",
            "current_timestamp() AS arrived_at",
        )
        write_segment(
            log_records, self.path, batch.name if batch else str(uuid.uuid4())
        )

    def _next_offset(self, spark: SparkSession) -> int:
        if new_segments := self.segments(spark) - self._offset_bounds.keys():
            (max_offset,) = (
                self.read_segments(spark, new_segments).agg(F.max("log_offset")).first()
            )
            self._offset_bounds.update(dict.fromkeys(new_segments, max_offset or 0))
        return max(self._offset_bounds.values(), default=-1) + 1

    def _visible(self, records: DataFrame, topics: Subscription | None) -> DataFrame:
        if self.topic is not None:
            records = records.withColumn("topic", lit(self.topic))
        if self.until is not None:
            records = records.filter(
                col("arrived_at") < timestamp_seconds(lit(self.until))
            )
        return (
            records if topics is None else records.filter(topics.covers(col("topic")))
        )
