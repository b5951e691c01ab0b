"""The interface that jobs use to read from and publish to topics."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bandwatch.sources.micro_batch import MicroBatch
from bandwatch.topics import Subscription


class Transport(Protocol):
    """A topic backend, implemented by `KafkaBroker` and `RecordFolder`.

    Reads return records matching `schemas.RECORDS_SCHEMA`. Records to publish must have the
    columns `record_key`, `record_value` and `topic`.
    """

    def read(self, spark: SparkSession, topics: Subscription) -> DataFrame:
        """Read the records currently in `topics` as a batch."""

    def stream(self, spark: SparkSession, topics: Subscription) -> DataFrame:
        """Stream the records in `topics`, starting from the earliest offset."""

    def publish(self, records: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append records to their topics. `RecordFolder` writes are idempotent per `batch`."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of records to their topics."""
