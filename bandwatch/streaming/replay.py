"""Replay a stored table to a streaming job in batches, simulating incremental arrival."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    percentile_approx,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.times import DAY, period_number
from bandwatch.sources.files import (
    ROW_GROUP_OPTIONS,
    CONCURRENT_WRITERS_SETTINGS,
    CONCURRENT_WRITERS_KEY,
    FileSystemClient,
    read_folder,
    stream_folder,
)
from bandwatch.streaming.runner import process_all_available
from bandwatch.workspace import new_temp_path, session_settings


class Replay:
    """Stage `rows` as numbered batches (deliveries) and move them to an inbox directory one by one.

    The data is staged without a sort on entering the context, and deleted on exit. Each row is
    written once for up to 31 deliveries, and once more for each additional factor of 31.
    """

    def __init__(self, rows: DataFrame, delivery_id: Column) -> None:
        self._rows = rows
        self._delivery = delivery_id
        self._files = FileSystemClient(rows.sparkSession)
        self._folder = new_temp_path(rows.sparkSession, "replay")
        self._waiting: list[int] = []
        self.inbox = f"{self._folder}/inbox"

    @classmethod
    def by_arrival_date(cls, records: DataFrame) -> "Replay":
        return cls(records, period_number("arrived_at", DAY))

    @classmethod
    def in_time_order(cls, readings: DataFrame, deliveries: int) -> "Replay":
        """Split `readings` into deliveries of roughly equal size, ordered by event time."""
        quantiles = [k / deliveries for k in range(1, deliveries)]
        event_seconds = unix_seconds("event_time")
        boundaries = (
            readings.agg(percentile_approx(event_seconds, quantiles, 100)).first()[0]
            or []
        )
        return cls(readings, _bucket_index(event_seconds, boundaries))

    def __enter__(self) -> "Replay":
        deliveries_df = self._rows.withColumn("delivery", self._delivery)
        (delivery_ids,) = deliveries_df.agg(collect_set("delivery")).first()
        with session_settings(deliveries_df.sparkSession, CONCURRENT_WRITERS_SETTINGS):
            self._deal(deliveries_df, sorted(delivery_ids))
        partition_names = self._files.names(f"{self._folder}/waiting")
        self._waiting = sorted(
            int(name.removeprefix("delivery=")) for name in partition_names
        )
        if self._waiting:
            self._files.make_folder(self.inbox)
        else:
            # Write one file with no rows so that the job still runs once and creates its output.
            self._rows.write.parquet(self.inbox)
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.discard(self._folder)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the inbox directory."""
        return stream_folder(self._rows.sparkSession, self.inbox, self._rows.schema)

    def deliver(self, hold_back: int = 0) -> None:
        """Move all pending deliveries except the last `hold_back` to the inbox."""
        while len(self._waiting) > hold_back:
            delivery_id = self._waiting.pop(0)
            staged_path = f"{self._folder}/waiting/delivery={delivery_id}"
            self._files.rename(staged_path, f"{self.inbox}/{delivery_id}")

    def feed(self, query: StreamingQuery) -> None:
        """Release deliveries one by one, waiting for `query` to process each, then stop the query."""
        try:
            for remaining in reversed(range(max(len(self._waiting), 1))):
                self.deliver(hold_back=remaining)
                process_all_available(query)
        finally:
            query.stop()

    def _deal(self, deliveries_df: DataFrame, delivery_ids: list[int]) -> None:
        """Write one partition per delivery, chunking recursively if there are too many for one pass."""
        spark = deliveries_df.sparkSession
        # A task falls back to sorting as soon as it reaches the concurrent writer limit.
        fan_out = int(spark.conf.get(CONCURRENT_WRITERS_KEY)) - 1
        if len(delivery_ids) <= fan_out:
            _append_partitioned(deliveries_df, "delivery", f"{self._folder}/waiting")
            return
        chunk_size = max(fan_out, math.ceil(len(delivery_ids) / fan_out))
        chunks = [
            delivery_ids[k : k + chunk_size]
            for k in range(0, len(delivery_ids), chunk_size)
        ]
        chunk_index = _bucket_index(
            col("delivery"), [chunk[-1] for chunk in chunks[:-1]]
        )
        chunks_dir = f"{self._folder}/bundles-{delivery_ids[0]}-{delivery_ids[-1]}"
        _append_partitioned(
            deliveries_df.withColumn("delivery_bundle", chunk_index),
            "delivery_bundle",
            chunks_dir,
        )
        for k, chunk in enumerate(chunks):
            path = f"{chunks_dir}/delivery_bundle={k}"
            self._deal(read_folder(spark, path, deliveries_df.schema), chunk)
            self._files.discard(path)


def _bucket_index(value: Column, boundaries: list[int]) -> Column:
    """Return the number of `boundaries` that are less than `value`."""
    return sum(
        (when(value > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )


def _append_partitioned(rows: DataFrame, partition_col: str, path: str) -> None:
    rows.write.options(**ROW_GROUP_OPTIONS).parquet(
        path, mode="append", partitionBy=partition_col
    )
