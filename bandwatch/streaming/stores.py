"""Tables that a stream updates incrementally by merging in each micro-batch's partial aggregates.

A micro-batch writes only its own aggregates, and earlier records are never re-read.
Every step uses map-side partial aggregation, so hot keys add no extra cost.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.means import merge_totals, rounded_ratio, total_aggregates
from bandwatch.functions.times import HOUR, period_start
from bandwatch.schemas import METRICS
from bandwatch.sources.versioned_table import VersionedTable
from bandwatch.streaming.runner import LIVE_TRIGGER, start


class Store(ABC):
    """Base class that defines how a stream is merged into the table at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, self.combine)

    @abstractmethod
    def summarize(self, rows: DataFrame) -> DataFrame:
        """Compute the partial aggregates of `rows` in the table's schema."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table in its consumer-facing schema."""

    def start(
        self, stream: DataFrame, checkpoint: str, trigger: str = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start merging `stream` into the table. Micro-batch replays on restart are idempotent."""
        writer = self.table.merging_writer(stream, self.summarize)
        return start(stream.sparkSession, writer, checkpoint, trigger)


class HourlyRollup(Store):
    """Count, min, max and mean of decoded readings per sensor and UTC hour, including late data."""

    def summarize(self, rows: DataFrame) -> DataFrame:
        return (
            rows.filter("id IS NOT NULL AND event_time IS NOT NULL")
            .groupBy("id", period_start("event_time", HOUR).alias("hour_start"))
            .agg(
                *total_aggregates(),
                *(
                    F.min(metric.name).alias(f"min_{metric.short}")
                    for metric in METRICS
                ),
                *(
                    F.max(metric.name).alias(f"max_{metric.short}")
                    for metric in METRICS
                ),
            )
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("id", "hour_start").agg(
            *merge_totals(),
            *(
                F.min(f"min_{metric.short}").alias(f"min_{metric.short}")
                for metric in METRICS
            ),
            *(
                F.max(f"max_{metric.short}").alias(f"max_{metric.short}")
                for metric in METRICS
            ),
        )

    def read(self) -> DataFrame:
        columns = ["id", "hour_start", "n_readings"]
        for metric in METRICS:
            mean = rounded_ratio(metric.total, metric.count).alias(metric.mean)
            columns += [f"min_{metric.short}", f"max_{metric.short}", mean]
        return self.table.read().select(*columns)


class LatestReadings(Store):
    """The latest reading per sensor by event time, with ties broken by latest arrival."""

    _RECENCY = ("event_time", "arrived_at", "topic", "partition_no", "log_offset")

    def summarize(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows.filter("id IS NOT NULL AND event_time IS NOT NULL"))

    def combine(self, partials: DataFrame) -> DataFrame:
        latest = F.max(struct(*self._RECENCY, "temperature", "humidity"))
        return (
            partials.groupBy("id").agg(latest.alias("latest")).select("id", "latest.*")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "id", "event_time", "temperature", "humidity", "arrived_at"
        )


class AlertStore(Store):
    """One row per decoded alert and route: latest content, delivery count, first and last seen."""

    _KEY = ("site", "route", "win_start", "code")
    _CONTENT = ("win_end", "avg_temp", "avg_hum", "message")

    def summarize(self, rows: DataFrame) -> DataFrame:
        record_columns = ("arrived_at", "partition_no", "log_offset", *self._CONTENT)
        return (
            rows.filter("win_start IS NOT NULL AND code IS NOT NULL")
            .select(*self._KEY, *record_columns)
            .distinct()
            .select(
                *self._KEY,
                struct(*record_columns).alias("latest"),
                col("arrived_at").alias("first_seen"),
                lit(1).cast("bigint").alias("copies"),
            )
        )

    def combine(self, partials: DataFrame) -> DataFrame:
        # Each log offset belongs to one micro-batch, so per-batch distinct counts can be summed.
        return partials.groupBy(*self._KEY).agg(
            F.max("latest").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("copies").alias("copies"),
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self._KEY,
            *(f"latest.{name}" for name in self._CONTENT),
            "first_seen",
            "latest.arrived_at AS last_seen",
            "copies",
        )
