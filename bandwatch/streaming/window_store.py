"""Fleet-wide window means, written by a stream and later corrected by a batch job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.means import rounded_means, total_aggregates
from bandwatch.functions.times import plus_seconds, utc_date
from bandwatch.operators.windows import ALERT_WINDOWS, LATENESS_SECONDS, assign_windows
from bandwatch.sources.versioned_table import VersionedTable
from bandwatch.streaming.aggregates import compute_streaming_means
from bandwatch.streaming.runner import LIVE_TRIGGER, start
from bandwatch.streaming.state import get_fleet_state_settings
from bandwatch.workspace import materialize

_VALUE_COLUMNS = ("n_readings", "avg_temp", "avg_hum")


class WindowStore:
    """One row per closed window. Stop the stream while a repair runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, _get_most_complete_windows)

    def start(
        self, readings: DataFrame, checkpoint: str, trigger: str = LIVE_TRIGGER
    ) -> StreamingQuery:
        """Start a query that writes each window of `readings` once the watermark closes it."""
        means = compute_streaming_means(readings)
        writer = self.table.merging_writer(
            means, lambda batch_df: batch_df.drop("win_end")
        )
        spark = readings.sparkSession
        return start(
            spark, writer, checkpoint, trigger, get_fleet_state_settings(spark)
        )

    def read(self) -> DataFrame:
        win_end = plus_seconds("win_start", ALERT_WINDOWS.length).alias("win_end")
        return self.table.read().select(
            "win_start", win_end, "avg_temp", "avg_hum", "n_readings"
        )

    def repair(
        self, readings: DataFrame, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Recompute windows from all `readings`, including late data; upsert and return the changes.

        Windows that are still open are left to the stream. A window is only updated if its reading
        count increases, so a log truncated by retention causes no data loss. If `date_range` is
        given, only windows that start within it (inclusive) are considered.
        """
        windows = _compute_closed_windows(readings)
        if date_range is not None:
            windows = windows.filter(
                utc_date("win_start").between(*map(date.isoformat, date_range))
            )
        corrections = materialize(
            windows.alias("new")
            .join(self.table.read().alias("old"), "win_start", "left")
            .filter("new.n_readings > coalesce(old.n_readings, 0)")
            .selectExpr(
                "win_start",
                "if(old.n_readings IS NULL, 'insert', 'update') AS repair_kind",
                "coalesce(old.n_readings, 0) AS old_readings",
                "new.n_readings AS new_readings",
                "old.avg_temp AS old_avg_temp",
                "new.avg_temp AS new_avg_temp",
                "old.avg_hum AS old_avg_hum",
                "new.avg_hum AS new_avg_hum",
            ),
            "corrections",
        )
        upserts = corrections.selectExpr(
            "win_start",
            "new_readings AS n_readings",
            "new_avg_temp AS avg_temp",
            "new_avg_hum AS avg_hum",
        )
        self.table.merge(upserts)
        return corrections


def _compute_closed_windows(readings: DataFrame) -> DataFrame:
    """Aggregate the windows that a stream of `readings` would have closed, including late data."""
    windows = materialize(
        assign_windows(readings)
        .groupBy("win_start")
        .agg(*total_aggregates(), F.max("event_time").alias("latest")),
        "windows",
    )
    max_event_time = windows.agg(F.max("latest")).scalar()
    closes_at = plus_seconds("win_start", ALERT_WINDOWS.length + LATENESS_SECONDS)
    return windows.filter(closes_at <= max_event_time).select(
        "win_start", "n_readings", *rounded_means()
    )


def _get_most_complete_windows(windows: DataFrame) -> DataFrame:
    """Return the version of each window with the highest reading count."""
    most_complete = F.max(struct(*_VALUE_COLUMNS)).alias("fullest")
    return (
        windows.groupBy("win_start").agg(most_complete).select("win_start", "fullest.*")
    )
