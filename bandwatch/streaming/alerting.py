"""Streaming alert service that consumes sensor readings and publishes JSON alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from bandwatch.functions.times import seconds_between
from bandwatch.operators.alerts import generate_alerts, route_alerts
from bandwatch.operators.lookup import create_snapshot
from bandwatch.operators.register import with_building
from bandwatch.operators.windows import (
    ALERT_WINDOWS,
    LATENESS_SECONDS,
    SlidingWindowSpec,
)
from bandwatch.operators.wire import encode_alerts
from bandwatch.sources.files import write_segment
from bandwatch.sources.micro_batch import (
    MicroBatch,
    materialize_batch,
    build_foreach_batch_writer,
)
from bandwatch.sources.rule_files import read_rules
from bandwatch.sources.transport import Transport
from bandwatch.streaming.aggregates import (
    compute_watermarked_means,
    compute_streaming_means,
)
from bandwatch.streaming.feeds import read_sensor_stream
from bandwatch.streaming.ingest import (
    deduplicate_readings,
    get_rejected_records,
    rejection_reason,
)
from bandwatch.streaming.runner import (
    BACKLOG_TRIGGER,
    LIVE_TRIGGER,
    finish,
    start,
    start_parquet_sink,
)
from bandwatch.streaming.state import get_fleet_state_settings, get_keyed_state_settings
from bandwatch.topics import ROUTES
from bandwatch.workspace import cached, new_temp_path


@dataclass(frozen=True)
class AlertService:
    """A single query that decodes and averages a site's readings once for all of its `routes`.

    Rules are snapshotted when the query starts. To change them, edit the file and restart from the
    same checkpoint: open windows keep their state and are evaluated against the new rules. Use
    `start_reloading` to pick up edits without a restart.

    A single sensor with a fast clock advances the watermark and closes windows early for all
    sensors. Set `max_lead` to drop readings from the topic whose event time is more than that many
    seconds after their arrival time.
    """

    site: str
    routes: tuple[str, ...] = ROUTES
    windows: SlidingWindowSpec = ALERT_WINDOWS
    lateness: int = LATENESS_SECONDS
    max_lead: int | None = None

    def __post_init__(self) -> None:
        if not self.routes or not set(self.routes) <= set(ROUTES):
            raise ValueError(f"routes must be among {', '.join(ROUTES)}")

    def readings(self, spark: SparkSession, source: Transport) -> DataFrame:
        """Return the stream of readings from the site's sensor topic."""
        readings = read_sensor_stream(spark, source, self.site)
        if self.max_lead is None:
            return readings
        return readings.filter(
            seconds_between("arrived_at", "event_time") <= self.max_lead
        )

    def means(self, readings: DataFrame) -> DataFrame:
        """Return the means of each closed window for a stream of typed readings."""
        means = compute_streaming_means(
            readings, windows=self.windows, lateness=self.lateness
        )
        # `start` and `start_reloading` need the same state schema to share a checkpoint.
        return means.drop("n_readings")

    def alerts(self, readings: DataFrame, rules: DataFrame) -> DataFrame:
        """Return routed alerts for a stream of typed readings."""
        return route_alerts(self.means(readings), rules, self.site, self.routes)

    def start(
        self,
        spark: SparkSession,
        source: Transport,
        target: Transport,
        rule_file: str,
        checkpoint: str,
        trigger: str = LIVE_TRIGGER,
    ) -> StreamingQuery:
        """Read the site's sensor topic from `source` and publish to its alert topics on `target`."""
        readings = self.readings(spark, source)
        return self.start_on(
            readings, read_rules(spark, rule_file), target, checkpoint, trigger
        )

    def start_on(
        self,
        readings: DataFrame,
        rules: DataFrame,
        target: Transport,
        checkpoint: str,
        trigger: str = LIVE_TRIGGER,
    ) -> StreamingQuery:
        """Like `start`, but take a stream of typed readings and a rules DataFrame."""
        records = encode_alerts(
            self.alerts(readings, create_snapshot(rules, f"{checkpoint}/rules"))
        )
        spark = readings.sparkSession
        return start(
            spark,
            target.writer(records),
            checkpoint,
            trigger,
            get_fleet_state_settings(spark),
        )

    def start_reloading(
        self,
        spark: SparkSession,
        source: Transport,
        target: Transport,
        rule_file: str,
        checkpoint: str,
        trigger: str = LIVE_TRIGGER,
    ) -> StreamingQuery:
        """Like `start`, but evaluate each window against the rules in the file when it closes.

        Replace the file with an atomic rename so that a partially written file is never read.
        """

        def publish_batch(means: DataFrame, batch: MicroBatch) -> None:
            with cached(means):
                # With no usable rules, Spark would skip the aggregation and its state update.
                materialize_batch(means)
                rules = read_rules(means.sparkSession, rule_file)
                alerts = route_alerts(means, rules, self.site, self.routes)
                target.publish(encode_alerts(alerts), batch)

        writer = build_foreach_batch_writer(
            self.means(self.readings(spark, source)), publish_batch
        )
        return start(
            spark, writer, checkpoint, trigger, get_fleet_state_settings(spark)
        )

    def start_vetted(
        self,
        spark: SparkSession,
        source: Transport,
        target: Transport,
        rule_file: str,
        quarantine_table: str,
        checkpoint: str,
        trigger: str = LIVE_TRIGGER,
    ) -> StreamingQuery:
        """Like `start`, but deduplicate retries and write invalid records to `quarantine_table`.

        Rejected records are excluded from the means and do not advance the watermark. A single
        query writes both outputs, so they share offsets and neither can fail silently.
        """
        readings = read_sensor_stream(spark, source, self.site)
        deduplicated = deduplicate_readings(
            readings.filter(rejection_reason().isNull()), self.lateness
        )
        rules = create_snapshot(read_rules(spark, rule_file), f"{checkpoint}/rules")
        means = compute_watermarked_means(deduplicated, windows=self.windows)
        alerts = encode_alerts(route_alerts(means, rules, self.site, self.routes))

        def write_batch(records: DataFrame, batch: MicroBatch) -> None:
            with cached(records):
                write_segment(
                    records.filter("reason IS NOT NULL"), quarantine_table, batch.name
                )
                target.publish(records.filter("reason IS NULL"), batch)

        combined = get_rejected_records(readings).unionByName(
            alerts, allowMissingColumns=True
        )
        return start(
            spark,
            build_foreach_batch_writer(combined, write_batch),
            checkpoint,
            trigger,
            get_keyed_state_settings(spark),
        )

    def preview(
        self, spark: SparkSession, source: Transport, rule_file: str, rows: int = 20
    ) -> DataFrame:
        """Process the backlog without publishing, and print the first `rows` alerts of each route.

        Returns the alert count, window count, and first and last window start for each route.
        """
        temp_dir = new_temp_path(spark, "preview")
        rules = create_snapshot(read_rules(spark, rule_file), f"{temp_dir}/rules")
        stream = self.alerts(self.readings(spark, source), rules)
        table = f"{temp_dir}/alerts"
        finish(
            start_parquet_sink(
                stream,
                table,
                f"{temp_dir}/checkpoint",
                BACKLOG_TRIGGER,
                get_fleet_state_settings(spark),
            )
        )

        alerts = spark.read.schema(stream.schema).parquet(table)
        for route in self.routes:
            alerts_for_route = alerts.filter(col("route") == route).drop("route")
            alerts_for_route.orderBy("win_start", "code").show(rows, truncate=40)
        counts = alerts.groupBy("route").agg(
            count("*").alias("alerts"),
            count_distinct("win_start").alias("windows"),
            F.min("win_start").alias("first_start"),
            F.max("win_start").alias("last_start"),
        )
        routes = spark.tvf.explode(lit(list(self.routes))).toDF("route")
        return routes.join(counts, "route", "left").fillna(0)


def start_building_alerts(
    readings: DataFrame,
    sensors: DataFrame,
    rules: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    history: DataFrame | None = None,
) -> StreamingQuery:
    """Append alerts based on per-building window means to `table`.

    The sensor register and rules are snapshotted when the query starts. If the register is too
    large to broadcast, past readings in `history` are used to identify high-volume sensors.
    """
    group_cols = ["building_id"]
    means = compute_streaming_means(
        with_building(readings, sensors, f"{checkpoint}/register", history), group_cols
    )
    alerts = generate_alerts(
        means, create_snapshot(rules, f"{checkpoint}/rules"), group_cols
    )
    return start_parquet_sink(
        alerts,
        table,
        checkpoint,
        trigger,
        get_keyed_state_settings(readings.sparkSession),
    )
