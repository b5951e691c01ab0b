"""CLI command handlers. Each handler's docstring is used as the command's help text."""

import dataclasses
import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from bandwatch import schemas
from bandwatch.analytics import alert_history
from bandwatch.functions.parsing import sensor_id
from bandwatch.operators.windows import SlidingWindowSpec
from bandwatch.operators.wire import decode_alerts, decode_readings
from bandwatch.plans import discover_plans
from bandwatch.sources.files import read_folder, stream_folder
from bandwatch.sources.kafka import KafkaBroker
from bandwatch.sources.record_folder import RecordFolder
from bandwatch.sources.rule_files import read_rules
from bandwatch.sources.transport import Transport
from bandwatch.sources.versioned_table import VersionedTable
from bandwatch.streaming import aggregates, feeds, ingest
from bandwatch.streaming import archive as archives
from bandwatch.streaming.alerting import AlertService, start_building_alerts
from bandwatch.streaming.compound import start_compound_alerts
from bandwatch.streaming.cooldown import start_cooldown
from bandwatch.streaming.progress import follow
from bandwatch.streaming.runner import finish, start_console_sink
from bandwatch.streaming.silence import start_silence_alarms
from bandwatch.streaming.stores import AlertStore, HourlyRollup, LatestReadings
from bandwatch.streaming.window_store import WindowStore
from bandwatch.topics import Subscription
from bandwatch.workspace import clear_temp_folders


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("bandwatch").getOrCreate()


def _create_transport(folder: str | None) -> Transport:
    return RecordFolder(folder) if folder else KafkaBroker.from_environment()


def _create_source(args: Namespace) -> Transport:
    return dataclasses.replace(
        _create_transport(args.source), read_options=dict(args.read_option)
    )


def _create_alert_service(args: Namespace) -> AlertService:
    window_spec = SlidingWindowSpec(args.window, args.slide)
    return AlertService(
        args.site, tuple(args.routes), window_spec, args.lateness, args.max_lead
    )


def _stream_sensor_records(args: Namespace) -> DataFrame:
    return _create_source(args).stream(
        _get_spark_session(), Subscription.to_readings(args.site)
    )


def _stream_alert_records(args: Namespace) -> DataFrame:
    return _create_source(args).stream(
        _get_spark_session(), Subscription.to_alerts(args.site)
    )


def _stream_readings(args: Namespace) -> DataFrame:
    return decode_readings(_stream_sensor_records(args))


def _alerts(args: Namespace) -> DataFrame:
    return decode_alerts(_stream_alert_records(args))


def _load_enrichment_inputs(args: Namespace) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the readings stream, the sensor registry, and the sensor IDs already in the topic."""
    history_df = _create_transport(args.source).read(
        _get_spark_session(), Subscription.to_readings(args.site)
    )
    return (
        _stream_readings(args).withColumnRenamed("id", "sensor_id"),
        read_folder(_get_spark_session(), args.sensors, schemas.SENSORS_SCHEMA),
        history_df.select(sensor_id(history_df["record_key"]).alias("sensor_id")),
    )


def _write_report(result_df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    clear_temp_folders(result_df.sparkSession)


# Table kinds supported by `keep`, each mapped to its input stream and its job or store.
APPENDED_TABLES = {
    "readings": (_stream_readings, feeds.start_reading_feed),
    "distinct-readings": (_stream_sensor_records, ingest.start_deduplication),
    "sessions": (_stream_readings, aggregates.start_sessions),
    "notifications": (_stream_alert_records, start_cooldown),
    "compound-alerts": (_stream_alert_records, start_compound_alerts),
}
MERGED_TABLES = {
    "windows": (_stream_readings, WindowStore),
    "hourly": (_stream_readings, HourlyRollup),
    "latest": (_stream_readings, LatestReadings),
    "alerts": (_alerts, AlertStore),
}


def alerts(args: Namespace) -> None:
    """Run the alerting service, consuming readings and publishing JSON alerts."""
    source = _create_source(args)
    target = _create_transport(args.target)
    service = _create_alert_service(args)
    start_query = service.start_reloading if args.reload else service.start
    follow(
        start_query(
            _get_spark_session(),
            source,
            target,
            args.rules,
            args.checkpoint,
            args.trigger,
        )
    )


def vetted_alerts(args: Namespace) -> None:
    """Run the alerting service on valid readings only, and write rejected records to a table."""
    transports = _create_source(args), _create_transport(args.target)
    start_query = _create_alert_service(args).start_vetted
    follow(
        start_query(
            _get_spark_session(),
            *transports,
            args.rules,
            args.table,
            args.checkpoint,
            args.trigger,
        )
    )


def preview(args: Namespace) -> None:
    """Show the alerts that the current backlog would raise, without publishing them."""
    source = _create_source(args)
    _write_report(
        _create_alert_service(args).preview(_get_spark_session(), source, args.rules)
    )


def publish(args: Namespace) -> None:
    """Publish Parquet readings; with --checkpoint, also those that are added later."""
    target = _create_transport(args.target)
    read_fn = stream_folder if args.checkpoint else read_folder
    readings_df = read_fn(_get_spark_session(), args.readings, schemas.READINGS_SCHEMA)
    query = feeds.publish_readings(
        readings_df, target, args.site, args.checkpoint, args.trigger
    )
    if query is not None:
        follow(query)


def listen(args: Namespace) -> None:
    """Append alerts from one site, or from all sites, to a table."""
    source = _create_source(args)
    spark = _get_spark_session()
    query = feeds.start_listener(
        spark, source, args.table, args.checkpoint, args.trigger, site=args.site
    )
    follow(query)


def watch(args: Namespace) -> None:
    """Print a site's new readings, its running window means, or its new alerts."""
    if args.view == "alerts":
        stream_df = _alerts(args).select("topic", *schemas.ALERT_COLUMNS)
        output_mode = "append"
    elif args.view == "means":
        means_df = aggregates.compute_streaming_means(_stream_readings(args))
        stream_df = means_df.orderBy("win_start", ascending=False)
        output_mode = "complete"
    else:
        stream_df = _stream_readings(args).select(*schemas.READING_COLUMNS)
        output_mode = "update"
    try:
        finish(start_console_sink(stream_df, output_mode, args.trigger))
    finally:
        clear_temp_folders(stream_df.sparkSession)


def archive(args: Namespace) -> None:
    """Archive a site's sensor topic, byte for byte, partitioned by date."""
    archives.run_archive(
        _stream_sensor_records(args), args.table, args.checkpoint, args.trigger, follow
    )


def compact(args: Namespace) -> None:
    """Write a compacted, sorted and deduplicated copy of an archive."""
    archives.compact_archive(_get_spark_session(), args.source, args.target, args.since)


def quarantine(args: Namespace) -> None:
    """Split a site's sensor topic into tables of valid readings and rejected records."""
    records_df = _stream_sensor_records(args)
    follow(
        ingest.start_quarantine(
            records_df, args.clean, args.table, args.checkpoint, args.trigger
        )
    )


def building_alerts(args: Namespace) -> None:
    """Evaluate rules against per-building means and append the alerts to a table."""
    readings_df, sensors_df, history_df = _load_enrichment_inputs(args)
    inputs = readings_df, sensors_df, read_rules(_get_spark_session(), args.rules)
    follow(
        start_building_alerts(
            *inputs, args.table, args.checkpoint, args.trigger, history_df
        )
    )


def silence(args: Namespace) -> None:
    """Append an alarm to a table when a registered building sends no readings for ten minutes."""
    readings_df, sensors_df, history_df = _load_enrichment_inputs(args)
    paths = args.table, args.checkpoint
    follow(
        start_silence_alarms(
            readings_df, sensors_df, *paths, args.trigger, history=history_df
        )
    )


def keep(args: Namespace) -> None:
    """Incrementally update a table of the given kind from a site's topics."""
    if args.kind in MERGED_TABLES:
        read_stream, store_cls = MERGED_TABLES[args.kind]
        follow(
            store_cls(_get_spark_session(), args.table).start(
                read_stream(args), args.checkpoint, args.trigger
            )
        )
    else:
        read_stream, start_query = APPENDED_TABLES[args.kind]
        follow(
            start_query(read_stream(args), args.table, args.checkpoint, args.trigger)
        )


def export(args: Namespace) -> None:
    """Print or save the current snapshot of a merged table maintained by 'keep'."""
    _, store_cls = MERGED_TABLES[args.kind]
    _write_report(store_cls(_get_spark_session(), args.table).read(), args.output)


def leftovers(args: Namespace) -> None:
    """List a merged table's stale paths from earlier runs that readers no longer need."""
    for path in VersionedTable(_get_spark_session(), args.table).leftovers():
        print(path)


def repair(args: Namespace) -> None:
    """Correct the 'keep windows' table to include late-arriving readings."""
    records_df = _create_source(args).read(
        _get_spark_session(), Subscription.to_readings(args.site)
    )
    store = WindowStore(_get_spark_session(), args.table)
    _write_report(store.repair(decode_readings(records_df), args.dates), args.output)


def backfill(args: Namespace) -> None:
    """Backfill an alert table from Parquet readings, overwriting the affected date partitions."""
    spark = _get_spark_session()
    readings_df = read_folder(spark, args.readings, schemas.READINGS_SCHEMA)
    alert_history.backfill(
        readings_df, read_rules(spark, args.rules), args.table, args.dates
    )
    clear_temp_folders(spark)


def plans(_: Namespace) -> None:
    """List the available plans."""
    for name, plan in discover_plans().items():
        print(f"{name:32} {inspect.getdoc(plan).splitlines()[0]}")


def run(args: Namespace) -> None:
    """Run a plan over a dataset folder, and print its result or save it as Parquet."""
    _write_report(
        discover_plans()[args.plan](_get_spark_session(), args.data), args.output
    )
