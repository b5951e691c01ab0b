"""Throttle notifications to at most one per site and code within a cooldown period.

Whether an alert triggers a notification depends on the previous notification, so each series must
be scanned in order. For parallelism, it is split by day and deduplicated by window. A day's end
state depends only on which alert notifies first, and that must be one near the start of the day.
The end state is precomputed for each candidate by skipping from one notification to the next. These
outcomes are chained to find each day's start state, and the days are then scanned in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    get,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bandwatch.functions.times import DAY, MICROS_PER_SECOND, period_number
from bandwatch.operators.wire import decode_combined_alerts
from bandwatch.sources.files import write_segment
from bandwatch.sources.micro_batch import MicroBatch, build_foreach_batch_writer
from bandwatch.sources.versioned_table import VersionedTable
from bandwatch.streaming.runner import LIVE_TRIGGER, start
from bandwatch.workspace import cached

COOLDOWN_SECONDS = 300

NOTIFICATIONS_SCHEMA = (
    "site STRING, code INT, win_start TIMESTAMP, suppressed_before BIGINT"
)

# State per series: the times of the latest alert and the latest notification, in epoch
# microseconds, and the number of alerts suppressed since that notification.
_COOLDOWN_STATE_SCHEMA = (
    "site STRING, code INT, seen BIGINT, notified BIGINT, suppressed BIGINT"
)
_SERIES_KEYS = ["site", "code"]


def start_cooldown(
    records: DataFrame,
    table: str,
    checkpoint: str,
    trigger: str = LIVE_TRIGGER,
    cooldown: int = COOLDOWN_SECONDS,
) -> StreamingQuery:
    """Append notifications for the alert `records` to `table`, without waiting for a watermark.

    Cooldown state is stored under the checkpoint. An alert that is no newer than one with the same
    site and code in an earlier micro-batch is treated as replayed or late, and is dropped.
    """
    spark = records.sparkSession
    cooldowns = VersionedTable(spark, f"{checkpoint}/cooldowns", _get_latest_cooldowns)
    cooldowns.create(StructType.fromDDL(_COOLDOWN_STATE_SCHEMA))
    cooldown_micros = cooldown * MICROS_PER_SECOND

    def process_batch(alerts: DataFrame, batch: MicroBatch) -> None:
        if cooldowns.holds(batch):
            return
        with (
            cached(_group_new_alerts_by_day(alerts, cooldowns.read())) as daily_alerts,
            cached(
                _apply_daily_cooldowns(daily_alerts, cooldown_micros)
            ) as daily_results,
        ):
            # Write notifications first: until the state is merged, a retry produces the same ones.
            write_segment(
                daily_results.select(*_SERIES_KEYS, inline("sent")), table, batch.name
            )
            cooldowns.merge(daily_results.drop("sent"), batch)

    return start(
        spark,
        build_foreach_batch_writer(decode_combined_alerts(records), process_batch),
        checkpoint,
        trigger,
    )


def _group_new_alerts_by_day(alerts: DataFrame, cooldowns: DataFrame) -> DataFrame:
    """Return the sorted new window `starts` per series and day, with the series' `stored` state."""
    last_seen = col("seen")
    return (
        alerts.groupBy(*_SERIES_KEYS, period_number("win_start", DAY).alias("day"))
        .agg(sort_array(collect_set(unix_micros("win_start"))).alias("starts"))
        .join(cooldowns, _SERIES_KEYS, "left")
        .select(
            *_SERIES_KEYS,
            "day",
            F.filter(
                "starts",
                lambda alert_time: last_seen.isNull() | (alert_time > last_seen),
            ).alias("starts"),
            _build_state(col("notified"), zeroifnull("suppressed")).alias("stored"),
        )
        .filter(size("starts") > 0)
    )


def _build_state(last_notified: Column, suppressed_count: Column) -> Column:
    return struct(
        last_notified.cast("bigint").alias("notified"),
        suppressed_count.cast("bigint").alias("suppressed"),
    )


def _should_notify(state: Column, alert_time: Column, cooldown_micros: int) -> Column:
    return state.notified.isNull() | (alert_time >= state.notified + cooldown_micros)


def _update_state(state: Column, alert_time: Column, cooldown_micros: int) -> Column:
    suppressed_state = _build_state(state.notified, state.suppressed + 1)
    return when(
        _should_notify(state, alert_time, cooldown_micros),
        _build_state(alert_time, lit(0)),
    ).otherwise(suppressed_state)


def _apply_daily_cooldowns(daily_alerts: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the notifications (`sent`) and end-of-day cooldown state per series and day."""

    def process_alert(acc: Column, alert_time: Column) -> Column:
        notification = struct(
            timestamp_micros(alert_time).alias("win_start"),
            acc.state.suppressed.alias("suppressed_before"),
        )
        sent = when(
            _should_notify(acc.state, alert_time, cooldown_micros),
            array_append(acc.sent, notification),
        )
        state = _update_state(acc.state, alert_time, cooldown_micros)
        return struct(state.alias("state"), sent.otherwise(acc.sent).alias("sent"))

    empty_notifications = array().cast(
        "ARRAY<STRUCT<win_start TIMESTAMP, suppressed_before BIGINT>>"
    )
    initial_acc = struct(
        col("morning").alias("state"), empty_notifications.alias("sent")
    )
    return (
        daily_alerts.join(
            _compute_day_start_states(daily_alerts, cooldown_micros),
            [*_SERIES_KEYS, "day"],
        )
        .withColumn("walk", aggregate("starts", initial_acc, process_alert))
        .select(
            *_SERIES_KEYS,
            array_max("starts").alias("seen"),
            "walk.state.*",
            "walk.sent",
        )
    )


def _compute_day_start_states(
    daily_alerts: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Return the start-of-day cooldown state (`morning`) per series and day."""
    starts = col("starts")
    next_indices = col("jumps")
    alert_count = size("starts")

    def compute_outcome(first_index: Column) -> Column:
        max_steps = least(
            alert_count, lit(DAY * MICROS_PER_SECOND // cooldown_micros + 1)
        )
        last_index = aggregate(
            sequence(lit(1), max_steps),
            first_index,
            lambda index, _: when(
                next_indices[index] < alert_count, next_indices[index]
            ).otherwise(index),
        )
        end_state = _build_state(starts[last_index], alert_count - 1 - last_index)
        return struct(starts[first_index].alias("opener"), end_state.alias("night"))

    def append_next_state(states: Column, day: Column) -> Column:
        state = element_at(states, -1)
        eligible_outcomes = F.filter(
            day.outcomes,
            lambda outcome: _should_notify(state, outcome.opener, cooldown_micros),
        )
        suppressed_state = _build_state(state.notified, state.suppressed + day.alerts)
        return array_append(
            states, coalesce(get(eligible_outcomes, 0).night, suppressed_state)
        )

    next_indices_expr = transform(
        starts,
        lambda alert_time: _count_less_than(starts, alert_time + cooldown_micros),
    )
    # Any cooldown already in progress ends within `cooldown_micros` of the day's first alert.
    outcomes = transform(
        sequence(lit(0), least(next_indices[0], alert_count - 1)), compute_outcome
    )
    day_summary = struct("day", alert_count.alias("alerts"), outcomes.alias("outcomes"))
    start_states = aggregate("days", array("stored"), append_next_state)
    return (
        # Using a generator stops the optimizer from inlining and recomputing `jumps` at each use.
        daily_alerts.withColumn("jumps", explode(array(next_indices_expr)))
        .groupBy(*_SERIES_KEYS, "stored")
        .agg(sort_array(collect_list(day_summary)).alias("days"))
        .select(*_SERIES_KEYS, "days.day", start_states.alias("morning"))
        .select(*_SERIES_KEYS, inline(arrays_zip("day", "morning")))
    )


def _count_less_than(sorted_array: Column, limit: Column) -> Column:
    """Count the values in `sorted_array` that are less than `limit`, using binary search."""

    def refine_count(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < limit, candidate).otherwise(
            count
        )

    bits = sequence(ceil(log2(size(sorted_array))).cast("int"), lit(0))
    return aggregate(bits, lit(0), refine_count)


def _get_latest_cooldowns(cooldowns: DataFrame) -> DataFrame:
    latest = F.max(struct("seen", "notified", "suppressed")).alias("latest")
    return (
        cooldowns.groupBy(*_SERIES_KEYS).agg(latest).select(*_SERIES_KEYS, "latest.*")
    )
