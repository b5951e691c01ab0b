"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# A device clock restarts from 1970 after a reset. No sensor predates this cutoff.
MIN_PLAUSIBLE_DATE = date(2000, 1, 1)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned period that contains `timestamp`."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at which `day` begins in UTC."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def is_plausible_time(timestamp_col: str) -> Column:
    """Check whether `timestamp_col` is on or after `MIN_PLAUSIBLE_DATE`. Null input yields null."""
    return col(timestamp_col) >= utc_midnight(MIN_PLAUSIBLE_DATE)


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
