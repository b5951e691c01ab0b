"""Parse IDs, integers and timestamps from untrusted input. Bad input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    try_parse_json,
    when,
)

from bandwatch.functions.json_values import as_number, as_string

# The first and last second of the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"
_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def sensor_id(record_key: Column) -> Column:
    """Extract the integer sensor ID from a record key such as `"100001"`. Each quote is optional."""
    digits = regexp_extract(
        record_key.cast("string"), r'\A"?\s*+([+-]?\d++)\s*+"?\z', 1
    )
    return nullif(digits, lit("")).try_cast("int")


def parse_strict_int(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 32-bit integer."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("int"))


def epoch_instant(value: Column) -> Column:
    """Parse epoch seconds from a JSON number or numeric string, truncating to whole seconds.

    Timestamps outside the years 1 to 9999 yield null. Otherwise a single sensor reporting epoch
    milliseconds would advance the watermark past every valid reading.
    """
    text = as_string(value)
    number = when(text.rlike(_JSON_NUMBER_PATTERN), try_parse_json(text)).otherwise(
        value
    )
    seconds = as_number(number, "bigint")
    return when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        timestamp_seconds(seconds),
    )


def iso_instant(value: Column) -> Column:
    """Parse a JSON string as an ISO 8601 timestamp with `Z` or an offset. Seconds are optional."""
    text = regexp_replace(
        as_string(value),
        rf"\A({_ISO_MINUTE_PATTERN})({_ISO_ZONE_PATTERN})\z",
        "$1:00$2",
    )
    is_well_formed = text.rlike(
        rf"\A{_ISO_MINUTE_PATTERN}:\d\d(?:\.\d+)?{_ISO_ZONE_PATTERN}\z"
    )
    return when(is_well_formed, text.try_cast("timestamp"))
