"""Parse the JSON object in `record_value` into typed columns.

Parsing dominates the cost of every job that reads a log, and nearly all records in a topic come
from one serializer. Records that match the topic's expected layout take a much cheaper fast path:
a single regex check followed by substring extraction. All others fall back to Spark's JSON parser.
"""

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    ltrim,
    replace,
    struct,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    when,
)

from bandwatch.functions import json_values
from bandwatch.functions.parsing import epoch_instant, iso_instant


class FieldType(NamedTuple):
    """A field's data type, with the regex `pattern` for its expected serialized format.

    `cut` parses that format from the start of a string. `convert` parses any format from a VARIANT.
    """

    pattern: str
    cut: Callable[[Column], Column]
    convert: Callable[[Column], Column]


class Field(NamedTuple):
    """A JSON field parsed as `kind`. The output column is named `alias` if set, else `name`."""

    name: str
    kind: FieldType
    alias: str | None = None

    @property
    def column(self) -> str:
        return self.alias or self.name


def _before_comma(text: Column) -> Column:
    return substring_index(text, ",", 1)


def _extract_quoted(text: Column) -> Column:
    return substr(substring_index(text, '"', 2), lit(2))


def _unescape_quoted(text: Column) -> Column:
    # JSON strings cannot contain raw newlines, so a newline is a safe placeholder for escaped quotes.
    masked = replace(text, lit('\\"'), lit("\n"))
    return replace(_extract_quoted(masked), lit("\n"), lit('"'))


# Possessive quantifiers prevent regex stack overflows on long values.
_SMALL_INTEGER_PATTERN = r"-?+(?:[1-9]\d{0,8}+|0)"
# Common characters that need no escaping. A negated character class is ten times slower in Java.
_PLAIN_TEXT_PATTERN = r"[ !#-\[\]-\ud7ff]*+"

INTEGER = FieldType(
    pattern=_SMALL_INTEGER_PATTERN,
    cut=lambda text: _before_comma(text).cast("int"),
    convert=json_values.as_integer,
)
DOUBLE = FieldType(
    pattern=rf"{_SMALL_INTEGER_PATTERN}\.\d++",
    cut=lambda text: _before_comma(text).cast("double"),
    convert=json_values.as_double,
)
DIGITS = FieldType(
    pattern=r'"\d++"', cut=_extract_quoted, convert=json_values.as_string
)
TEXT = FieldType(
    pattern=rf'"{_PLAIN_TEXT_PATTERN}(?:\\"{_PLAIN_TEXT_PATTERN})*+"',
    cut=_unescape_quoted,
    convert=json_values.as_string,
)
EPOCH_TIME = FieldType(
    pattern=r"[1-9]\d{9}(?:\.\d++)?+",
    cut=lambda text: timestamp_seconds(substring(text, 1, 10).cast("bigint")),
    convert=epoch_instant,
)
ISO_TIME = FieldType(
    pattern=r'"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d++(?:Z|[+-]\d\d:\d\d)"',
    cut=lambda text: _extract_quoted(text).try_cast("timestamp"),
    convert=iso_instant,
)


def decode_fields(
    records: DataFrame, layout: tuple[Field, ...], fields: tuple[Field, ...]
) -> DataFrame:
    """Add `is_object` and a column for each of `fields`, using `layout` for the fast path.

    `is_object` indicates whether the value is a complete UTF-8 JSON object. When it is false,
    every field is null.
    """
    # The explode blocks predicate pushdown. Without it, every downstream filter on a decoded
    # column would get its own copy of the parsing expression.
    return (
        records.withColumn("_payload", _parse_payload(layout, fields))
        .withColumn("_payload", explode(array("_payload")))
        .select(
            *records.columns, isnotnull("_payload").alias("is_object"), "_payload.*"
        )
    )


@functools.cache
def _parse_payload(layout: tuple[Field, ...], fields: tuple[Field, ...]) -> Column:
    """Parse `record_value` into a struct of `fields`, or null if it is not a JSON object."""
    text = col("record_value").cast("string")
    layout_pattern = ", ?+".join(
        f'"{field.name}": ?+{field.kind.pattern}' for field in layout
    )

    def extract_field(field: Field) -> Column:
        after_key = ltrim(substring_index(text, f'"{field.name}":', -1))
        return field.kind.cut(after_key).alias(field.column)

    def convert_fields(values: Column) -> Column:
        return struct(*(f.kind.convert(values[f.name]).alias(f.column) for f in fields))

    matches_layout = text.rlike(rf"\A\{{{layout_pattern}\}}\z")
    fallback = json_values.parse_object(
        text, sorted({field.name for field in fields}), convert_fields
    )
    return when(matches_layout, struct(*map(extract_field, fields))).otherwise(fallback)
