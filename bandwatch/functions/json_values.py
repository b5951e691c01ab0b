"""Strict parsing of JSON objects with Spark's parser.

Fields are parsed as VARIANT, which distinguishes `25`, `25.0` and `"25"`. A type mismatch
therefore nulls only the affected field. For duplicate keys, the last value is used.
"""

import math
import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    concat_ws,
    expr,
    format_string,
    from_json,
    is_valid_utf8,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

# Spark's parser rejects the entire document if any value exceeds these limits.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)
# Match a possibly unterminated JSON string, and valid string content. Neither recurses on long input.
STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"?+'
VALID_STRING_CONTENT_PATTERN = (
    r'(?:[ !#-\[\]-\x{10ffff}]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
)

_STRICT_PARSER_OPTIONS = UNLIMITED_PARSER_OPTIONS | {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_object(text: Column) -> Column:
    """Check whether `text` is valid UTF-8 and exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the text is parsed as
    the first element of an array whose second element must be a sentinel no producer can predict.
    """
    sentinel = f"m{secrets.token_hex(4)}"
    wrapped = concat(
        lit('{"items":['), try_validate_utf8(text), lit(f',{{"{sentinel}":1}}]}}')
    )
    parsed = from_json(
        wrapped,
        f"items ARRAY<STRUCT<{sentinel} INT>>, corrupt STRING",
        _STRICT_PARSER_OPTIONS,
    )
    expected = expr("struct(array(struct(int(NULL)), struct(1)), string(NULL))")
    return parsed.eqNullSafe(expected)


def parse_object(
    text: Column, field_names: Iterable[str], extract_fn: Callable[[Column], Column]
) -> Column:
    """Parse the top-level `field_names` into a struct and apply `extract_fn` to it.

    Return null if `text` fails `is_object`.
    """
    schema = ", ".join(
        [*(f"`{name}` VARIANT" for name in field_names), "corrupt STRING"]
    )

    def extract_if_valid(text: Column, fields: Column) -> Column:
        # Skip the validation parse if the first one succeeded and ended at the only closing brace.
        is_flat = text.rlike(r"\A\{[^}]*+\}\z")
        return when(
            (fields["corrupt"].isNull() & is_flat) | is_object(text), extract_fn(fields)
        )

    def parse_fields(text: Column) -> Column:
        # Bind the struct to a lambda variable so it is parsed once, however many fields are read.
        fields = array(from_json(text, schema, _STRICT_PARSER_OPTIONS))
        return transform(fields, lambda fields: extract_if_valid(text, fields))[0]

    # Pre-filter because failed parses are slow, and most malformed values have no closing brace.
    is_candidate = text.contains("}") & is_valid_utf8(text)
    return when(is_candidate, transform(array(_sanitize_json(text)), parse_fields)[0])


def _sanitize_json(text: Column) -> Column:
    """Make `text` safe for the parser without changing its validity or its scalar fields.

    The parser rejects very long keys regardless of its options, and overflows the stack on a deeply
    nested VARIANT. Keys over 200 characters are therefore replaced with the empty key, and each
    nested array or object is moved under the empty key, with its original key set to null.
    """
    long_key_pattern = rf'(")(?=(?:[^"\\]|\\.){{201}}){VALID_STRING_CONTENT_PATTERN}("\s*+:)|({STRING_PATTERN})'
    nested_prefix_pattern = rf'\G(?:[^":]++|{STRING_PATTERN}|:(?!\s*+[\[{{]))*+:'
    without_long_keys = regexp_replace(text, long_key_pattern, "$1$2$3")
    sanitized = regexp_replace(without_long_keys, nested_prefix_pattern, '$0null,"":')
    return when(octet_length(text) > 1_000, sanitized).otherwise(text)


def extract_members(text: Column) -> Column:
    """Return each top-level field's `key` and `value` text, or null if `text` fails `is_object`.

    The parser rejects very long keys but accepts long values. Each long key is therefore replaced
    with a placeholder holding its token index, then restored by parsing that token as a value.
    """
    placeholder = f"m{secrets.token_hex(4)}"
    key_pattern = rf'\A"{VALID_STRING_CONTENT_PATTERN}"[ \t\r\n]*+:\z'

    def parse_members(text: Column) -> Column:
        fields = from_json(text, "MAP<STRING, STRING>", UNLIMITED_PARSER_OPTIONS)
        return when(is_object(text), map_entries(fields))

    def replace_long_key(token: Column, index: Column) -> Column:
        is_long_key = (octet_length(token) > 1_000) & token.rlike(key_pattern)
        return when(is_long_key, format_string(f'"{placeholder}%d":', index)).otherwise(
            token
        )

    def parse_tokens(tokens: Column) -> Column:
        def restore_long_key(member: Column) -> Column:
            token = tokens[substring_index(member["key"], placeholder, -1).cast("int")]
            json_array = concat(lit("["), btrim(token, lit(":")), lit("]"))
            long_key = from_json(json_array, "ARRAY<STRING>", UNLIMITED_PARSER_OPTIONS)[
                0
            ]
            key = when(member["key"].startswith(placeholder), long_key).otherwise(
                member["key"]
            )
            return member.withField("key", key)

        return transform(
            parse_members(concat_ws("", transform(tokens, replace_long_key))),
            restore_long_key,
        )

    tokens = regexp_extract_all(text, lit(rf'{STRING_PATTERN}(?:\s*+:)?+|[^"]++'), 0)
    is_short = octet_length(text) <= 1_000
    return when(is_short, parse_members(text)).otherwise(
        transform(array(tokens), parse_tokens)[0]
    )


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for other types."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column, sql_type: str = "int") -> Column:
    """Cast a JSON integer to `sql_type`, returning null on overflow or for other types."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(sql_type))


def as_number(value: Column, sql_type: str) -> Column:
    """Cast a JSON number in any notation to `sql_type`, returning null for other types."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(sql_type)
    )


def as_double(value: Column) -> Column:
    """Cast a JSON number to a finite double, returning null on overflow or for other types."""
    number = as_number(value, "double")
    return when(F.abs(number) < math.inf, number)
