"""Profile payload fields and types to detect schema drift that the fixed schema masks as nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    explode,
    regexp_replace,
    reverse,
    try_validate_utf8,
    when,
)

from bandwatch.functions.json_values import (
    STRING_PATTERN,
    VALID_STRING_CONTENT_PATTERN,
    extract_members,
)
from bandwatch.functions.times import utc_date

# Capture groups mark the parts of each token that are kept in the normalized payload.
_TOKEN_PATTERNS = (
    rf"({STRING_PATTERN}\s*+:)",
    f'("){VALID_STRING_CONTENT_PATTERN}(")',
    f"({STRING_PATTERN})",
    r"([1-9])\d++",
)


def profile_field_types(records: DataFrame) -> DataFrame:
    """Count records by arrival date, top-level payload field and JSON type.

    Payloads are grouped by normalized form (`skeleton`) first, so only the distinct forms are
    parsed. For duplicate fields, the last occurrence is used. Field names have no length limit.
    """
    payload = try_validate_utf8(col("record_value").cast("string"))
    payload_counts = records.groupBy(
        utc_date("arrived_at").alias("arrival_date"),
        _normalize_payload(payload).alias("skeleton"),
    ).agg(count("*").alias("records"), F.min("arrived_at").alias("first_seen"))

    last_member = col("members")[array_position("members.key", col("field_name")) - 1]
    return (
        payload_counts.withColumn("members", reverse(extract_members(col("skeleton"))))
        .withColumn("field_name", explode(array_distinct("members.key")))
        .groupBy(
            "arrival_date",
            "field_name",
            _infer_json_type(last_member["value"]).alias("json_kind"),
        )
        .agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"))
    )


def _normalize_payload(payload: Column) -> Column:
    """Normalize `payload` by emptying string values and truncating numbers.

    This preserves JSON validity, field names and types, while mapping most payloads to the same
    normalized form.
    """
    return regexp_replace(payload, "|".join(_TOKEN_PATTERNS), "$1$2$3$4$5")


def _infer_json_type(value: Column) -> Column:
    """Infer a value's JSON type from its text in a normalized payload."""
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.rlike("[.eE]"), "fraction")
        .otherwise("integer")
    )
