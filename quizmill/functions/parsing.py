"""Strict parsers for client input. Malformed values return null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    lit,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType, StructType

# Day/month/year hour:minute. Numbers may be unpadded, and a one-digit day may be space-padded.
_ANSWER_TIME = (
    r"\A(?: (?=\d/))?(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\s+(\d{1,2}):(\d{1,2})\z"
)
_INTEGER = r"\A[+-]?\d+\z"


def parse_answer_time(text: Column) -> Column:
    """Day-first text such as ``03/07/2025 14:05`` as a wall-clock ``timestamp_ntz``."""
    iso_text = regexp_replace(text, _ANSWER_TIME, "$3-$2-$1 $4:$5:00")
    return when(text.rlike(_ANSWER_TIME), iso_text.try_cast("timestamp_ntz"))


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array as ``array<variant>``; null for non-array or oversized input.

    Spark stops reading after the first JSON value and would accept ``[1] junk``. To detect trailing
    content, the text is parsed as ``[<text>, <its hash>]`` with the hash acting as a sentinel. The
    input was exactly one value if the second element equals the sentinel.
    """
    digest = xxhash64(text)
    pair = try_parse_json(
        concat(lit("["), text, lit(","), digest.cast("string"), lit("]"))
    )

    def extract_elements(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == digest
        return when(is_single_value, try_variant_get(parsed, "$[0]", "array<variant>"))

    # Bind the pair to a lambda variable so it is parsed once despite being referenced twice.
    return transform(array(pair), extract_elements)[0]


def has_rounded_number(elements: Column, schema: StructType) -> Column:
    """Check whether Spark parsed any element's integer field as a double, risking rounding."""
    names = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]

    def has_double_field(element: Column) -> Column:
        values = (try_variant_get(element, f"$.{name}", "variant") for name in names)
        return lit("DOUBLE").isin(*map(schema_of_variant, values))

    return exists(elements, has_double_field)


def json_value(value: Column, data_type: DataType) -> Column:
    """Cast a ``variant`` to a string or integer; null if its JSON type is incompatible.

    A string must be a JSON string. An integer may be a whole number (``2``, ``2.0``) or a string of
    digits. See :func:`has_rounded_number` for the numbers that this cannot validate.
    """
    text = value.try_cast("string")
    if isinstance(data_type, StringType):
        return when(schema_of_variant(value) == "STRING", text)
    return parse_integer(text, data_type)
