"""Fallback validation for the few request bodies that Spark's JSON parser cannot parse exactly.

Spark reads numbers with an exponent or more than 38 digits as doubles, and rejects very large
bodies, strings, field names and numbers. This parser keeps each number as text and has no size
limits. It only rejects nesting several thousand levels deep, as the JSON standard allows.
"""

import json
import re
import sys
from collections.abc import Mapping
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INTEGER_BITS = {IntegerType(): 32, LongType(): 64}


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json_body(body: str) -> object:
    """Parse a JSON body, keeping numeric literals as ``bytes``. Return ``None`` if malformed."""
    try:
        return json.loads(
            body,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_json_constant,
        )
    except (ValueError, RecursionError):
        return None


def _as_integer(value: object, bits: int) -> int | None:
    if isinstance(value, bytes):
        value = value.decode()
    elif not (isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value)):
        return None
    try:
        number = Decimal(value)
    except InvalidOperation:
        # The exponent has about twenty digits, so only zero can be an in-range integer.
        return 0 if re.match("-?[0.]+[eE]", value) else None
    is_in_range = -(1 << bits - 1) <= number < 1 << bits - 1
    return int(number) if is_in_range and number == number.to_integral_value() else None


def _as_text(value: object) -> str | None:
    # Replace unpaired surrogates with "?" to match Spark.
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _judge(element: object, bits_by_field: Mapping[str, int | None]) -> dict:
    if not isinstance(element, dict):
        return {"faults": [("", "not_object")]}
    typed_values = {
        name: (
            _as_integer(element.get(name), bits)
            if bits
            else _as_text(element.get(name))
        )
        for name, bits in bits_by_field.items()
    }
    errors = [
        (name, "bad_value" if name in element else "missing")
        for name, value in typed_values.items()
        if value is None
    ]
    return {**typed_values, "faults": errors}


def validate_json_array_exact(body: Column, fields: StructType) -> Column:
    """Parse each array element into typed ``fields`` and its validation errors (``faults``).

    Return null if ``body`` is not a JSON array.
    """
    error_schema = StructType.fromDDL(
        "faults array<struct<field_name: string, problem: string>>"
    )
    result_type = ArrayType(StructType([*fields, *error_schema]))
    arrow_type = to_arrow_type(result_type)
    bits_by_field = {field.name: _INTEGER_BITS.get(field.dataType) for field in fields}

    def validate_body(text: str | None) -> list[dict] | None:
        elements = text and _parse_json_body(text)
        return (
            [_judge(element, bits_by_field) for element in elements]
            if isinstance(elements, list)
            else None
        )

    @arrow_udf(result_type)
    def validate_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(map(validate_body, bodies.to_pylist()), arrow_type)

    return validate_bodies(body)
