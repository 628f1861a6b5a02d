"""Exact ratios of integer columns.

Floating-point division turns 23/160 into 14.37 % instead of 14.38 %, and decimal division causes
double rounding. These functions use integer arithmetic to avoid both problems.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, nullifzero, try_mod, when

_DIGIT_BLOCK = 10**18


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer column to ``decimal(38,0)`` to avoid overflow in sums and products."""
    column = col(value) if isinstance(value, str) else value
    return column.cast("decimal(38,0)")


def _safe_integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, nullifzero(divisor))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as ``decimal(18,2)``, rounded half away from zero.

    Both arguments must be integers and the denominator non-negative. A zero denominator gives null.
    """
    dividend = to_wide_decimal(numerator)
    divisor = to_wide_decimal(denominator)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    hundredths = _safe_integer_divide(dividend * 200 + rounding_offset, divisor * 2)
    return (hundredths * Decimal("0.01")).cast("decimal(18,2)")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(to_wide_decimal(part) * 100, total)


def ratio_sort_keys(numerator: Column | str, denominator: Column | str) -> list[Column]:
    """Return sort keys that order rows by the unrounded ratio, ascending.

    The keys hold the integer part and the first 36 decimal places, enough to distinguish any two
    different ratios with denominators below 10^18. Sorting by a double would introduce false ties.
    """
    remainder = to_wide_decimal(numerator)
    divisor = to_wide_decimal(denominator)
    keys = []
    for _ in range(3):
        keys.append(_safe_integer_divide(remainder, divisor))
        remainder = try_mod(remainder, divisor) * _DIGIT_BLOCK
    return keys
