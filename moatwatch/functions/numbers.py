"""Exact integer arithmetic that avoids floating-point precision loss and 64-bit overflow."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def to_wide_decimal(number: Column) -> Column:
    """Cast an integer to a 38-digit decimal so that multiplying two of them cannot overflow."""
    return number.cast("decimal(38,0)")


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round down to a multiple of ``step``, towards negative infinity."""
    return number - pmod(number, lit(step))


def pack_sort_key(major: Column, minor: Column) -> Column:
    """Pack an 18-digit and a 64-bit integer into one decimal that sorts like ``(major, minor)``.

    ``min`` over a decimal can use a hash aggregate, whereas a struct forces a sort aggregate.
    """
    return major.cast("decimal(18,0)") * lit(Decimal(2**64)) + minor
