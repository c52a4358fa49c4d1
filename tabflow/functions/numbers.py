"""Numeric parsing and safe arithmetic that never raises on invalid values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, try_divide, var_pop, when

from tabflow.functions.text import strip

# Spark's cast also accepts '1d', '0x1p3', 'inf' and 'nan', so strings are validated against this pattern first.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign and exponent as a double, or return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_float(cell: Column) -> Column:
    """Parse a manually entered number, ignoring surrounding whitespace and accepting a decimal comma."""
    return parse_decimal(replace(strip(cell), lit(","), lit(".")))


def parse_int(cell: Column) -> Column:
    """Trim and parse a decimal, truncating toward zero. Return null for invalid input or 32-bit overflow."""
    return parse_decimal(strip(cell)).try_cast("int")


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse a string of 1 to `max_digits` ASCII digits as a bigint, or return null for any other input."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clamp a value to the optional bounds. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(value: Column, total: Column) -> Column:
    """Return `value` as a percentage of `total`, or null if the total is zero."""
    return try_divide(value * 100.0, total)


def variance_or_null(value: Column) -> Column:
    """Aggregate to the population variance, or to null if all values are equal.

    Merging partial variances can yield floating-point error instead of zero, so min and max are compared instead.
    """
    return when(F.min(value) < F.max(value), var_pop(value))
