"""Integer parsing for dirty feeds, safe division and null-safe threshold checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_substr,
    rpad,
    substr,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

# Accepted numeric formats: ASCII digits with optional sign, decimal point, exponent and padding.
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]{1,18} *+\z"
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

_MAX_LONG_DIGITS = 19


def is_number(text: Column) -> Column:
    """Return whether the text is a decimal number. Rejects ``NaN``, ``inf`` and ``1,050``."""
    return text.rlike(_DECIMAL_PATTERN)


def whole_part(text: Column) -> Column:
    """Truncate a numeric string toward zero, returning null if it is invalid or overflows a long.

    Truncation operates on the digit string. Casting to a double or decimal first would round a
    value such as 0.99999999999999999999 up to 1.
    """

    def truncate(number: Column) -> Column:
        digits, point_position = _parse_decimal_parts(number)
        sign = when(number.rlike("^ *-"), "-0").otherwise("0")
        return concat(sign, rpad(digits, point_position, "0")).try_cast("long")

    # Few values need truncation. Spark skips codegen for lambdas, so using transform keeps the
    # generated code for rows with many measures small enough for the JVM to compile.
    slow_path = transform(array(text), truncate)[0]
    return when(text.rlike(_INTEGER_PATTERN), text.cast("long")).when(
        is_number(text), slow_path
    )


def has_fraction(text: Column) -> Column:
    """Return whether a valid numeric string has a nonzero fractional part."""
    digits, point_position = _parse_decimal_parts(text)
    return substr(digits, point_position + 1).rlike("[1-9]")


def _parse_decimal_parts(text: Column) -> tuple[Column, Column]:
    """Return the mantissa digits and the decimal point position after applying the exponent."""
    mantissa = regexp_extract(text, r"[0-9.]+", 0)
    exponent = regexp_substr(text, lit(r"(?<=[eE])[+-]?[0-9]+")).cast("double")
    point_position = length(substring_index(mantissa, ".", 1)) + zeroifnull(exponent)
    clamped_position = greatest(
        lit(0), least(point_position, length(text) + _MAX_LONG_DIGITS)
    )
    return translate(mantissa, ".", ""), clamped_position.cast("int")


def whole_amount(value: Column, limit: float = 1e12) -> Column:
    """Truncate a number toward zero, returning 0 for null, NaN or ``abs(value) >= limit``."""
    return when(F.abs(value) < limit, value.cast("long")).otherwise(0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without clamping, returning null for a zero denominator and 0.0 instead of -0.0."""
    return try_divide(numerator, denominator) + 0.0


def meets_threshold(value: Column, threshold: float) -> Column:
    """Return ``value >= threshold``, or false if the value is null."""
    return coalesce(value >= threshold, lit(False))
