"""Numeric parsing and formatting expressions. None of them raises an error, with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    substring_index,
    transform,
    when,
)

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Differences below this threshold are treated as floating-point rounding error.
TOLERANCE = 1e-6

# Decimal strings with up to this many significant digits round-trip through a double. Two more digits
# are always enough to identify a double uniquely.
_SAFE_DIGITS = 15


def is_finite(value: Column | str) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def zero_if_tiny(value: Column) -> Column:
    return when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)


def double_to_long(value: Column) -> Column:
    """Truncate a double toward zero, returning null if it overflows a long."""
    return when(value < 2.0**63, value.try_cast("long"))


def decimal_text_to_long(text: Column) -> Column:
    """Truncate a decimal string toward zero without precision loss, returning null if it overflows a long."""
    magnitude = F.abs(text.try_cast("double"))
    return coalesce(
        text.try_cast("long"),
        when(
            ~(text.contains("e") | text.contains("E")),
            substring_index(text, ".", 1).try_cast("long"),
        ),
        # Check the magnitude first so that extreme exponents never reach the decimal parser.
        when(magnitude < 1, 0).when(
            magnitude < 1e19, text.try_cast("decimal(38,19)").try_cast("long")
        ),
    )


def format_plain_decimal(value: Column) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    text = value.cast("string")
    return when(text.contains("E"), _format_without_exponent(value)).otherwise(text)


def format_fixed_decimal(value: Column, places: int) -> Column:
    """Format a double's shortest decimal form to ``places`` places, rounding half away from zero. Zero is unsigned."""
    return (
        when(
            F.abs(value) < 10.0**_SAFE_DIGITS,
            value.try_cast(f"decimal({_SAFE_DIGITS + 1 + places},{places})").cast(
                "string"
            ),
        )
        .when(
            is_finite(value),
            concat(_format_without_exponent(value), lit("0" * (places - 1))),
        )
        .otherwise(value.cast("string"))
    )


def _format_without_exponent(value: Column) -> Column:
    """Format a double in plain decimal notation.

    The JVM prints some large doubles with more digits than they need, so shorter forms are tried first.
    """

    def format_magnitude(magnitude: Column) -> Column:
        def first_lossless(forms: list[Column]) -> Column:
            return coalesce(
                *[when(form.try_cast("double") == magnitude, form) for form in forms]
            )

        # format_string is inexact for large integers, so round those directly as decimals.
        as_decimal = magnitude.try_cast("long").cast("decimal(20,0)")
        integer = first_lossless(
            [F.round(as_decimal, -zeros).cast("string") for zeros in range(4, -1, -1)]
        )
        scientific = first_lossless(
            [format_string(f"%.{_SAFE_DIGITS - 1 + i}e", magnitude) for i in range(3)]
        )
        plain = transform(array(scientific), _expand_scientific_notation)[0]
        return when(
            (magnitude >= 2.0**53) & (magnitude < 2.0**63), concat(integer, lit(".0"))
        ).otherwise(plain)

    # Wrapping this rarely used branch in a higher-order function keeps it out of the generated code.
    return concat(
        when(value < 0, "-").otherwise(""),
        transform(array(F.abs(value)), format_magnitude)[0],
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert ``1.2500e-04`` to ``0.000125`` and ``1.2500e+03`` to ``1250.0``."""
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    exponent = substring_index(scientific, "e", -1).cast("int")
    padded = concat(digits, repeat(lit("0"), exponent + 2 - length(digits)))
    return when(
        exponent < 0, concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    ).otherwise(overlay(padded, lit("."), exponent + 2, 0))
