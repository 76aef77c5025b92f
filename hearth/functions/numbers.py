"""Number parsing and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Anything else (empty, '--', 'NaN', '1d') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def to_double(text: Column) -> Column:
    """Text to double; null unless the text is a finite plain number."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def to_int(text: Column) -> Column:
    """Text to int; null unless it is a finite whole number in int range."""
    value = to_double(text)
    return F.when(
        (value == F.floor(value)) & value.between(_INT_MIN, _INT_MAX),
        value.cast("int"),
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null on a zero or null divisor."""
    return F.try_divide(numerator, denominator)
