"""Strict numeric parsing. Malformed input yields null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

# Strings up to this length cannot be a hexadecimal float ("0x1p0") or overflow ("1e999").
_SHORT_DECIMAL_BYTES = 4


def is_finite(number: Column) -> Column:
    """Return true for finite numbers and false for NaN, infinity and null."""
    return F.coalesce(F.abs(number.cast("double")) < math.inf, F.lit(False))


def whole_number(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint, ignoring surrounding whitespace."""
    return F.when(
        _starts_and_ends_with_digit(text) | text.rlike(_INTEGER_PATTERN),
        text.try_cast("bigint"),
    )


def finite_number(text: Column) -> Column:
    """Parse a finite double. Like `whole_number`, but allows a decimal point and an exponent."""
    number = text.try_cast("double")
    can_skip_regex = (
        F.octet_length(text) <= _SHORT_DECIMAL_BYTES
    ) & _starts_and_ends_with_digit(text)
    return F.when(
        can_skip_regex | (text.rlike(_DECIMAL_PATTERN) & is_finite(number)), number
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def _starts_and_ends_with_digit(text: Column) -> Column:
    """Check whether the first and last characters are ASCII digits.

    Spark's casts are lenient only at the ends of a value, so these can skip the expensive regex.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return (text >= "0") & (text < ":") & (last_byte >= b"0") & (last_byte <= b"9")
