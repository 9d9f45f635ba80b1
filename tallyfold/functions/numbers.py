"""Validation and conversion of numeric text tokens.

A token is a number only when it is a plain decimal: optional sign, digits
with an optional fraction (or a fraction alone).  Words such as ``NA``,
``nan``, ``n/a``, ``?``, empty tokens and ``1.2.3`` are rejected, and a token
whose value overflows a double is rejected as not finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, integer part and/or fraction, no exponent;
# \z anchors at the very end, so a trailing carriage return does not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A positive integer written with digits only.
DIGITS_PATTERN = r"^[0-9]+\z"

_LIMIT = 1.7976931348623157e308


def is_finite_number(col: Column) -> Column:
    """True when the token is a decimal number whose double value is finite."""
    value = (col).try_cast("double")
    return col.rlike(DECIMAL_PATTERN) & value.isNotNull() & (F.abs(value) <= F.lit(_LIMIT))


def all_finite_numbers(tokens: Column) -> Column:
    """True when every element of an array of tokens is a finite decimal."""
    return F.forall(tokens, is_finite_number)


def to_doubles(tokens: Column) -> Column:
    """Cast an array of validated tokens to array<double>."""
    return F.transform(tokens, lambda t: (t).try_cast("double"))


def strip_line(col: Column) -> Column:
    """Remove one trailing carriage return, then surrounding spaces."""
    return F.trim(F.regexp_replace(col, r"\r\z", ""))


def drop_carriage_return(col: Column) -> Column:
    """Remove one trailing carriage return only."""
    return F.regexp_replace(col, r"\r\z", "")
