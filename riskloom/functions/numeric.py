"""Numeric helpers that represent missing or undefined values as null instead of NaN or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, try_divide, when

# Matches a whole string as a decimal number with optional sign, fraction and exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null if the result is undefined or infinite."""
    return finite_or_null(try_divide(numerator, denominator))


def sum_finite(value: Column) -> Column:
    """Aggregate function: sum the finite values, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def to_float32(value: Column) -> Column:
    return value.cast("float")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability. Extreme margins saturate to exactly 0 or 1."""
    return 1 / (1 + exp(-margin))


def is_decimal_literal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)
