"""Strict numeric parsing and floating-point tolerance around zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on addition order, so values within this tolerance count as zero.
ZERO_TOLERANCE = 1e-9

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_positive(value: Column) -> Column:
    """Return whether a value is positive beyond the floating-point tolerance."""
    return value > ZERO_TOLERANCE


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0.0."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
