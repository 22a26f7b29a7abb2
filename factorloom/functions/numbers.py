"""Strict number parsing and small numeric expressions.

Spark's casts alone are too lenient for input validation: for example, they parse ``4d`` as 4.0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    sqrt,
    try_divide,
    when,
)

# Regex patterns for the accepted number formats.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INFINITY_PATTERN = r"[+-]?(?i:infinity|inf)"
NAN_PATTERN = r"[+-]?(?i:nan)"


def _allow_whitespace(pattern: str) -> str:
    return rf"\A(?U:\s*+)({pattern})(?U:\s*+)\z"


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding whitespace; null if invalid."""
    return regexp_extract(text, _allow_whitespace(INTEGER_PATTERN), 1).try_cast("long")


def parse_double(text: Column) -> Column:
    """Parse a decimal number, infinity or NaN, ignoring surrounding whitespace; null if invalid."""
    parsed = regexp_extract(
        text, _allow_whitespace(f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}"), 1
    ).try_cast("double")
    return coalesce(
        parsed, when(text.rlike(_allow_whitespace(NAN_PATTERN)), float("nan"))
    )


def root_mean(total: str | Column, count: str | Column) -> Column:
    """Return the square root of ``total / count``, or null when the count is 0."""
    return sqrt(try_divide(total, count))


def sum_or_zero(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def floor_power_of_two(count: str) -> Column:
    """Round a count down to a power of two, returning 0 when it is 0 or null."""
    return expr(f"if({count} > 0, shiftleft(1L, length(bin({count})) - 1), 0L)")


def clamped_bin(value: str, bin_width: float, max_bin: int) -> Column:
    """Return the fixed-width bin index of a value, clamped to ``0 .. max_bin``."""
    return expr(f"int(least(greatest({value} / {bin_width}D, 0), {max_bin}))")
