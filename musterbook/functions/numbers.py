"""Lenient number parsing and exact headcount arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    nullif,
    regexp_extract,
    replace,
    when,
    zeroifnull,
)

from musterbook.functions.text import WHITESPACE
from musterbook.model import INT_MAX, INT_MIN, PERCENT_TYPE

# Patterns for the numeric prefix of a cell.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _extract_leading_number(
    cell: Column | str, pattern: str, ignored_chars: str
) -> Column:
    for character in ignored_chars:
        cell = replace(cell, lit(character))
    return nullif(regexp_extract(cell, f"^[{WHITESPACE}]*({pattern})", 1), lit(""))


def extract_leading_integer(cell: Column | str) -> Column:
    """Extract the leading integer as a string, ignoring commas. Return null if there is none."""
    return _extract_leading_number(cell, INTEGER_PATTERN, ",")


def extract_leading_decimal(cell: Column | str) -> Column:
    """Extract the leading number as a string, ignoring commas and percent signs. Return null if there is none."""
    return _extract_leading_number(cell, DECIMAL_PATTERN, ",%")


def parse_count(number: Column) -> Column:
    """Cast an integer string to a 32-bit count, returning null on overflow."""
    return number.try_cast("int")


def as_percent(number: Column) -> Column:
    """Round a numeric string to two decimal places (half away from zero), or return null for magnitudes >= 1000.

    The string is cast directly to decimal, since 1.005 would round down as a double. The double is only
    used to guard against extreme exponents, which make decimal arithmetic fail or take minutes.
    """
    magnitude = F.abs(number.try_cast("double"))
    return (
        when(magnitude < 0.001, "0")
        .when(magnitude <= 1000, number)
        .try_cast(PERCENT_TYPE.simpleString())
    )


def parse_int_lenient(cell: Column | str) -> Column:
    """Parse a worker count: "1,234" -> 1234, "12.9" -> 12, "501-1000" -> 501, "n/a" -> null."""
    return parse_count(extract_leading_integer(cell))


def parse_percent(cell: Column | str) -> Column:
    """Parse a percentage without rescaling: "45%" -> 45.00, "0.45" -> 0.45, "<5%" -> null."""
    return as_percent(extract_leading_decimal(cell))


def pct_to_headcount(
    total: Column, percent: Column, null_as_zero: bool = True
) -> Column:
    """Compute ``percent`` of ``total`` as an exact, unrounded decimal."""
    headcount = total * percent * expr("0.01BD")
    return zeroifnull(headcount) if null_as_zero else headcount


def round_headcount(headcount: Column) -> Column:
    """Round a decimal headcount to an integer (half away from zero)."""
    return F.round(headcount).cast("bigint")


def overflows_int32(number: Column) -> Column:
    """Check whether a number is outside the signed 32-bit range. Return null for null input."""
    return ~number.between(INT_MIN, INT_MAX)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(column))
