"""Detect values that exceed the warehouse's column limits.

Each row's findings are encoded as an integer bitmask with one bit per check, so they are cheap to
carry through a load and can be counted and combined with standard aggregates.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from musterbook.functions.numbers import overflows_int32
from musterbook.model import (
    COUNT_FIELDS,
    INT_MAX,
    INT_MIN,
    LOCATION,
    MAX_LENGTH,
    MEASURES,
    PERCENT_FIELDS,
    PRODUCT,
    STAGING_LOCATION_KEY,
)
from musterbook.operators.frames import all_not_null

NUMBER_FIELDS = (*COUNT_FIELDS, *PERCENT_FIELDS)

# All checks as (field, problem) pairs, in bit order.
CHECKS = (
    *((field, "out_of_range") for field in NUMBER_FIELDS),
    *((field, "too_long") for field in (*PRODUCT.key, *STAGING_LOCATION_KEY)),
    *((measure, "sum_overflow") for measure in MEASURES),
)


def _encode_findings(problem: str, failure_conditions: Mapping[str, Column]) -> Column:
    bits = (
        when(condition, 1 << CHECKS.index((field, problem))).otherwise(0)
        for field, condition in failure_conditions.items()
    )
    return reduce(lambda left, right: left + right, bits)


def range_findings() -> Column:
    """Flag extracted numbers that are out of range for their column. Expects ``conform_with_sources`` output."""
    out_of_range = {
        field: expr(f"number_{field} IS NOT NULL AND {field} IS NULL")
        for field in NUMBER_FIELDS
    }
    return _encode_findings("out_of_range", out_of_range)


def length_findings() -> Column:
    """Flag canonical keys that are too long. Incomplete locations are never stored, so they are not checked."""

    def is_too_long(column: str) -> Column:
        return expr(f"length({column}) > {MAX_LENGTH[column]}")

    product_mask = _encode_findings(
        "too_long", {"product_type": is_too_long("product_type")}
    )
    location_mask = _encode_findings(
        "too_long", dict(zip(STAGING_LOCATION_KEY, map(is_too_long, LOCATION.key)))
    )
    return product_mask + when(all_not_null(LOCATION.key), location_mask).otherwise(0)


def overflow_findings() -> Column:
    """Flag summed measures that overflow a signed 32-bit integer."""
    return _encode_findings(
        "sum_overflow", {measure: overflows_int32(col(measure)) for measure in MEASURES}
    )


def decode_findings(bitmask_column: str) -> Column:
    """Decode a findings bitmask column into an array of ``struct(field_name, problem)``."""
    checks = ", ".join(
        f"named_struct('field_name', '{field}', 'problem', '{problem}')"
        for field, problem in CHECKS
    )
    return expr(
        f"filter(array({checks}), (_check, _bit) -> getbit({bitmask_column}, _bit) = 1)"
    )


def explain_finding() -> Column:
    """Build an error message for the report's sender from each row's ``field_name`` and ``problem``."""

    def format_message(field: str, problem: str) -> str:
        if problem == "too_long":
            return f"{field} has more than {MAX_LENGTH[field.removesuffix('_region')]} characters."
        if problem == "sum_overflow":
            return f"The rows for this factory, site and product add up to a {field} beyond 32 bits."
        min_value, max_value = (
            (INT_MIN, INT_MAX) if field in COUNT_FIELDS else (-999.99, 999.99)
        )
        return f"{field} must lie from {min_value} to {max_value}."

    cases = " ".join(
        f"WHEN '{field} {problem}' THEN '{format_message(field, problem)}'"
        for field, problem in CHECKS
    )
    return expr(f"CASE concat(field_name, ' ', problem) {cases} END")


def describe_findings(bitmask: int) -> str:
    """Format a findings bitmask as text for error messages."""
    failed_checks = (
        f"{field}: {problem}"
        for bit, (field, problem) in enumerate(CHECKS)
        if bitmask >> bit & 1
    )
    return ", ".join(failed_checks)
