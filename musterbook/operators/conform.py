"""Conform rows of raw cells to the 16 typed staging columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from musterbook.functions.numbers import (
    parse_count,
    as_percent,
    extract_leading_decimal,
    extract_leading_integer,
    parse_int_lenient,
    parse_percent,
)
from musterbook.functions.text import Case, first_segment, fold_case
from musterbook.model import COUNT_FIELDS, PERCENT_FIELDS, STAGING_FIELDS
from musterbook.operators.aliases import DEFAULT_ALIASES, Aliases, resolve_aliases

# Case normalization for staged text fields. City is handled separately and truncated at its first slash.
STAGING_CASE_RULES: dict[str, Case] = {
    "factory_name": "keep",
    "factory_type": "upper",
    "product_type": "lower",
    "brand": "upper",
    "event": "lower",
    "supplier_group": "upper",
    "address": "lower",
    "state": "lower",
    "postal_code": "keep",
    "country_region": "upper",
    "region": "upper",
}


def _clean_raw_field(field: str) -> Column:
    if field in COUNT_FIELDS:
        return parse_count(col(f"number_{field}"))
    if field in PERCENT_FIELDS:
        return as_percent(col(f"number_{field}"))
    return clean_cell(field, f"raw_{field}")


def clean_cell(field: str, cell: Column | str) -> Column:
    """Apply a field's cleaning rules to a cell, whether or not alias resolution selects that cell."""
    if field in COUNT_FIELDS:
        return parse_int_lenient(cell)
    if field in PERCENT_FIELDS:
        return parse_percent(cell)
    return (
        first_segment(cell)
        if field == "city"
        else fold_case(cell, STAGING_CASE_RULES[field])
    )


def conform_with_sources(
    df: DataFrame, aliases: Aliases = DEFAULT_ALIASES
) -> DataFrame:
    """Add the staging columns derived from ``cells``, along with their source values.

    ``raw_<field>`` is the matched cell value, and ``number_<field>`` is the numeric string extracted
    from it. Together they distinguish missing, unparseable and out-of-range values.
    """
    raw_df = resolve_aliases(
        df, {f"raw_{field}": aliases.get(field, ()) for field in STAGING_FIELDS}
    )
    numbers = {
        f"number_{field}": extract_leading_integer(f"raw_{field}")
        for field in COUNT_FIELDS
    }
    numbers |= {
        f"number_{field}": extract_leading_decimal(f"raw_{field}")
        for field in PERCENT_FIELDS
    }
    return raw_df.withColumns(numbers).withColumns(
        {field: _clean_raw_field(field) for field in STAGING_FIELDS}
    )


def conform_rows(df: DataFrame, aliases: Aliases = DEFAULT_ALIASES) -> DataFrame:
    """Replace ``cells`` with the staging columns.

    Unknown headers are ignored. A field is null if no cell matches, or if a numeric field's value is
    unparseable or out of range. Invalid values do not fall back to the next alias.
    """
    passthrough_columns = [column for column in df.columns if column != "cells"]
    return conform_with_sources(df, aliases).select(
        *passthrough_columns, *STAGING_FIELDS
    )
