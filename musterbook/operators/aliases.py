"""Map inconsistent spreadsheet headers to staging fields.

Each field's aliases are matched in priority order, first against exact headers, then against normalized ones.
If several cells match an alias, only the rightmost is considered. The first non-blank match is used.
Rows are resolved independently, so this step needs no shuffle and supports streaming.
"""

import json
import re
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    min_by,
    reverse,
    struct,
    transform,
    when,
)

from musterbook.functions.text import HEADER_STRIP_PATTERN, has_text, normalize_header

Aliases = Mapping[str, Sequence[str]]

# Accepted headers for each staging field, in priority order.
DEFAULT_ALIASES: Aliases = {
    "factory_name": ("Factory Name", "factory_name", "Factory"),
    "factory_type": ("Factory Type", "factory_type", "Type"),
    "product_type": ("Product Type", "Product Type Type", "product_type", "Product"),
    "brand": ("Brand", "Buyer, Inc. Brand(s)", "Brand(s)", "brand"),
    "event": ("Event", "Events", "event"),
    "supplier_group": ("Supplier Group", "supplier_group", "Supplier"),
    "address": ("Address", "address"),
    "city": ("City", "city"),
    "state": ("State", "state"),
    "postal_code": ("Postal Code", "postal_code", "Zip", "ZIP Code"),
    "country_region": (
        "Country/Region",
        "Country / Region",
        "Country Region",
        "country_region",
        "Country",
        "country",
    ),
    "region": ("Region", "region"),
    "total_workers": ("Total Workers", "total_workers", "Workers Total"),
    "line_workers": ("Line Workers", "line_workers", "Workers Line"),
    "pct_female": ("% Female", "% Female Workers", "pct_female", "Female %", "Female"),
    "pct_migrant": (
        "% Migrant",
        "% Migrant Workers",
        "pct_migrant",
        "Migrant %",
        "Migrant",
    ),
}

# Maximum aliases per field that get an inline lookup expression. The rest share a single array lookup.
MAX_INLINE_LOOKUPS = 8

# A typed null matching the element type of the lookup array.
_NO_MATCH_SQL = "get(_found, -1)"


def load_aliases(settings: DataFrame) -> Aliases:
    """Load aliases from a table of ``alias_id``, ``field_name`` and ``header``. Lower ids take priority."""
    aliases: dict[str, list[str]] = {}
    for _, field, header in sorted(
        settings.select("alias_id", "field_name", "header").collect()
    ):
        aliases.setdefault(field, []).append(header)
    return aliases


def columns_to_cells(wide_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pack the columns of a wide table, such as a CSV file, into a ``cells`` array, except those in ``keep``."""
    cells = [
        struct(
            lit(header).alias("header"),
            col("`" + header.replace("`", "``") + "`").cast("string").alias("value"),
        )
        for header in wide_df.columns
        if header not in keep
    ]
    return wide_df.select(*keep, array(*cells).alias("cells"))


def _text(value: str) -> str:
    """Build a SQL string constant. Hex encoding avoids escaping, regardless of the session's parser settings."""
    return f"string(X'{value.encode().hex()}')"


def _string_array_sql(values: Sequence[str]) -> str:
    """Build a single SQL constant for a string array of any length."""
    return f"from_json({_text(json.dumps(list(values)))}, 'ARRAY<STRING>')"


def _normalized(headers: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            re.sub(HEADER_STRIP_PATTERN, "", header.lower()) for header in headers
        )
    )


def _get_exact_only_headers(aliases: Aliases) -> list[str]:
    """Return aliases that need no normalized lookup because every field they could match lists them exactly."""
    normalized_aliases = {
        field: set(_normalized(headers)) for field, headers in aliases.items()
    }
    return [
        header
        for header in dict.fromkeys(
            chain.from_iterable(
                headers[:MAX_INLINE_LOOKUPS] for headers in aliases.values()
            )
        )
        if all(
            header in aliases[field]
            for field, forms in normalized_aliases.items()
            if _normalized([header])[0] in forms
        )
    ]


def _with_lookup_arrays(
    df: DataFrame, lookup_values: Column, aliases: Aliases
) -> DataFrame:
    """Add reversed arrays of headers and ``lookup_values`` so that lookups return the rightmost matching cell.

    Normalization is the most expensive step, so it is skipped in the common case where a row has only
    exact-only headers.
    """
    exact_only_sql = ", ".join(map(_text, _get_exact_only_headers(aliases))) or "NULL"
    has_other_headers = expr(
        f"exists(cells.header, _header -> _header NOT IN ({exact_only_sql}))"
    )
    exact = reverse("cells.header")
    normalized = when(has_other_headers, transform(exact, normalize_header))
    return df.withColumns(
        {"_exact": exact, "_normalized": normalized, "_found": reverse(lookup_values)}
    )


def _first_match_sql(headers: Sequence[str], header_column: str) -> str:
    """Build SQL that looks up ``headers`` in ``header_column`` and returns the first non-null match."""
    candidates_sql = f"array({', '.join(map(_text, headers))})"
    if len(headers) > MAX_INLINE_LOOKUPS:
        candidates_sql = (
            f"array_intersect({_string_array_sql(headers)}, {header_column})"
        )
    # The lambda also excludes the projection from whole-stage codegen, which would put the
    # lookups for all fields into one method too large for the JVM to compile.
    lookup_sql = f"get(_found, int(array_position({header_column}, _wanted)) - 1)"
    return f"aggregate({candidates_sql}, {_NO_MATCH_SQL}, (_won, _wanted) -> coalesce(_won, {lookup_sql}))"


def _exact_match_sql(headers: Sequence[str]) -> str:
    lookups = [
        f"get(_found, int(array_position(_exact, {_text(header)})) - 1)"
        for header in headers[:MAX_INLINE_LOOKUPS]
    ]
    if remaining_headers := headers[MAX_INLINE_LOOKUPS:]:
        lookups.append(_first_match_sql(remaining_headers, "_exact"))
    return f"coalesce({', '.join(lookups)})" if lookups else _NO_MATCH_SQL


def _any_match_sql(headers: Sequence[str]) -> str:
    """Build SQL that returns the first non-null match, preferring exact matches to normalized ones."""
    if not headers:
        return _NO_MATCH_SQL
    return f"coalesce({_exact_match_sql(headers)}, {_first_match_sql(_normalized(headers), '_normalized')})"


def resolve_aliases(df: DataFrame, aliases: Aliases = DEFAULT_ALIASES) -> DataFrame:
    """Add one column per field with its raw value from ``cells``, or null if there is no match."""
    field_values = {
        field: expr(_any_match_sql(headers)) for field, headers in aliases.items()
    }
    cell_values = transform("cells.value", lambda value: when(has_text(value), value))
    return (
        _with_lookup_arrays(df, cell_values, aliases)
        .withColumns(field_values)
        .drop("_exact", "_normalized", "_found")
    )


def _nullify_blank_cells() -> Column:
    return transform("cells", lambda cell: when(has_text(cell["value"]), cell))


def with_resolved_cell(df: DataFrame, aliases: Aliases = DEFAULT_ALIASES) -> DataFrame:
    """Add ``cell``, the element of ``cells`` that matches the row's ``field_name``, or null if none does."""
    cases = "".join(
        f"WHEN {_text(field)} THEN {_any_match_sql(headers)} "
        for field, headers in aliases.items()
    )
    cell_sql = f"CASE field_name {cases}END" if cases else _NO_MATCH_SQL
    return _with_lookup_arrays(df, _nullify_blank_cells(), aliases).selectExpr(
        *df.columns, f"{cell_sql} AS cell"
    )


def trace_aliases(df: DataFrame, aliases: Aliases = DEFAULT_ALIASES) -> DataFrame:
    """Return one row per input row and matched field, with its ``header``, ``raw_value`` and ``match_kind``."""
    match_structs = [
        f"struct({_text(field)} AS field_name, {_exact_match_sql(headers)} AS exact, {_any_match_sql(headers)} AS cell)"
        for field, headers in (aliases or {"": ()}).items()
    ]
    passthrough_columns = [column for column in df.columns if column != "cells"]
    return (
        _with_lookup_arrays(df, _nullify_blank_cells(), aliases)
        .selectExpr(
            *passthrough_columns, f"array({', '.join(match_structs)}) AS winners"
        )
        .selectExpr(*passthrough_columns, "inline_outer(winners)")
        .filter("cell IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            "field_name",
            "cell.header AS header",
            "cell.value AS raw_value",
            "if(exact IS NULL, 'normalized', 'exact') AS match_kind",
        )
    )


def label_headers(headers: DataFrame, settings: DataFrame) -> DataFrame:
    """Add the ``field_name`` that each ``header`` maps to and its ``match_kind`` (exact, normalized or none).

    ``settings`` is the alias table. If several aliases match a header, the lowest ``alias_id`` takes priority.
    """

    def build_field_lookup(join_key: Column, match_kind: str) -> DataFrame:
        preferred_field = min_by("field_name", "alias_id").alias(f"{match_kind}_field")
        return settings.groupBy(join_key.alias(match_kind)).agg(preferred_field)

    exact = col("header")
    normalized = normalize_header("header")
    return (
        headers.join(build_field_lookup(exact, "exact"), exact == col("exact"), "left")
        .join(
            build_field_lookup(normalized, "normalized"),
            normalized == col("normalized"),
            "left",
        )
        .selectExpr(
            *headers.columns,
            "coalesce(exact_field, normalized_field) AS field_name",
            "nvl2(exact_field, 'exact', nvl2(normalized_field, 'normalized', 'none')) AS match_kind",
        )
    )
