"""Checks for spreadsheet formatting issues that load without errors but produce incorrect values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    length,
    lit,
    ltrim,
    max_by,
    regexp_replace,
    when,
)

from musterbook.functions.numbers import pct_to_headcount, round_headcount
from musterbook.functions.spelling import CURRENT_RULES
from musterbook.functions.text import has_text
from musterbook.model import PERCENT_FIELDS, STAGING_FIELDS
from musterbook.operators.aliases import Aliases
from musterbook.operators.conform import clean_cell, conform_rows, conform_with_sources
from musterbook.operators.frames import (
    is_within_broadcast_limit,
    join_per_key,
    measure,
    all_not_null,
    union_all,
)
from musterbook.quality.headers import detect_headers
from musterbook.runtime import materialize


def find_fractional_percentages(
    rows: DataFrame, aliases: Aliases, share_threshold: float = 0.5
) -> DataFrame:
    """Find each report's percentage fields that look like fractions. A cell shown as 45% is stored and loaded as 0.45.

    ``fraction_share`` is the share of values strictly between 0 and 1 that have no percent sign. A bare 0 or 1
    is ambiguous and is excluded. A few dirty cells therefore do not mask the issue, and are not rescaled.
    """
    stack_args = ", ".join(
        f"'{field}', {field}, number_{field}, raw_{field}" for field in PERCENT_FIELDS
    )
    unpivot_expr = f"stack({len(PERCENT_FIELDS)}, {stack_args}) AS (field_name, percent, number, raw_value)"
    # The cast to double only screens out extreme exponents; the fraction is parsed from the text to avoid rounding.
    fraction = expr(
        "CASE WHEN contains(raw_value, '%') OR double(number) NOT BETWEEN 0 AND 1 THEN NULL"
        " WHEN double(number) < 1e-12 THEN 0BD ELSE try_cast(number AS DECIMAL(13, 12)) END"
    )
    headcount = pct_to_headcount(col("total_workers"), col("percent"))
    return (
        conform_with_sources(rows, aliases)
        .selectExpr("upload_id", "total_workers", unpivot_expr)
        .filter("percent IS NOT NULL")
        .withColumn("fraction", fraction)
        .groupBy("upload_id", "field_name")
        .agg(
            count("*").alias("filled_rows"),
            expr(
                "avg(CASE WHEN fraction IS NULL THEN 0 WHEN fraction NOT IN (0, 1) THEN 1 END) AS fraction_share"
            ),
            round_headcount(F.sum(headcount)).alias("people_as_read"),
            round_headcount(
                F.sum(coalesce(expr("total_workers * fraction"), headcount))
            ).alias("people_if_rescaled"),
        )
        .filter(col("fraction_share") > share_threshold)
    )


def find_lost_leading_zeros(
    rows: DataFrame, dim_location: DataFrame, aliases: Aliases
) -> DataFrame:
    """Find reported or stored postal codes that either source also has with more leading zeros at the same address."""
    address_key = ["address", "city", "country"]
    location_key = [*address_key, "postal_code"]
    reported = (
        conform_rows(rows, aliases)
        .withColumnRenamed("country_region", "country")
        .select(*location_key, "row_no")
    )
    stored = dim_location.withColumns(CURRENT_RULES.spell_all(*location_key)).select(
        *location_key, "location_id"
    )
    counts = count("row_no").alias("report_rows"), count("location_id").alias(
        "stored_sites"
    )
    is_numeric = every(
        all_not_null(address_key) & col("postal_code").rlike(r"\A[0-9]+\z")
    ).alias("is_numeric")
    variants = (
        union_all([reported, stored])
        .groupBy(*location_key)
        .agg(*counts, is_numeric)
        .filter("is_numeric")
    )
    code_window = Window.partitionBy(*address_key, ltrim("postal_code", lit("0")))
    return (
        variants.withColumn(
            "full_postal_code",
            max_by("postal_code", length("postal_code")).over(code_window),
        )
        .filter("postal_code != full_postal_code")
        .select(*location_key, "full_postal_code", "report_rows", "stored_sites")
    )


def _find_conflicting_headers(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Find headers that map to the same field within an upload. A duplicate of X, read as X_1, maps to X's field."""
    headers = materialize(detect_headers(rows, settings))
    originals = headers.selectExpr(
        "upload_id", "header AS original", "field_name AS repeated_field"
    )
    mapped_headers = (
        headers.withColumn("original", regexp_replace("header", r"_[1-9][0-9]*\z", ""))
        .join(originals, ["upload_id", "original"], "left")
        .selectExpr(
            "upload_id", "header", "nvl(field_name, repeated_field) AS field_name"
        )
        .filter("field_name IS NOT NULL")
    )
    header_count = count("*").over(Window.partitionBy("upload_id", "field_name"))
    return mapped_headers.withColumn("headers", header_count).filter("headers > 1")


def find_conflicting_columns(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Find fields with multiple ``headers`` in one report. The load keeps one value and drops the others.

    ``contested_rows`` counts rows with multiple non-blank values, and ``conflicting_rows`` those whose cleaned
    values differ: ``1,234`` matches ``1234``, but not ``n/a``. ``settings`` is the alias table.
    """
    group_keys = ["upload_id", "field_name", "headers"]
    conflicts = measure(_find_conflicting_headers(rows, settings))
    header_lookup = (
        broadcast(conflicts.frame)
        if is_within_broadcast_limit(conflicts.size)
        else conflicts.frame
    )
    affected_rows = join_per_key(
        rows, header_lookup.select("upload_id"), ["upload_id"], "left_semi"
    )
    cleaned = {
        name: clean_cell(name, "value").cast("string") for name in STAGING_FIELDS
    }
    value_exprs = (
        when(col("field_name") == name, value) for name, value in cleaned.items()
    )
    per_row = (
        affected_rows.selectExpr("upload_id", "row_no", "inline(cells)")
        .join(header_lookup, ["upload_id", "header"])
        .withColumn(
            "reading", when(has_text(col("value")), coalesce(*value_exprs, lit("")))
        )
        .groupBy(*group_keys, "row_no")
        .agg(
            expr("count(reading) > 1 AS contested"),
            expr("min(reading) != max(reading) AS conflicting"),
        )
    )
    counts = [
        count_if(flag).alias(f"{flag}_rows") for flag in ("contested", "conflicting")
    ]
    return per_row.groupBy(*group_keys).agg(*counts)
