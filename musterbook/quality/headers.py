"""Profiling of report headers and the completeness of the staging fields they map to."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, row_number

from musterbook.functions.text import has_text
from musterbook.model import STAGING_FIELDS
from musterbook.operators.aliases import Aliases, label_headers
from musterbook.operators.conform import conform_with_sources
from musterbook.operators.reports import ReportBatch


def detect_headers(rows: DataFrame, settings: DataFrame) -> DataFrame:
    """Return each upload's distinct headers with their mapped field and ``position`` by first appearance."""
    # Nearly all rows in a report share one layout, so deduplicate the layouts before exploding them.
    layouts = rows.groupBy("upload_id", col("cells.header").alias("layout")).agg(
        F.min("row_no").alias("row_no")
    )
    first_seen = (
        layouts.selectExpr(
            "upload_id", "row_no", "posexplode(layout) AS (place, header)"
        )
        .filter("header IS NOT NULL")
        .groupBy("upload_id", "header")
        .agg(expr("min(struct(row_no, place)) AS first_seen"))
    )
    position = row_number().over(Window.partitionBy("upload_id").orderBy("first_seen"))
    return label_headers(
        first_seen.select("upload_id", "header", position.alias("position")), settings
    )


def detect_header_drift(reports: ReportBatch, settings: DataFrame) -> DataFrame:
    """Count uploads and non-blank cells per header and month received, flagging each header's first month."""
    per_upload = (
        reports.rows.selectExpr("upload_id", "inline(cells)")
        .filter("header IS NOT NULL")
        .groupBy("upload_id", "header")
        .agg(count_if(has_text(col("value"))).alias("filled_cells"))
    )
    upload_months = reports.uploads.selectExpr(
        "upload_id", "trunc(date(received_at), 'MM') AS received_month"
    )
    first_month = F.min("received_month").over(Window.partitionBy("header"))
    per_month = (
        per_upload.join(upload_months, "upload_id")
        .groupBy("header", "received_month")
        .agg(count("*").alias("uploads"), F.sum("filled_cells").alias("filled_cells"))
        .withColumn("is_first_month", col("received_month") == first_month)
    )
    return label_headers(per_month, settings).select(
        "header",
        "received_month",
        "field_name",
        "uploads",
        "filled_cells",
        "is_first_month",
    )


def profile_field_completeness(rows: DataFrame, aliases: Aliases) -> DataFrame:
    """Count the values per upload and field that are ``filled``, ``missing``, or ``lost`` during cleaning."""
    field_stats = ", ".join(
        f"named_struct('field_name', '{field}', 'filled', count({field}), "
        f"'missing', count(*) - count(raw_{field}), 'lost', count(raw_{field}) - count({field}))"
        for field in STAGING_FIELDS
    )
    counts = (
        conform_with_sources(rows, aliases)
        .groupBy("upload_id")
        .agg(expr(f"array({field_stats}) AS fields"))
    )
    return counts.selectExpr("upload_id", "inline(fields)")


def preview_rows(rows: DataFrame, aliases: Aliases, limit: int = 5) -> DataFrame:
    """Return each report's first ``limit`` rows, raw and conformed. Each task applies the limit before the shuffle."""
    position = row_number().over(Window.partitionBy("upload_id").orderBy("row_no"))
    first_rows = rows.withColumn("position", position).filter(col("position") <= limit)
    return conform_with_sources(first_rows, aliases).select(
        "upload_id", "row_no", "position", "cells", *STAGING_FIELDS
    )
