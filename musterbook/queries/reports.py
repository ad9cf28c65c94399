"""Queries that resolve snapshot dates, conform rows and audit data quality for decoded reports."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.model import LOCATION
from musterbook.operators.aliases import trace_aliases
from musterbook.operators.conform import conform_rows
from musterbook.operators.reports import (
    resolve_upload_dates,
    find_limit_violations,
    build_import_receipts,
    summarize_reports,
)
from musterbook.quality import headers, history, misreadings
from musterbook.queries.workspace import create_scratch_warehouse
from musterbook.sources.dataset import Dataset


def resolve_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each report's snapshot date from its banner, falling back to the caller's date, then the date received."""
    dated_uploads = resolve_upload_dates(
        Dataset(spark, data_dir).read("report_uploads")
    )
    return dated_uploads.select(
        "upload_id", "report_date", "snapshot_date", "date_source", "date_error"
    )


def conform_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every report row to the 16 typed staging columns."""
    dataset = Dataset(spark, data_dir)
    return conform_rows(dataset.report_rows(), dataset.aliases())


def resolve_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw source cell for each field of each row."""
    dataset = Dataset(spark, data_dir)
    return trace_aliases(dataset.report_rows(), dataset.aliases())


def check_report_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the warehouse's column limits. A single violation rejects the whole report."""
    dataset = Dataset(spark, data_dir)
    return find_limit_violations(dataset.report_rows(), dataset.aliases())


def import_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit table of each report's row counts, snapshot date and acceptance status."""
    dataset = Dataset(spark, data_dir)
    reports = dataset.reports()
    warehouse = create_scratch_warehouse(dataset)
    warehouse.receipts.upsert(
        build_import_receipts(
            reports, summarize_reports(reports.rows, dataset.aliases())
        )
    )
    return warehouse.receipts.read().select(
        "upload_id",
        "banner",
        "report_date",
        "snapshot_date",
        "date_error",
        "rows_read",
        "incomplete_rows",
        "value_errors",
        "first_error_row",
        "processed",
        "rows_inserted",
    )


def detect_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's headers in first-seen order, with the field that each maps to."""
    dataset = Dataset(spark, data_dir)
    return headers.detect_headers(
        dataset.read("report_rows"), dataset.read("header_aliases")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize header usage by month, including the amount of data under unmapped headers."""
    dataset = Dataset(spark, data_dir)
    return headers.detect_header_drift(
        dataset.reports(), dataset.read("header_aliases")
    )


def field_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that are populated, missing or lost during cleaning, per report and field."""
    dataset = Dataset(spark, data_dir)
    return headers.profile_field_completeness(dataset.report_rows(), dataset.aliases())


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each report, with raw and cleaned values side by side."""
    dataset = Dataset(spark, data_dir)
    return headers.preview_rows(dataset.read("report_rows"), dataset.aliases())


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports re-uploaded with identical content, regardless of file name."""
    return history.find_duplicate_uploads(Dataset(spark, data_dir).reports())


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measures that a later report restated for the same snapshot date."""
    dataset = Dataset(spark, data_dir)
    return history.find_restatements(dataset.reports(), dataset.aliases())


def factory_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each factory's type, group, brand and event across reports."""
    dataset = Dataset(spark, data_dir)
    return history.build_factory_attribute_history(dataset.reports(), dataset.aliases())


def headcount_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time headcounts per country as of the end of each day, excluding later restatements."""
    dataset = Dataset(spark, data_dir)
    return history.compute_point_in_time_headcounts(
        dataset.reports(), dataset.aliases()
    )


def trace_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each report row's load outcome: included in a fact, superseded by a later report, or dropped."""
    dataset = Dataset(spark, data_dir)
    return history.trace_report_rows(dataset.reports(), dataset.aliases())


def fractional_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that give percentages as fractions, which understates female or migrant counts by a factor of 100."""
    dataset = Dataset(spark, data_dir)
    return misreadings.find_fractional_percentages(
        dataset.report_rows(), dataset.aliases()
    )


def lost_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postal codes that lost their leading zeros in a numeric cell, creating duplicate locations for one site."""
    dataset = Dataset(spark, data_dir)
    return misreadings.find_lost_leading_zeros(
        dataset.report_rows(), dataset.read(LOCATION.table), dataset.aliases()
    )


def rival_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports with multiple columns mapped to one field, and count the rows where their values conflict."""
    dataset = Dataset(spark, data_dir)
    return misreadings.find_conflicting_columns(
        dataset.read("report_rows"), dataset.read("header_aliases")
    )
