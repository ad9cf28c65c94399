"""Queries that run individual load and cleanup steps on whole tables to inspect their output."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, to_date, when

from musterbook.functions import dates, numbers, text
from musterbook.model import (
    COUNT_FIELDS,
    FACTORY,
    LOCATION,
    NATURAL_KEYS,
    PERCENT_FIELDS,
    STAGING_LOCATION_KEY,
    STAGING_FIELDS,
    TIME,
)
from musterbook.operators import aliases, constraints, dimensions, merge, staging
from musterbook.operators.conform import STAGING_CASE_RULES
from musterbook.operators.reports import resolve_upload_dates
from musterbook.quality.staging import find_overlong_values
from musterbook.sources.dataset import Dataset


def _raw_fields(dataset: Dataset, fields: Iterable[str]) -> DataFrame:
    aliases_by_field = dataset.aliases()
    return aliases.resolve_aliases(
        dataset.report_rows(),
        {field: aliases_by_field.get(field, ()) for field in fields},
    )


def _profile_cleaned_values(
    dataset: Dataset, cleaners: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return each distinct ``raw_value`` per field with its count (``cells``) and cleaned ``value``."""
    raw_df = _raw_fields(dataset, cleaners).unpivot(
        [], list(cleaners), "field_name", "raw_value"
    )
    counts_df = (
        raw_df.filter("raw_value IS NOT NULL")
        .groupBy("field_name", "raw_value")
        .agg(count("*").alias("cells"))
    )
    cleaned_cols = (
        when(col("field_name") == field, clean(col("raw_value")))
        for field, clean in cleaners.items()
    )
    return counts_df.withColumn("value", coalesce(*cleaned_cols))


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve header aliases to extract the raw values of the 16 staging fields from each report row."""
    return _raw_fields(Dataset(spark, data_dir), STAGING_FIELDS).drop("cells")


def normalize_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct report header with its cell count and the normalized form used for matching."""
    headers_df = (
        Dataset(spark, data_dir)
        .read("report_rows")
        .selectExpr("explode(cells.header) AS header")
    )
    counts_df = (
        headers_df.filter("header IS NOT NULL")
        .groupBy("header")
        .agg(count("*").alias("cells"))
    )
    return counts_df.withColumn("normalized", text.normalize_header("header"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and cleaned factory names and postal codes, which are only trimmed."""
    trim_only_fields = [
        field for field, case in STAGING_CASE_RULES.items() if case == "keep"
    ]
    return _profile_cleaned_values(
        Dataset(spark, data_dir), dict.fromkeys(trim_only_fields, text.clean_text)
    )


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and cleaned values of the fields that are uppercased or lowercased."""
    cleaners = {
        field: partial(text.fold_case, case=case)
        for field, case in STAGING_CASE_RULES.items()
        if case != "keep"
    }
    return _profile_cleaned_values(Dataset(spark, data_dir), cleaners)


def first_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and cleaned city names, which are truncated at the first slash."""
    return _profile_cleaned_values(
        Dataset(spark, data_dir), {"city": text.first_segment}
    )


def parse_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and parsed worker counts, including ranges and values with free text."""
    return _profile_cleaned_values(
        Dataset(spark, data_dir), dict.fromkeys(COUNT_FIELDS, numbers.parse_int_lenient)
    )


def parse_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and parsed percentages, including fractions and values with decimal commas."""
    return _profile_cleaned_values(
        Dataset(spark, data_dir), dict.fromkeys(PERCENT_FIELDS, numbers.parse_percent)
    )


def report_date_from_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct banner with its upload count and parsed report month."""
    banners_df = (
        Dataset(spark, data_dir)
        .read("report_uploads")
        .groupBy("banner")
        .agg(count("*").alias("uploads"))
    )
    return banners_df.withColumn("report_date", dates.report_date_from_banner("banner"))


def validate_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each caller-supplied date, reporting errors even when a banner date overrides it."""
    validation_col = dates.validate_snapshot_date(
        col("time_date"), to_date("received_at")
    )
    uploads_df = Dataset(spark, data_dir).read("report_uploads")
    return uploads_df.withColumn("checked", validation_col).select(
        "upload_id", "time_date", "checked.*"
    )


def _dated_uploads(dataset: Dataset) -> DataFrame:
    uploads_df = resolve_upload_dates(dataset.read("report_uploads"))
    return uploads_df.selectExpr("upload_id", "snapshot_date AS date")


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the month, quarter and year of each upload's snapshot date."""
    return _dated_uploads(Dataset(spark, data_dir)).withColumns(
        dates.build_calendar_attributes("date")
    )


def lookup_time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the time key of each upload's snapshot date, returning null for dates not in the dimension."""
    dataset = Dataset(spark, data_dir)
    return dimensions.lookup_time_key(_dated_uploads(dataset), dataset.read(TIME.table))


def pct_to_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded female and migrant headcounts that each staged row contributes to its fact."""
    pct_fields = {"female_workers": "pct_female", "migrant_workers": "pct_migrant"}
    headcount_cols = [
        numbers.pct_to_headcount(col("total_workers"), col(pct)).alias(name)
        for name, pct in pct_fields.items()
    ]
    return (
        Dataset(spark, data_dir)
        .staging()
        .select("staging_id", "total_workers", *headcount_cols)
    )


def canonicalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight natural key columns of each staged row in canonical form, with null for missing values."""
    return staging.canonicalize_keys(Dataset(spark, data_dir).staging()).select(
        "staging_id", *NATURAL_KEYS
    )


def require_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that have all eight natural key values required to produce a fact."""
    return staging.require_complete(Dataset(spark, data_dir).staging())


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged locations that have a complete key."""
    return dimensions.extract_distinct_members(
        staging.canonicalize_keys(Dataset(spark, data_dir).staging()), LOCATION
    )


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factories that the next load would insert, with their attributes."""
    dataset = Dataset(spark, data_dir)
    candidates_df = dimensions.extract_distinct_members(
        staging.canonicalize_keys(dataset.staging()), FACTORY, ["staging_id"]
    )
    return dimensions.find_new_members(
        candidates_df, dataset.read(FACTORY.table), FACTORY
    )


def remap_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap facts to their canonical factory ids and flag the changed rows, without aggregating them."""
    dataset = Dataset(spark, data_dir)
    return merge.remap_fact_keys(
        dataset.facts(), merge.plan_move(dataset.read(FACTORY.table), FACTORY)
    )


def drop_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate locations, leaving the stored values of the remaining rows unchanged."""
    locations_df = Dataset(spark, data_dir).read(LOCATION.table)
    return merge.drop_duplicate_members(
        locations_df, merge.plan_move(locations_df, LOCATION)
    )


def canonicalize_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored factories in canonical form, keeping duplicates so their attributes can be compared."""
    return merge.canonicalize_attributes(
        Dataset(spark, data_dir).read(FACTORY.table), FACTORY
    ).drop("created_at")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location keys that would be duplicated if stored values were canonicalized without merging."""
    canonical_df = merge.canonicalize_attributes(
        Dataset(spark, data_dir).read(LOCATION.table), LOCATION
    )
    return constraints.check_unique(canonical_df, LOCATION.key, LOCATION.id)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged locations that violate the location dimension's NOT NULL constraints."""
    staging_df = (
        Dataset(spark, data_dir).staging().select("staging_id", *STAGING_LOCATION_KEY)
    )
    return constraints.check_not_null(staging_df, STAGING_LOCATION_KEY)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that exceed the star schema's length limits and flag those that would fail the load."""
    return find_overlong_values(Dataset(spark, data_dir).staging())
