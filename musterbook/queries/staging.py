"""Read-only queries that profile the staged rows and preview the result of loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from musterbook.model import FACT_GRAIN, LOCATION, NATURAL_KEYS, TEXT_DIMENSIONS, TIME
from musterbook.operators import dimensions
from musterbook.operators.facts import preview_upsert
from musterbook.operators.staging import (
    aggregate_facts,
    canonicalize_keys,
    require_complete,
)
from musterbook.quality import staging
from musterbook.queries.workspace import STAGED_DATE
from musterbook.sources.dataset import Dataset


def aggregate_staged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged headcounts by factory, location and product, converting percentages to worker counts."""
    return aggregate_facts(Dataset(spark, data_dir).staging())


def lookup_dimension_keys(
    spark: SparkSession, data_dir: str, snapshot_date: str = STAGED_DATE
) -> DataFrame:
    """Look up the surrogate keys of each complete staged row, returning null for missing dimension members."""
    dataset = Dataset(spark, data_dir)
    natural_keys_df = canonicalize_keys(require_complete(dataset.staging())).select(
        "staging_id", *NATURAL_KEYS
    )
    resolved_df = dimensions.lookup_dimension_keys(
        natural_keys_df, dataset.members(*TEXT_DIMENSIONS)
    )
    return dimensions.lookup_snapshot_key(
        resolved_df, dataset.read(TIME.table), snapshot_date
    ).select("staging_id", *FACT_GRAIN)


def lookup_partial_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged rows to stored locations on address and city only, to expose join fan-out."""
    dataset = Dataset(spark, data_dir)
    matched_df = dimensions.lookup_partial_location(
        dataset.staging(), dataset.read(LOCATION.table)
    )
    return matched_df.select("staging_id", "location_id", "matches", "same_location")


def preview_fact_upsert(
    spark: SparkSession, data_dir: str, snapshot_date: str = STAGED_DATE
) -> DataFrame:
    """Dry-run the staged load and return the facts it would insert, update or leave unchanged."""
    dataset = Dataset(spark, data_dir)
    existing_df = dimensions.join_dimensions(
        dataset.facts(), dataset.members(), "inner"
    )
    snapshot_df = existing_df.filter(col("date") == to_date(lit(snapshot_date)))
    return preview_upsert(aggregate_facts(dataset.staging()), snapshot_df)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with missing required fields, which the fact load would silently drop."""
    return staging.incomplete_rows(Dataset(spark, data_dir).staging())


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows that would violate the star schema's unique keys unless merged."""
    return staging.find_unique_key_conflicts(Dataset(spark, data_dir).staging())


def repeated_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staged rows, which would double-count workers in the next load."""
    return staging.find_duplicate_rows(Dataset(spark, data_dir).staging())


def reconcile_staged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row and worker totals by country against those the load would keep or drop."""
    return staging.reconcile_totals(Dataset(spark, data_dir).staging())


def frequent_staged_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency values in the staged batch, such as placeholder factory names."""
    return staging.find_frequent_values(Dataset(spark, data_dir).staging())


def first_factory_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each factory's earliest staged attributes and its number of distinct attribute sets."""
    return staging.get_first_factory_attributes(Dataset(spark, data_dir).staging())


def stale_factory_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored factory attributes that differ from the latest staged values; loads never update them."""
    dataset = Dataset(spark, data_dir)
    return staging.find_stale_attributes(dataset.staging(), dataset.read("dim_factory"))


def rule_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension members and facts the staged rows produce under each normalization rule version."""
    return staging.rule_version_impact(Dataset(spark, data_dir).staging())
