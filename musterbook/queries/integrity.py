"""Integrity and data quality checks for the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.model import STAR_TABLES, TIME
from musterbook.operators import constraints
from musterbook.quality import star
from musterbook.sources.dataset import Dataset


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that reference a nonexistent date, location, factory or product."""
    dataset = Dataset(spark, data_dir)
    return constraints.check_foreign_keys(dataset.facts(), dataset.members())


def audit_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint, per table."""
    dataset = Dataset(spark, data_dir)
    return constraints.audit_constraints(
        {table: dataset.read(table) for table in STAR_TABLES}
    )


def unreferenced_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that no fact references. Only these are safe to delete."""
    dataset = Dataset(spark, data_dir)
    return star.find_unreferenced_members(dataset.facts(), dataset.members())


def implausible_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored headcounts that are negative or exceed the fact's total workers."""
    return star.find_implausible_facts(Dataset(spark, data_dir).facts())


def headcount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headcounts at least a factor of five above or below the median for their site, factory and product."""
    return star.find_headcount_outliers(Dataset(spark, data_dir).facts())


def lookup_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each month's unique time key, flagging months with no snapshot or multiple snapshots."""
    dataset = Dataset(spark, data_dir)
    return star.check_month_keys(dataset.read(TIME.table), dataset.facts())
