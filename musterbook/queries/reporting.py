"""Reporting queries over the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.analytics import estimates, factories, networks, panel, workforce
from musterbook.model import FACTORY, LOCATION, PRODUCT, TIME
from musterbook.plans import export
from musterbook.runtime import new_scratch_path
from musterbook.sources.dataset import Dataset


def export_labor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a single denormalized table."""
    dataset = Dataset(spark, data_dir)
    return export.export_labor_metrics(
        dataset.spread_facts(), dataset.members(), new_scratch_path(spark, "export")
    )


def monthly_headcount_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly headcounts per site, factory and product, forward-filling missing months."""
    dataset = Dataset(spark, data_dir)
    return export.publish_parquet(
        panel.build_monthly_panel(dataset.facts(), dataset.members()),
        new_scratch_path(spark, "panel"),
    )


def workforce_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcounts and female and migrant shares per snapshot by country, by region and overall."""
    dataset = Dataset(spark, data_dir)
    return workforce.workforce_by_geography(
        dataset.facts(), dataset.members(TIME, LOCATION)
    )


def workforce_by_product_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate headcounts per snapshot by product type and brand."""
    dataset = Dataset(spark, data_dir)
    return workforce.workforce_by_product_brand(
        dataset.facts(), dataset.members(TIME, PRODUCT, FACTORY)
    )


def quarterly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's average, peak and closing headcount per quarter."""
    dataset = Dataset(spark, data_dir)
    return workforce.quarterly_headcount(
        dataset.facts(), dataset.members(TIME, LOCATION)
    )


def top_factories_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten factories by headcount per country and snapshot."""
    dataset = Dataset(spark, data_dir)
    return workforce.top_factories_by_country(
        dataset.facts(), dataset.members(TIME, LOCATION, FACTORY)
    )


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each country's workforce across supplier groups."""
    dataset = Dataset(spark, data_dir)
    return workforce.supplier_concentration(
        dataset.facts(), dataset.members(TIME, LOCATION, FACTORY)
    )


def factory_headcount_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factory's month-over-month and year-over-year headcount change."""
    dataset = Dataset(spark, data_dir)
    return factories.compute_headcount_change(
        dataset.facts(), dataset.members(TIME, FACTORY)
    )


def forecast_factory_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each factory's linear headcount trend to the next snapshot as a baseline for incoming reports."""
    dataset = Dataset(spark, data_dir)
    return factories.forecast_headcount(dataset.facts(), dataset.members(TIME, FACTORY))


def factory_roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, returning and departed factories in each month's reports."""
    dataset = Dataset(spark, data_dir)
    return factories.compute_factory_churn(
        dataset.facts(), dataset.members(TIME, FACTORY)
    )


def factory_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each factory's streaks of consecutive reporting months."""
    dataset = Dataset(spark, data_dir)
    return factories.find_reporting_streaks(
        dataset.facts(), dataset.members(TIME, FACTORY)
    )


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct factory and site counts per year and region, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_member_counts(
        dataset.facts(), dataset.members(TIME, LOCATION)
    )


def approx_headcount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reported headcounts per country and year."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_headcount_quantiles(
        dataset.facts(), dataset.members(TIME, LOCATION)
    )


def similar_factory_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find factory name pairs at edit distance one, which case and whitespace normalization does not merge."""
    return networks.find_similar_names(Dataset(spark, data_dir).read(FACTORY.table))


def factory_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster factories transitively by names at edit distance one, proposing a canonical factory per cluster."""
    return networks.cluster_factories_by_name(
        Dataset(spark, data_dir).read(FACTORY.table)
    )


def shared_site_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group factories connected through shared sites to identify renamed or related companies."""
    dataset = Dataset(spark, data_dir)
    return networks.find_shared_site_networks(
        dataset.facts(), dataset.read(FACTORY.table), dataset.read(LOCATION.table)
    )
