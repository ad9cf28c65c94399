"""Machine learning models trained on the stored star schema and the report archive."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.learning import columns, entities, line_workers, segments
from musterbook.model import FACTORY, LOCATION
from musterbook.sources.dataset import Dataset


def impute_line_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the line worker count for every fact so that missing values can be imputed."""
    dataset = Dataset(spark, data_dir)
    return line_workers.impute_line_workers(
        dataset.facts(), dataset.read(FACTORY.table)
    )


def classify_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the field for each report column to suggest aliases for unknown headers."""
    dataset = Dataset(spark, data_dir)
    return columns.classify_columns(
        dataset.report_rows(), dataset.read("header_aliases")
    )


def segment_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster factories into five segments by their shares of line, female and migrant workers."""
    dataset = Dataset(spark, data_dir)
    return segments.segment_factories(dataset.facts(), dataset.members(FACTORY))


def match_factory_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose merges of differently named factories that refer to the same company."""
    dataset = Dataset(spark, data_dir)
    return entities.match_factories(
        dataset.facts(), dataset.read(FACTORY.table), dataset.read(LOCATION.table)
    )


def match_location_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose merges of locations that refer to the same site."""
    dataset = Dataset(spark, data_dir)
    return entities.match_locations(dataset.facts(), dataset.read(LOCATION.table))


def match_manual_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each manually entered location to a stored site, or group it with other entries for the same new site."""
    dataset = Dataset(spark, data_dir)
    facts = dataset.facts().union(dataset.read("manual_facts"))
    return entities.resolve_manual_locations(
        facts, dataset.read(LOCATION.table), dataset.read("manual_locations")
    )
