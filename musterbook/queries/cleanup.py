"""Queries that deduplicate dimension members in the star schema by merging spelling variants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from musterbook.model import (
    FACTORY,
    FACT_TABLE,
    LOCATION,
    PRODUCT,
    STAR_TABLES,
    TEXT_DIMENSIONS,
    WIDE_FACT_SCHEMA,
    Dimension,
)
from musterbook.operators import merge
from musterbook.operators.frames import union_all
from musterbook.plans import cleanup
from musterbook.queries.workspace import create_scratch_warehouse
from musterbook.runtime import run_concurrently, new_scratch_path
from musterbook.sources.dataset import Dataset
from musterbook.sources.table import Table


def dedupe_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge factories that differ only in case or surrounding spaces, and return the resulting facts."""
    warehouse = create_scratch_warehouse(
        Dataset(spark, data_dir), [FACTORY.table, FACT_TABLE]
    )
    cleanup.dedupe_factories(warehouse)
    return warehouse.facts.read().to(WIDE_FACT_SCHEMA)


def dedupe_locations(
    spark: SparkSession, data_dir: str, fold_region: bool = True
) -> DataFrame:
    """Merge spelling variants of the same location, and return the resulting facts."""
    warehouse = create_scratch_warehouse(
        Dataset(spark, data_dir), [LOCATION.table, FACT_TABLE]
    )
    cleanup.dedupe_locations(warehouse, fold_region)
    return warehouse.facts.read().to(WIDE_FACT_SCHEMA)


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge product types that differ only in case or surrounding spaces, and return the resulting facts."""
    warehouse = create_scratch_warehouse(
        Dataset(spark, data_dir), [PRODUCT.table, FACT_TABLE]
    )
    cleanup.dedupe_products(warehouse)
    return warehouse.facts.read().to(WIDE_FACT_SCHEMA)


def canonicalize_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all cleanup passes, leaving one member per factory, location and product, and return the resulting facts."""
    warehouse = create_scratch_warehouse(Dataset(spark, data_dir), STAR_TABLES)
    cleanup.canonicalize_warehouse(warehouse)
    return warehouse.facts.read().to(WIDE_FACT_SCHEMA)


def _write_canonical_members(dataset: Dataset, dimension: Dimension) -> DataFrame:
    cleaned = merge.canonical_members(dataset.read(dimension.table), dimension)
    table = Table(
        dataset.spark, new_scratch_path(dataset.spark, dimension.table), cleaned.schema
    )
    table.overwrite(cleaned)
    return table.read().select(
        dimension.id, *dimension.key, *dimension.attributes, "members"
    )


def canonical_factories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the factory dimension with one member per name, in canonical spelling."""
    return _write_canonical_members(Dataset(spark, data_dir), FACTORY)


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension with one member per location, in canonical spelling."""
    return _write_canonical_members(Dataset(spark, data_dir), LOCATION)


def canonical_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored member's ID to its canonical ID, for systems that still reference the old IDs."""
    return union_all(
        merge.canonical_id_map(members, dimension).selectExpr(
            f"'{dimension.name}' AS dimension", "*"
        )
        for dimension, members in Dataset(spark, data_dir)
        .members(*TEXT_DIMENSIONS)
        .items()
    )


def find_fact_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts that cleanup would sum into another fact, so they can be reviewed for double counting."""
    dataset = Dataset(spark, data_dir)
    merge_plans = run_concurrently(
        spark,
        [
            partial(merge.plan_move, dataset.read(dim.table), dim)
            for dim in TEXT_DIMENSIONS
        ],
    )
    return union_all(
        merge.find_fact_collisions(dataset.facts(), plan).selectExpr(
            f"'{plan.dimension.name}' AS dimension", "*"
        )
        for plan in merge_plans
    )
