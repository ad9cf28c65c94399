"""Queries that set up a warehouse and load staged rows and decoded reports into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from musterbook.functions.numbers import sum_or_zero
from musterbook.model import (
    FACTORY,
    LOCATION,
    MEASURES,
    NATURAL_KEYS,
    PRODUCT,
    STAGING_TABLE,
    STAGING_FIELDS,
    STAR_TABLES,
    TIME,
    WAREHOUSE_TABLES,
    Dimension,
)
from musterbook.operators.dimensions import extract_distinct_members, join_dimensions
from musterbook.operators.reports import resolve_upload_dates
from musterbook.operators.staging import canonicalize_keys
from musterbook.plans import cleanup, ingest, raw_snapshot, setup, staged_import
from musterbook.plans.star_load import load_dimension
from musterbook.queries.workspace import (
    STAGED_DATE,
    read_facts_after_load,
    create_scratch_warehouse,
)
from musterbook.runtime import new_scratch_path
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse


def create_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six tables into a new warehouse, rerun the setup, and describe the stored columns."""
    dataset = Dataset(spark, data_dir)
    path = new_scratch_path(spark, "warehouse")
    setup.create_star_schema(spark, path, reset=True, rows_from=dataset)
    return setup.describe_columns(
        setup.create_star_schema(spark, path, rows_from=dataset)
    )


def _load_one_dimension(
    dataset: Dataset, dimension: Dimension, source_df: DataFrame
) -> DataFrame:
    warehouse = create_scratch_warehouse(dataset, [dimension.table])
    is_new_expr = f"{dimension.id} > {warehouse.highest_id(dimension)} AS is_new"
    load_dimension(
        warehouse,
        dimension,
        extract_distinct_members(source_df, dimension, ["staging_id"]),
    )
    members = warehouse.dimensions[dimension].read()
    return members.selectExpr(
        dimension.id, *dimension.key, *dimension.attributes, is_new_expr
    )


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension after inserting new snapshot dates from the incoming reports."""
    dataset = Dataset(spark, data_dir)
    dates = resolve_upload_dates(dataset.read("report_uploads")).selectExpr(
        "snapshot_date AS date"
    )
    return _load_one_dimension(dataset, TIME, dates)


def load_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension after inserting new staged locations that have a complete natural key."""
    dataset = Dataset(spark, data_dir)
    return _load_one_dimension(dataset, LOCATION, canonicalize_keys(dataset.staging()))


def load_dim_factory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factory dimension after inserting new staged factories."""
    dataset = Dataset(spark, data_dir)
    return _load_one_dimension(dataset, FACTORY, canonicalize_keys(dataset.staging()))


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after inserting new staged product types."""
    dataset = Dataset(spark, data_dir)
    return _load_one_dimension(dataset, PRODUCT, canonicalize_keys(dataset.staging()))


def stage_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the conformed report rows to the staging table and return it with lineage columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, [STAGING_TABLE])
    staged_import.stage_rows(warehouse, dataset.report_rows(), dataset.aliases())
    return warehouse.staging.read(lineage=True).select(
        "staging_id", "upload_id", "row_no", *STAGING_FIELDS
    )


def process_import(
    spark: SparkSession, data_dir: str, snapshot_date: str = STAGED_DATE
) -> DataFrame:
    """Load all staged rows under one snapshot date and return the full fact table."""
    warehouse = create_scratch_warehouse(Dataset(spark, data_dir), WAREHOUSE_TABLES)
    previous_max_fact_id = warehouse.facts.highest("fact_id")
    staged_import.process_import(warehouse, snapshot_date)
    return read_facts_after_load(warehouse, previous_max_fact_id)


def process_import_restart(
    spark: SparkSession, data_dir: str, snapshot_date: str = STAGED_DATE
) -> DataFrame:
    """Interrupt and restart the staged load on a copy of the warehouse, and return control totals.

    The first run stops after writing the dimensions but before the facts. The second finishes the load
    using only the persisted tables. The third finds staging empty and must be a no-op.
    """
    path = new_scratch_path(spark, "warehouse")
    warehouse = setup.create_star_schema(
        spark, path, rows_from=Dataset(spark, data_dir)
    )
    tables_before = {name: table.read() for name, table in warehouse.tables.items()}
    staged_import.process_import(warehouse, snapshot_date, stop_after="members")
    for _ in range(2):
        staged_import.process_import(Warehouse(spark, path), snapshot_date)
    return setup.compute_control_totals(tables_before, Warehouse(spark, path))


def migrate_then_import(
    spark: SparkSession, data_dir: str, snapshot_date: str = STAGED_DATE
) -> DataFrame:
    """Migrate the star schema to the current normalization rules, load staging, and return totals per date."""
    warehouse = create_scratch_warehouse(Dataset(spark, data_dir), WAREHOUSE_TABLES)
    cleanup.migrate_then_import(warehouse, snapshot_date)
    aggregations = [
        count("*").alias("facts"),
        *(sum_or_zero(measure).alias(measure) for measure in MEASURES),
    ]
    return (
        join_dimensions(warehouse.facts.read(), warehouse.members(TIME))
        .groupBy("date")
        .agg(*aggregations)
    )


def load_snapshot_raw(
    spark: SparkSession, data_dir: str, snapshot_date: str = STAGED_DATE
) -> DataFrame:
    """Build a star schema from raw staged rows, without cleaning, aggregation or upsert, and return its facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    raw_snapshot.load_snapshot_raw(warehouse, dataset.staging(), snapshot_date)
    return join_dimensions(
        warehouse.facts.read(lineage=True), warehouse.members(), whole_rows=True
    ).selectExpr(
        "source_id AS staging_id",
        "date",
        *NATURAL_KEYS,
        "int(total_workers) AS total_workers",
        "int(line_workers) AS line_workers",
        "female_workers_count",
        "migrant_workers_count",
    )


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backlog of decoded reports into the star schema and return the full fact table."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset, STAR_TABLES)
    previous_max_fact_id = warehouse.facts.highest("fact_id")
    ingest.ingest_reports(warehouse, dataset.reports(), dataset.aliases())
    return read_facts_after_load(warehouse, previous_max_fact_id)
