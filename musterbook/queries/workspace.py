"""Scratch warehouses initialized from a dataset, and views for inspecting load results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from musterbook.model import MEASURES, NATURAL_KEYS
from musterbook.operators.dimensions import join_dimensions
from musterbook.runtime import new_scratch_path
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse

# Default snapshot date for loading the staging table, which has no date column.
STAGED_DATE = "2025-12-01"


def create_scratch_warehouse(dataset: Dataset, tables: Sequence[str] = ()) -> Warehouse:
    """Create a scratch warehouse containing only the given tables from the dataset."""
    return Warehouse(dataset.spark, new_scratch_path(dataset.spark, "warehouse")).adopt(
        dataset, tables
    )


def read_facts_after_load(warehouse: Warehouse, previous_max_id: int) -> DataFrame:
    """Return all facts with their date and natural keys; ``is_new`` flags ids above ``previous_max_id``."""
    return join_dimensions(
        warehouse.facts.read(), warehouse.members(), whole_rows=True
    ).selectExpr(
        "fact_id",
        f"fact_id > {previous_max_id} AS is_new",
        "date",
        *NATURAL_KEYS,
        *MEASURES,
    )


def facts_by_file(warehouse: Warehouse) -> DataFrame:
    """Return all facts with their date, natural keys and the ``file_id`` that supplied their measures."""
    return join_dimensions(
        warehouse.facts.read(lineage=True), warehouse.members(), whole_rows=True
    ).selectExpr("date", *NATURAL_KEYS, *MEASURES, "source_id AS file_id")
