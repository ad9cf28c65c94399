"""Create warehouse tables and profile their contents."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.model import FACT_TABLE, MEASURES
from musterbook.operators.frames import union_all
from musterbook.runtime import run_concurrently
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse


def create_star_schema(
    spark: SparkSession,
    path: str,
    reset: bool = False,
    rows_from: Dataset | None = None,
) -> Warehouse:
    """Create the staging table and five star schema tables if missing. ``reset`` first drops them and the audit tables.

    Newly created tables are seeded from ``rows_from``, if given; existing tables are left unchanged.
    """
    warehouse = Warehouse(spark, path)
    if reset:
        audit_tables = (
            warehouse.receipts,
            warehouse.receipt_errors,
            warehouse.staging_receipts,
            warehouse.migrations,
        )
        for table in (*reversed(warehouse.tables.values()), *audit_tables):
            table.drop()
    missing_tables = {
        name: table for name, table in warehouse.tables.items() if not table.exists()
    }
    if rows_from:
        run_concurrently(
            spark,
            [
                partial(table.overwrite, rows_from.read(name))
                for name, table in missing_tables.items()
            ],
        )
    else:
        for table in missing_tables.values():
            table.create()
    return warehouse


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return the ``position``, ``null_count`` and table ``row_count`` for each column of the six tables."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_structs = ", ".join(
            f"named_struct('column_name', '{column}', 'position', {position}, "
            f"'row_count', count(*), 'null_count', count(*) - count({column}))"
            for position, column in enumerate(df.columns, start=1)
        )
        column_stats = df.selectExpr(f"array({column_structs}) AS columns")
        return column_stats.selectExpr(f"'{name}' AS table_name", "inline(columns)")

    return union_all(
        profile_table(name, table.read()) for name, table in warehouse.tables.items()
    )


def compute_control_totals(
    before: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Return each table's row count ``before`` and after a job, along with the current sums of the fact measures."""

    def compute_current_totals(name: str, df: DataFrame) -> DataFrame:
        sums = [
            f"zeroifnull(sum({measure})) AS {measure}"
            for measure in MEASURES
            if name == FACT_TABLE
        ]
        return df.selectExpr(f"'{name}' AS table_name", "count(*) AS rows_after", *sums)

    totals = [
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS rows_before")
        for name, df in before.items()
    ]
    totals += [
        compute_current_totals(name, table.read())
        for name, table in warehouse.tables.items()
    ]
    aggs = [
        F.max(column).alias(column)
        for column in ("rows_before", "rows_after", *MEASURES)
    ]
    return union_all(totals).groupBy("table_name").agg(*aggs)
