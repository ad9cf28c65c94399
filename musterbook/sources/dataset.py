"""A dataset is a folder of exported tables, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from musterbook.model import (
    DIMENSIONS,
    FACT_TABLE,
    MANUAL_TABLES,
    SCHEMAS,
    STAGING_TABLE,
    Dimension,
)
from musterbook.operators.aliases import Aliases, load_aliases
from musterbook.operators.reports import ReportBatch
from musterbook.sources.folder import Folder

# Spark's minimum split size when reading a file.
BYTES_PER_TASK = 4 * 2**20


class Dataset:
    """Read-only access to the tables of a dataset, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[MANUAL_TABLES.get(table, table)]).parquet(
            self.path(table)
        )

    def staging(self) -> DataFrame:
        return self.read(STAGING_TABLE)

    def facts(self) -> DataFrame:
        return self.read(FACT_TABLE)

    def members(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Read the given dimension tables, or all four by default."""
        return {
            dimension: self.read(dimension.table)
            for dimension in dimensions or DIMENSIONS
        }

    def aliases(self) -> Aliases:
        return load_aliases(self.read("header_aliases"))

    def _spread(self, table: str, *partition_cols: Column | str) -> DataFrame:
        """Read a table that is expensive to process, repartitioning it if it is too small to use all cores."""
        df = self.read(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            Folder(self.spark, self.folder).size(f"{table}.parquet")
            < parallelism * BYTES_PER_TASK
        )
        return df.repartition(parallelism, *partition_cols) if is_small else df

    def spread_facts(self) -> DataFrame:
        return self._spread(FACT_TABLE, "fact_id")

    def workbook_files(self) -> DataFrame:
        return self._spread("workbook_files", "file_id")

    def upload_payloads(self) -> DataFrame:
        return self._spread("upload_payloads", "payload_id")

    def report_rows(self) -> DataFrame:
        return self._spread("report_rows", "upload_id", expr("row_no DIV 1024"))

    def reports(self) -> ReportBatch:
        """Return the reports whose sheets are already decoded."""
        return ReportBatch(self.read("report_uploads"), self.report_rows())
