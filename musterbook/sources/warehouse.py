"""The warehouse: staging, star schema and audit tables under one folder."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType

from musterbook.model import (
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    FACT_GRAIN,
    ID,
    MOMENT,
    SCHEMAS,
    STAGING_TABLE,
    TEXT,
    WAREHOUSE_TABLES,
    Dimension,
    build_schema,
)
from musterbook.runtime import run_concurrently
from musterbook.sources.dataset import Dataset
from musterbook.sources.table import KeyedTable, PatchedTable, Table

log = logging.getLogger(__name__)

COUNT_TYPE = ID
ERRORS_TYPE = ArrayType(build_schema(field_name=TEXT, problem=TEXT))
RECEIPTS_SCHEMA = build_schema(
    route=TEXT,
    upload_id=ID,
    received_at=MOMENT,
    origin=TEXT,
    filename=TEXT,
    banner=TEXT,
    report_date=DATE,
    snapshot_date=DATE,
    date_source=TEXT,
    date_error=TEXT,
    status=TEXT,
    reason=TEXT,
    rows_read=COUNT_TYPE,
    incomplete_rows=COUNT_TYPE,
    value_errors=COUNT_TYPE,
    first_error_row=ID,
    errors=ERRORS_TYPE,
    processed=BooleanType(),
    rows_inserted=COUNT_TYPE,
    facts_written=COUNT_TYPE,
)
ERROR_KEY = ("route", "upload_id", "row_no", "field_name", "problem")
RECEIPT_ERRORS_SCHEMA = build_schema(
    route=TEXT,
    upload_id=ID,
    received_at=MOMENT,
    row_no=ID,
    field_name=TEXT,
    problem=TEXT,
    header=TEXT,
    raw_value=TEXT,
    reason=TEXT,
)
STAGING_RECEIPTS_SCHEMA = build_schema(
    upload_id=ID,
    filename=TEXT,
    status=TEXT,
    reason=TEXT,
    rows_read=COUNT_TYPE,
    rows_inserted=COUNT_TYPE,
    value_errors=COUNT_TYPE,
    first_error_row=ID,
    errors=ERRORS_TYPE,
)
VIOLATIONS_SCHEMA = build_schema(table_name=TEXT, rule=TEXT, row_id=ID, detail=TEXT)
MIGRATIONS_SCHEMA = build_schema(name=TEXT, applied_at=MOMENT)


class Warehouse:
    """Access to the tables under ``path``. All table state is read from storage rather than cached."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.staging = self._declared(
            STAGING_TABLE,
            ids=["staging_id"],
            lineage=build_schema(upload_id=ID, row_no=ID),
        )
        self.facts = PatchedTable(
            spark,
            f"{self.path}/{FACT_TABLE}",
            SCHEMAS[FACT_TABLE],
            ids=["fact_id", *FACT_GRAIN],
            lineage=build_schema(source_time=MOMENT, source_origin=TEXT, source_id=ID),
            partition_by="time_id",
        )
        self.dimensions = {
            dim: self._declared(dim.table, ids=[dim.id], max_folders=32)
            for dim in DIMENSIONS
        }

    def _declared(self, name: str, **options) -> Table:
        return Table(self.spark, f"{self.path}/{name}", SCHEMAS[name], **options)

    @property
    def tables(self) -> dict[str, Table]:
        """The staging table and the five star schema tables, keyed by name."""
        dimensions = {
            dimension.table: table for dimension, table in self.dimensions.items()
        }
        return {STAGING_TABLE: self.staging, **dimensions, FACT_TABLE: self.facts}

    @property
    def receipts(self) -> KeyedTable:
        """The load result of each report submitted to the star schema."""
        return KeyedTable(
            self.spark,
            f"{self.path}/import_receipts",
            RECEIPTS_SCHEMA,
            ["route", "upload_id"],
        )

    @property
    def receipt_errors(self) -> KeyedTable:
        """Error details for rejected reports, one row per error. A report may have any number of errors."""
        return KeyedTable(
            self.spark, f"{self.path}/receipt_errors", RECEIPT_ERRORS_SCHEMA, ERROR_KEY
        )

    @property
    def staging_receipts(self) -> KeyedTable:
        """The load result of each report submitted to staging."""
        return KeyedTable(
            self.spark,
            f"{self.path}/staging_receipts",
            STAGING_RECEIPTS_SCHEMA,
            ["upload_id"],
        )

    @property
    def migrations(self) -> Table:
        """The one-time migrations that have been applied to this warehouse."""
        return Table(self.spark, f"{self.path}/migrations", MIGRATIONS_SCHEMA)

    def violations(self, job: str) -> Table:
        """Return the table of constraint violations reported by a job's latest run."""
        return Table(self.spark, f"{self.path}/violations/{job}", VIOLATIONS_SCHEMA)

    def report_violations(self, job: str, violations: DataFrame) -> DataFrame:
        """Store a job's violations, warn if there are any, and return them."""
        table = self.violations(job)
        if count := table.overwrite(violations):
            log.warning(
                "%s found %d violations; they are listed in %s", job, count, table.path
            )
        return table.read()

    def members(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Read the current members of the given dimensions, or of all four by default."""
        return {
            dimension: self.dimensions[dimension].read()
            for dimension in dimensions or DIMENSIONS
        }

    def highest_id(self, dimension: Dimension) -> int:
        """Return the highest id used by the dimension or any fact, so that new ids never match orphaned facts."""
        return max(
            self.dimensions[dimension].highest(dimension.id),
            self.facts.highest(dimension.id),
        )

    def adopt(
        self, dataset: Dataset, table_names: Sequence[str] = WAREHOUSE_TABLES
    ) -> "Warehouse":
        """Initialize the given tables from a dataset's files without copying them, skipping tables that exist."""
        missing = [name for name in table_names if not self.tables[name].exists()]
        run_concurrently(
            self.spark,
            [partial(self.tables[name].adopt, dataset.path(name)) for name in missing],
        )
        return self
