"""Queries that read and ingest uploaded workbooks and JSON payloads."""

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans import ingest
from musterbook.queries.workspace import facts_by_file, create_scratch_warehouse
from musterbook.sources import payloads, workbooks
from musterbook.sources.dataset import Dataset


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data cells of each workbook's first sheet. Unreadable files are reported without failing the job."""
    dataset = Dataset(spark, data_dir)
    sheets = workbooks.materialize_sheets(
        workbooks.decode_sheets(dataset.workbook_files())
    )
    create_scratch_warehouse(dataset).report_violations(
        "read_workbooks", workbooks.find_unreadable_files(sheets)
    )
    return workbooks.explode_sheet_cells(sheets)


def workbook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's read status, size, banner and reporting month."""
    return workbooks.build_workbook_catalog(Dataset(spark, data_dir).workbook_files())


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoding status and workbook metadata for each JSON payload."""
    sheets = payloads.decode_payloads(
        Dataset(spark, data_dir).upload_payloads(), with_rows=False
    )
    size_expr = "if(status = 'ok', size_bytes, NULL) AS size_bytes"
    return sheets.selectExpr(
        "payload_id",
        "status",
        "filename",
        "time_date",
        size_expr,
        "banner",
        "data_rows",
    )


def read_workbook_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of workbooks embedded in JSON payloads, as arrays of cells."""
    return payloads.read_workbook_payloads(Dataset(spark, data_dir).upload_payloads())


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from raw workbook bytes and return each fact with its source file."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    ingest.ingest_workbooks(
        warehouse, dataset.workbook_files(), aliases=dataset.aliases()
    )
    return facts_by_file(warehouse)


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from JSON payloads and return receipts counting the facts written and still current."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    ingest.ingest_payloads(warehouse, dataset.upload_payloads(), dataset.aliases())
    return ingest.get_receipts_with_current_totals(warehouse).selectExpr(
        "upload_id AS payload_id",
        "status",
        "if(processed, snapshot_date, NULL) AS snapshot_date",
        "rows_inserted",
        "facts_written",
        "facts_current",
        "current_workers",
    )


def upload_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every error in rejected workbooks and JSON payloads with its position, offending cell and reason."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(dataset)
    aliases = dataset.aliases()
    ingest.validate_reports(
        warehouse, workbooks.decode_workbook_reports(dataset.workbook_files()), aliases
    )
    ingest.validate_reports(
        warehouse, payloads.decode_payload_reports(dataset.upload_payloads()), aliases
    )
    return (
        ingest.get_error_log(warehouse)
        .drop("received_at")
        .withColumnRenamed("upload_id", "source_id")
    )
