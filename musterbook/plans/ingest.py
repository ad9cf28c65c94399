"""Ingest a batch of reports in one job, with the same result as loading them sequentially.

Date resolution, validation and aggregation are per report. A fact takes its measures from the latest report
that contains it, and a new factory takes its attributes from the earliest. The staging table is bypassed
because appending to it again on a retry would double-count the measures.
"""

from datetime import date, datetime
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from musterbook.functions.text import clean_text
from musterbook.model import ARRIVAL_COLUMNS, SOURCE_COLUMNS
from musterbook.operators.aliases import DEFAULT_ALIASES, Aliases
from musterbook.operators.frames import measure
from musterbook.operators.reports import (
    ReportBatch,
    filter_accepted_uploads,
    build_import_receipts,
    latest_facts,
    summarize_reports,
    list_upload_errors,
)
from musterbook.plans.star_load import StarLoad
from musterbook.runtime import run_concurrently
from musterbook.sources.landing import scan_folder
from musterbook.sources.payloads import files_to_payloads, decode_payload_reports
from musterbook.sources.warehouse import Warehouse
from musterbook.sources.workbooks import decode_workbook_reports


class ValidatedBatch:
    """A batch of validated, aggregated reports with resolved dates, not yet written to the warehouse."""

    def __init__(self, reports: ReportBatch, aliases: Aliases):
        self.aliases = aliases
        self.summary = measure(summarize_reports(reports.rows, aliases))
        self.receipts = measure(
            build_import_receipts(reports, self.summary.frame),
            refused=expr("count_if(NOT processed)"),
        )

    def accepted(self) -> DataFrame:
        return filter_accepted_uploads(self.summary.frame, self.receipts)

    def record_errors(self, warehouse: Warehouse) -> None:
        if self.receipts.figures["refused"]:
            warehouse.receipt_errors.upsert(
                list_upload_errors(
                    self.receipts.frame, self.summary.frame, self.aliases
                )
            )

    def record_receipts(self, warehouse: Warehouse) -> DataFrame:
        """Upsert the receipts into the audit table, replacing earlier receipts for the same uploads."""
        warehouse.receipts.upsert(self.receipts.frame)
        return self.receipts.frame


def validate_reports(
    warehouse: Warehouse, reports: ReportBatch, aliases: Aliases = DEFAULT_ALIASES
) -> DataFrame:
    """Dry run: write receipts and errors without loading any data. Best run against a separate warehouse."""
    batch = ValidatedBatch(reports, aliases)
    batch.record_errors(warehouse)
    return batch.record_receipts(warehouse)


def ingest_reports(
    warehouse: Warehouse,
    reports: ReportBatch,
    aliases: Aliases = DEFAULT_ALIASES,
    now: datetime | None = None,
) -> DataFrame:
    """Load decoded reports into the star schema and return one receipt per report. Receipts are written last.

    A report that is unreadable, has an invalid date or contains a value that cannot be stored is rejected in full.
    """
    batch = ValidatedBatch(reports, aliases)

    def load_accepted_reports() -> None:
        accepted = batch.accepted()
        dates = batch.receipts.frame.filter("processed").selectExpr(
            "snapshot_date AS date"
        )
        loader = StarLoad(warehouse, accepted, batch.summary.rows, dates)
        latest = latest_facts(accepted).withColumnsRenamed(
            dict(zip(ARRIVAL_COLUMNS, SOURCE_COLUMNS))
        )
        tasks = [
            partial(loader.locate, latest),
            partial(loader.add_members, [*ARRIVAL_COLUMNS, "row_no"], now=now),
        ]
        loader.upsert(run_concurrently(warehouse.spark, tasks)[0])

    run_concurrently(
        warehouse.spark,
        [load_accepted_reports, partial(batch.record_errors, warehouse)],
    )
    return batch.record_receipts(warehouse)


def ingest_workbooks(
    warehouse: Warehouse,
    files: DataFrame | str | PathLike,
    snapshot_date: str | date | None = None,
    aliases: Aliases = DEFAULT_ALIASES,
) -> DataFrame:
    """Load a ``workbook_files`` table, or every file in a folder, and return the receipts.

    ``snapshot_date`` is the default for files without a ``time_date``; a banner date still takes precedence.
    """
    if not isinstance(files, DataFrame):
        files = scan_folder(warehouse.spark, files)
    if snapshot_date:
        files = files.withColumn(
            "time_date", coalesce(clean_text("time_date"), lit(str(snapshot_date)))
        )
    return ingest_reports(warehouse, decode_workbook_reports(files), aliases)


def ingest_payloads(
    warehouse: Warehouse,
    payloads: DataFrame | str | PathLike,
    aliases: Aliases = DEFAULT_ALIASES,
) -> DataFrame:
    """Load an ``upload_payloads`` table, or a folder with one payload per file, and return the receipts."""
    if not isinstance(payloads, DataFrame):
        payloads = files_to_payloads(scan_folder(warehouse.spark, payloads))
    return ingest_reports(warehouse, decode_payload_reports(payloads), aliases)


def get_receipts_with_current_totals(warehouse: Warehouse) -> DataFrame:
    """Return all receipts, with the count and worker total of each report's facts not superseded by a later load."""
    current_totals = (
        warehouse.facts.read(lineage=True)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            count("*").alias("facts_current"),
            F.sum("total_workers").alias("current_workers"),
        )
        .withColumnsRenamed(dict(zip(SOURCE_COLUMNS, ARRIVAL_COLUMNS)))
    )
    receipts = warehouse.receipts.read().join(
        current_totals, list(ARRIVAL_COLUMNS), "left"
    )
    return receipts.fillna(0, ["facts_current", "current_workers"])


def get_error_log(warehouse: Warehouse) -> DataFrame:
    """Return all errors for currently rejected uploads, each with its position, offending cell and reason."""
    rejected = warehouse.receipts.read().filter("NOT processed")
    return warehouse.receipt_errors.read().join(
        rejected, ["route", "upload_id", "received_at"], "left_semi"
    )
