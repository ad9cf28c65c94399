"""Staged import: append conformed rows to staging, then load the whole staging table for one snapshot date."""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit

from musterbook.functions.dates import ISO_DATE_PATTERN, date_literal
from musterbook.functions.spelling import CURRENT_RULES, Rules
from musterbook.functions.text import WHITESPACE
from musterbook.model import ID, MOMENT, SOURCE_COLUMNS, STAGING_FIELDS, TEXT, TIME
from musterbook.operators.aliases import DEFAULT_ALIASES, Aliases
from musterbook.operators.conform import conform_with_sources
from musterbook.operators.dimensions import extract_distinct_members, create_date_df
from musterbook.operators.frames import SizedFrame, broadcast_if_small, measure
from musterbook.operators.keys import assign_ordered_keys
from musterbook.operators.limits import (
    describe_findings,
    length_findings,
    decode_findings,
    range_findings,
)
from musterbook.operators.staging import canonicalize_keys, summarize
from musterbook.plans.star_load import StarLoad, load_dimension
from musterbook.runtime import run_concurrently, materialize
from musterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadRejectedError(Exception):
    """Raised when a load fails validation, before any table is modified."""


@dataclass(frozen=True)
class ImportResult:
    """Result of a staged load: whether it completed, its snapshot date, and the reason if it did not complete."""

    processed: bool
    snapshot_date: date | None = None
    reason: str | None = None


def stage_rows(
    warehouse: Warehouse,
    rows: DataFrame,
    aliases: Aliases = DEFAULT_ALIASES,
    files: DataFrame | None = None,
) -> DataFrame:
    """Conform report rows, append them to staging in upload and row order, and return the receipts.

    An upload is rejected entirely if any number is out of range for staging. Rows are not deduplicated:
    a row staged twice is counted twice in the next load. If ``files`` (the uploads of decoded files)
    is provided, every file gets a receipt, even if it is unreadable or has no rows.
    """
    conformed = conform_with_sources(rows, aliases).withColumn(
        "findings", range_findings()
    )
    conformed = materialize(
        conformed.select("upload_id", "row_no", *STAGING_FIELDS, "findings")
    )
    upload_stats = conformed.groupBy("upload_id").agg(
        expr("count(*) AS rows_read"),
        expr("if(bit_or(findings) = 0, count(*), 0) AS rows_inserted"),
        expr("sum(bit_count(findings)) AS value_errors"),
        expr("min(row_no) FILTER (WHERE findings != 0) AS first_error_row"),
        expr("bit_or(findings) AS errors"),
    )
    file_columns = ["filename", "read_error", "read_reason"]
    if files is None:
        upload_stats = upload_stats.withColumns(
            dict.fromkeys(file_columns, lit(None).cast(TEXT))
        )
    else:
        upload_stats = files.select("upload_id", *file_columns).join(
            upload_stats, "upload_id", "left"
        )
    status = expr("nvl(read_error, if(value_errors > 0, 'bad_value', 'staged'))")
    receipts = materialize(
        upload_stats.fillna(0, ["rows_read", "rows_inserted", "value_errors"])
        .withColumns(
            {
                "errors": decode_findings("errors"),
                "status": status,
                "reason": col("read_reason"),
            }
        )
        .drop("read_error", "read_reason")
    )
    rejected_ids = broadcast_if_small(
        receipts.filter("value_errors > 0").select("upload_id")
    )
    accepted_rows = conformed.join(rejected_ids, "upload_id", "left_anti")
    max_id = warehouse.staging.highest("staging_id")
    warehouse.staging.append(
        assign_ordered_keys(
            accepted_rows, "staging_id", ["upload_id", "row_no"], max_id
        )
    )
    warehouse.staging_receipts.upsert(receipts)
    return receipts


def clear_staging(warehouse: Warehouse) -> None:
    """Truncate the staging table, including any rows skipped by a load."""
    warehouse.staging.truncate()


def resolve_import_date(requested: str | date | None) -> date:
    """Parse and validate the requested YYYY-MM-DD snapshot date, defaulting to today in UTC."""
    text = str(requested or "").strip(WHITESPACE)
    if not text:
        return datetime.now(UTC).date()
    if not re.fullmatch(ISO_DATE_PATTERN, text):
        raise LoadRejectedError(f"bad_format: {text!r} is not of the form YYYY-MM-DD")
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise LoadRejectedError(f"bad_date: {text} is no real day") from None


def _summarize_and_validate_staging(
    warehouse: Warehouse, import_date: date, rules: Rules
) -> SizedFrame:
    """Aggregate all staged rows, raising ``LoadRejectedError`` if a value exceeds its column's limits."""
    summary = summarize(
        canonicalize_keys(warehouse.staging.read(), rules), "staging_id"
    )
    null_source_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in zip(SOURCE_COLUMNS, (MOMENT, TEXT, ID))
    }
    violations = length_findings() + col("overflows")
    dated = summary.withColumns(
        {
            "date": date_literal(import_date),
            "findings": violations,
            **null_source_columns,
        }
    )
    sized_summary = measure(dated, findings=bit_or("findings"))
    if findings := sized_summary.figures["findings"]:
        raise LoadRejectedError(f"bad_value: {describe_findings(findings)}")
    return sized_summary


def process_import(
    warehouse: Warehouse,
    snapshot_date: str | date | None = None,
    rules: Rules = CURRENT_RULES,
    now: datetime | None = None,
    stop_after: Literal["members", "facts"] | None = None,
) -> ImportResult:
    """Load all staged rows into the star schema for one snapshot date, then truncate staging.

    Rows are summed by natural key, and the sums replace the matching facts for that date. If the date
    is invalid or a value exceeds its column's limits, no table is modified and the result gives the reason.

    ``stop_after`` ends the load early, for example to review new dimension members first. As with any
    interrupted load, the next run completes it.
    """
    staged_row_count = warehouse.staging.max_rows()
    try:
        import_date = resolve_import_date(snapshot_date)
        summary = (
            _summarize_and_validate_staging(warehouse, import_date, rules)
            if staged_row_count
            else None
        )
    except LoadRejectedError as error:
        log.warning("The staged load into %s was refused: %s", warehouse.path, error)
        return ImportResult(processed=False, reason=str(error))

    dates = create_date_df(warehouse.spark, import_date)
    if summary is None:
        load_dimension(warehouse, TIME, extract_distinct_members(dates, TIME))
        return ImportResult(True, import_date)

    load = StarLoad(warehouse, summary.frame, summary.rows, dates)
    steps = [
        partial(load.locate, summary.frame),
        partial(load.add_members, ["staging_id"], rules, now),
    ]
    incoming, _ = run_concurrently(warehouse.spark, steps)
    if stop_after == "members":
        return ImportResult(False, import_date, "stopped after the members")
    load.upsert(incoming)
    if stop_after == "facts":
        return ImportResult(False, import_date, "stopped after the facts")
    if warehouse.staging.max_rows() != staged_row_count:
        return ImportResult(
            False,
            import_date,
            "rows were staged during the load; run it again to include them",
        )
    clear_staging(warehouse)
    return ImportResult(True, import_date)
