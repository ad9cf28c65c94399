"""Resolve snapshot dates and validate a batch of reports before anything is written."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, inline, lit, to_date

from musterbook.functions.dates import (
    extract_banner_date,
    resolve_snapshot_date,
    validate_snapshot_date,
)
from musterbook.model import ARRIVAL_COLUMNS, MEASURES, NATURAL_KEYS
from musterbook.operators.aliases import Aliases, with_resolved_cell
from musterbook.operators.conform import conform_with_sources
from musterbook.operators.frames import (
    SizedFrame,
    is_within_broadcast_limit,
    join_salted,
    last_per_key,
    all_not_null,
    union_all,
)
from musterbook.operators.limits import (
    CHECKS,
    explain_finding,
    length_findings,
    decode_findings,
    range_findings,
)
from musterbook.operators.staging import canonicalize_keys, summarize
from musterbook.runtime import materialize

FACT_KEY = ("date", *NATURAL_KEYS)


@dataclass(frozen=True)
class ReportBatch:
    """A batch of decoded reports.

    ``uploads`` has ``upload_id``, ``received_at``, ``filename``, ``time_date`` (the date requested by the
    caller) and ``banner``. It may also have ``read_error`` and ``read_reason`` for decoding failures, and
    ``sort_name`` when timestamp ties need a tiebreaker other than the id. ``rows`` has ``upload_id``,
    ``row_no`` and ``cells``. ``route`` identifies the ingestion route, since ids are only unique within a route.
    """

    uploads: DataFrame
    rows: DataFrame
    route: str = "reports"


def resolve_upload_dates(uploads: DataFrame) -> DataFrame:
    """Add ``report_date``, ``snapshot_date``, ``date_source`` and ``date_error``.

    ``received_at`` is used as the current date, so a backlog gets the same dates as if processed on arrival.
    """
    received_date = to_date("received_at")
    resolved_date = resolve_snapshot_date(
        col("_reported"), col("time_date"), received_date
    )
    return (
        uploads.withColumn("_reported", extract_banner_date("banner"))
        .withColumn("_chosen", resolved_date)
        .withColumn(
            "_checked", validate_snapshot_date(col("_chosen.day"), received_date)
        )
        .selectExpr(
            *uploads.columns,
            "if(_reported IS NULL, NULL, _checked.date) AS report_date",
            "_checked.date AS snapshot_date",
            "_chosen.source AS date_source",
            "_checked.error AS date_error",
        )
    )


def validate_rows(rows: DataFrame, aliases: Aliases) -> DataFrame:
    """Conform report rows, normalize their natural keys, and add a ``findings`` bitmask of failed checks.

    Invalid rows keep their row number and cells in ``flagged``, so errors can be reported to the sender.
    """
    normalized = canonicalize_keys(conform_with_sources(rows, aliases))
    validated = normalized.withColumn("findings", range_findings() + length_findings())
    return validated.withColumn(
        "flagged", expr("if(findings = 0, NULL, struct(row_no, cells))")
    )


def summarize_validated_rows(validated: DataFrame) -> DataFrame:
    """Summarize the output of ``validate_rows`` per upload, retaining error counts and every flagged row."""
    error_aggs = [
        expr("bit_or(findings) AS findings"),
        expr("sum(bit_count(findings)) AS value_errors"),
        expr("min(row_no) FILTER (WHERE findings != 0) AS first_error_row"),
    ]
    return summarize(validated, "row_no", ["upload_id"], error_aggs, ["flagged"])


def summarize_reports(rows: DataFrame, aliases: Aliases) -> DataFrame:
    """Validate and aggregate report rows in a single pass, producing the summary used by loads and receipts."""
    return summarize_validated_rows(validate_rows(rows, aliases))


def _value_errors(summary: DataFrame) -> DataFrame:
    return (
        summary.selectExpr(
            "upload_id",
            "row_no",
            "flagged.cells",
            "if(describes, findings, overflows) AS findings",
        )
        .filter("findings != 0")
        .select("upload_id", "row_no", inline(decode_findings("findings")), "cells")
    )


def find_limit_violations(rows: DataFrame, aliases: Aliases) -> DataFrame:
    """Return ``upload_id``, ``row_no``, ``field_name`` and ``problem`` for each value that gets a report rejected.

    An overflowing sum is reported at the first source row of its fact.
    """
    return _value_errors(summarize_reports(rows, aliases)).drop("cells")


def build_import_receipts(reports: ReportBatch, summary: DataFrame) -> DataFrame:
    """Build one receipt per upload, with its date, row counts, validation errors and load status.

    ``summary`` comes from ``summarize_reports``. ``status`` is the read error if any, otherwise ``date_error``,
    ``bad_value`` or ``loaded``; ``reason`` explains read and date errors. ``errors`` lists each failed check
    once, however many rows fail it; use ``list_upload_errors`` for every occurrence.
    """
    counts = (
        summary.filter("NOT describes")
        .withColumn("is_fact", all_not_null(NATURAL_KEYS))
        .groupBy("upload_id")
        .agg(
            expr("sum(staged_rows) AS rows_read"),
            expr("sum(staged_rows) FILTER (WHERE NOT is_fact) AS incomplete_rows"),
            expr("count_if(is_fact) AS facts"),
            expr("bit_or(findings | overflows) AS findings"),
            expr("sum(value_errors + bit_count(overflows)) AS value_errors"),
            expr("min(if(overflows != 0, row_no, first_error_row)) AS first_error_row"),
        )
    )
    missing_columns = {"read_error", "read_reason", "sort_name"} - set(
        reports.uploads.columns
    )
    uploads = reports.uploads.selectExpr(
        "*", *(f"string(NULL) AS {column}" for column in sorted(missing_columns))
    )
    status = expr(
        "coalesce(read_error, CASE WHEN date_error IS NOT NULL THEN 'date_error'"
        " WHEN value_errors > 0 THEN 'bad_value' ELSE 'loaded' END)"
    )
    date_reason = (
        "if(date_source = 'request', 'The requested date', 'The date in the banner') || CASE date_error"
        " WHEN 'bad_format' THEN ' is not of the form YYYY-MM-DD.' WHEN 'bad_date' THEN ' is no real day.' END"
    )
    return (
        resolve_upload_dates(uploads)
        .join(counts, "upload_id", "left")
        .withColumns(
            {
                "route": lit(reports.route),
                "status": status,
                "errors": decode_findings("findings"),
            }
        )
        .selectExpr(
            "route",
            "upload_id",
            "received_at",
            "concat_ws(' ', route, sort_name) AS origin",
            "filename",
            "banner",
            "report_date",
            "snapshot_date",
            "date_source",
            "date_error",
            "status",
            f"nvl(read_reason, {date_reason}) AS reason",
            "zeroifnull(rows_read) AS rows_read",
            "zeroifnull(incomplete_rows) AS incomplete_rows",
            "zeroifnull(value_errors) AS value_errors",
            "first_error_row",
            "errors",
            "status = 'loaded' AS processed",
            "if(status = 'loaded', zeroifnull(rows_read), 0) AS rows_inserted",
            "if(status = 'loaded', zeroifnull(facts), 0) AS facts_written",
        )
    )


def list_upload_errors(
    receipts: DataFrame, summary: DataFrame, aliases: Aliases
) -> DataFrame:
    """Return every error of every rejected upload, with a ``problem`` code and a human-readable ``reason``.

    Value errors also have ``row_no`` and ``field_name`` and, except for overflowing sums, the ``header``
    and ``raw_value`` of the source cell.
    """
    upload_key = ["route", "upload_id", "received_at"]
    upload_errors = receipts.filter("status NOT IN ('loaded', 'bad_value')").selectExpr(
        *upload_key,
        "if(status = 'date_error', date_error, status) AS problem",
        "reason",
    )
    checked_aliases = {field: aliases[field] for field, _ in CHECKS if field in aliases}
    value_errors = (
        with_resolved_cell(_value_errors(summary), checked_aliases)
        .join(receipts.filter("value_errors > 0").select(upload_key), "upload_id")
        .withColumns({"raw_value": col("cell.value"), "reason": explain_finding()})
        .select(
            *upload_key,
            "row_no",
            "field_name",
            "problem",
            "cell.header",
            "raw_value",
            "reason",
        )
    )
    return union_all([value_errors, upload_errors])


def filter_accepted_uploads(
    summary: DataFrame, receipts: SizedFrame, *extra_columns: str
) -> DataFrame:
    """Filter ``summary`` to accepted uploads, adding their arrival columns, ``date`` and ``extra_columns``.

    Given a materialized summary, the result is cheap to reuse: it is either a broadcast join or materialized.
    The shuffle join is salted to handle skew from very large reports.
    """
    accepted = receipts.frame.filter("processed").selectExpr(
        *ARRIVAL_COLUMNS, "snapshot_date AS date", "rows_read", *extra_columns
    )
    if is_within_broadcast_limit(receipts.size):
        return summary.join(broadcast(accepted), "upload_id")
    return materialize(
        join_salted(summary, accepted, ["upload_id"], "rows_read", ["row_no"])
    )


def latest_facts(accepted: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest version of each fact from ``filter_accepted_uploads``, with its report's arrival columns."""
    versions = accepted.filter(all_not_null(NATURAL_KEYS)).select(
        *FACT_KEY, *MEASURES, *ARRIVAL_COLUMNS, *extra_columns
    )
    return last_per_key(versions, FACT_KEY, ARRIVAL_COLUMNS)
