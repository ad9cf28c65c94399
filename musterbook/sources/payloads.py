"""Parse JSON uploads that contain a base64-encoded workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    replace,
    substring_index,
    try_to_binary,
    xxhash64,
)

from musterbook.model import INT_MAX
from musterbook.operators.reports import ReportBatch
from musterbook.sources.workbooks import (
    select_declared_columns,
    decode_sheets,
    sheets_to_reports,
    explode_sheet_rows,
)

JSON_ROUTE = "json"
# Only these fields are parsed; an upload's declared type and size are not trusted.
BODY_SCHEMA = "STRUCT<filename: STRING, data: STRING, timeDate: STRING>"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(INT_MAX),
}


def files_to_payloads(files: DataFrame) -> DataFrame:
    """Convert landed files, each containing one upload body, to the ``upload_payloads`` layout."""
    body = "try_validate_utf8(string(content)) AS body"
    return files.selectExpr("file_id AS payload_id", "received_at", body, "sort_name")


def decode_base64(text: Column) -> Column:
    """Decode standard or URL-safe base64, allowing line breaks and missing padding. Return null if invalid."""
    normalized = replace(replace(text, lit("-"), lit("+")), lit("_"), lit("/"))
    return try_to_binary(substring_index(normalized, "=", 1), lit("base64"))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each ``body`` with ``filename``, ``time_date``, the decoded ``content`` and any ``body_error``."""
    # Spark's parser ignores trailing content after an object, so wrap the body in an array followed by a
    # sentinel (``seal``) that it cannot contain. The sentinel is second only if the body is exactly one value.
    wrapped_body = expr("""concat('[', body, ',{"data":"', seal, '"}]')""")
    body_error = expr(
        "CASE WHEN upload IS NULL THEN 'bad_json' WHEN nvl(upload.data, '') = '' THEN 'no_data'"
        " WHEN nvl(octet_length(content), 0) = 0 THEN 'unreadable' END AS body_error"
    )
    return (
        payloads.withColumn("seal", F.hex(xxhash64("body")))
        .withColumn(
            "parsed",
            from_json(wrapped_body, f"ARRAY<{BODY_SCHEMA}>", STRICT_JSON_OPTIONS),
        )
        .withColumn("upload", expr("if(get(parsed, 1).data = seal, parsed[0], NULL)"))
        .withColumn("content", decode_base64(col("upload.data")))
        .select(
            *(column for column in payloads.columns if column != "body"),
            "upload.filename",
            col("upload.timeDate").alias("time_date"),
            "content",
            body_error,
        )
    )


def decode_payloads(payloads: DataFrame, with_rows: bool = True) -> DataFrame:
    """Parse JSON uploads and apply ``decode_sheets``. The resulting ``status`` may also be ``bad_json``."""
    sheets = decode_sheets(
        parse_payloads(select_declared_columns(payloads, "upload_payloads")),
        with_rows=with_rows,
    )
    reason = expr(
        "CASE body_error WHEN 'bad_json' THEN 'The body is not one well-formed JSON object.'"
        " WHEN 'no_data' THEN 'The member data is missing or empty.'"
        " WHEN 'unreadable' THEN 'The member data is not base64.' ELSE reason END"
    )
    return sheets.withColumns(
        {"status": coalesce("body_error", "status"), "reason": reason}
    ).drop("body_error")


def read_workbook_payloads(payloads: DataFrame) -> DataFrame:
    """Return the data rows of every readable upload as ``payload_id``, ``row_no`` and ``cells``."""
    return explode_sheet_rows(decode_payloads(payloads), "payload_id")


def decode_payload_reports(payloads: DataFrame) -> ReportBatch:
    """Decode ``upload_payloads`` into a batch of reports."""
    return sheets_to_reports(decode_payloads(payloads), "payload_id", JSON_ROUTE)
