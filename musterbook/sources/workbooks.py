"""Decode workbook archives on the executors.

Only a workbook's first sheet is read: cell A1 is a banner, row 2 holds the headers, and the rest is data.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from musterbook.functions.dates import report_date_from_banner
from musterbook.model import ID, INT, SCHEMAS, TEXT, build_schema
from musterbook.operators.constraints import format_violations
from musterbook.operators.reports import ReportBatch
from musterbook.runtime import materialize
from musterbook.sources import xlsx

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ROUTE = "file"
CELLS_PER_CHUNK = 50_000

SHEET_CHUNK_SCHEMA = build_schema(
    chunk=INT,
    status=TEXT,
    reason=TEXT,
    banner=TEXT,
    data_rows=ID,
    headers=ArrayType(TEXT),
    rows=ArrayType(build_schema(row_no=ID, values=ArrayType(TEXT))),
)


def _build_unique_headers(header_row: xlsx.RowValues, width: int) -> list[str]:
    """Name empty headers __EMPTY and rename duplicates of a header X to X_1, X_2 and so on."""
    names, seen = [], Counter()
    for header in header_row + [None] * (width - len(header_row)):
        header = "__EMPTY" if header is None else header
        names.append(f"{header}_{seen[header]}" if seen[header] else header)
        seen[header] += 1
    return names


def _iter_sheet_chunks(
    content: bytes | None, header_row: int, with_rows: bool
) -> Iterator[dict]:
    if not content:
        yield {"chunk": 0, "status": "no_data", "reason": "The file is empty."}
        return
    try:
        sheet = xlsx.read_first_sheet(content)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise anywhere in zip, zlib or XML parsing, and must not block the other files.
        yield {
            "chunk": 0,
            "status": "unreadable",
            "reason": f"The bytes are no readable .xlsx workbook: {error!a}",
        }
        return
    row_numbers = sorted(row_no for row_no in sheet if row_no > header_row)
    metadata = {
        "chunk": 0,
        "status": "ok",
        "banner": sheet.get(1, [None])[0],
        "data_rows": len(row_numbers),
    }
    if not (row_numbers and with_rows):
        yield metadata
        return
    headers = _build_unique_headers(
        sheet.get(header_row, []), max(map(len, sheet.values()))
    )
    rows_per_chunk = CELLS_PER_CHUNK // len(headers)
    for chunk_index, start in enumerate(range(0, len(row_numbers), rows_per_chunk)):
        rows = [
            (row_no, sheet.pop(row_no))
            for row_no in row_numbers[start : start + rows_per_chunk]
        ]
        yield metadata | {"chunk": chunk_index, "headers": headers, "rows": rows}


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    header_row: int,
    with_rows: bool,
) -> Iterator[pa.RecordBatch]:
    def build_output_batch(files: pa.RecordBatch, chunks: list[dict]) -> pa.RecordBatch:
        passthrough = files.drop_columns("content").take(
            [chunk["file"] for chunk in chunks]
        )
        decoded = pa.RecordBatch.from_pylist(chunks, schema)
        return pa.record_batch(
            passthrough.columns + decoded.columns,
            names=passthrough.schema.names + schema.names,
        )

    for files in batches:
        chunks, cell_count = [], 0
        for file_index, content in enumerate(files.column("content")):
            for chunk in _iter_sheet_chunks(content.as_py(), header_row, with_rows):
                chunks.append(chunk | {"file": file_index})
                cell_count += len(chunk.get("rows", ())) * len(chunk.get("headers", ()))
                if cell_count >= CELLS_PER_CHUNK:
                    yield build_output_batch(files, chunks)
                    chunks, cell_count = [], 0
        if chunks:
            yield build_output_batch(files, chunks)


def decode_sheets(
    files: DataFrame, header_row: int = 2, with_rows: bool = True
) -> DataFrame:
    """Replace each file's ``content`` with its ``size_bytes`` and its first sheet, in chunks of bounded size.

    Every file produces a chunk 0, whose ``status`` is ``ok``, or ``no_data`` or ``unreadable`` with a ``reason``.
    The first column must be the file's id; it and the other columns are passed through.
    """
    files = files.withColumn("size_bytes", octet_length("content").cast("bigint"))
    decode = partial(
        _decode_batches,
        schema=to_arrow_schema(SHEET_CHUNK_SCHEMA),
        header_row=header_row,
        with_rows=with_rows,
    )
    return files.mapInArrow(
        decode,
        StructType(files.drop("content").schema.fields + SHEET_CHUNK_SCHEMA.fields),
    )


def materialize_sheets(sheets: DataFrame, id_column: str = "file_id") -> DataFrame:
    """Materialize decoded sheets to avoid decoding twice, repartitioning to distribute large files across tasks."""
    return materialize(sheets.repartition(id_column, "chunk"))


def explode_sheet_rows(sheets: DataFrame, id_column: str = "file_id") -> DataFrame:
    """Explode decoded sheets into data rows with the file's id, ``row_no`` and ``cells`` (one per header)."""
    cells = "CAST(arrays_zip(headers, values) AS ARRAY<STRUCT<header: STRING, value: STRING>>) AS cells"
    return sheets.selectExpr(id_column, "headers", "inline(rows)").selectExpr(
        id_column, "row_no", cells
    )


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Explode decoded sheets into one row per data cell, with ``col_no``, ``header`` and ``value``."""
    cells = explode_sheet_rows(sheets).selectExpr(
        "file_id", "row_no", "posexplode(cells) AS (position, cell)"
    )
    return cells.selectExpr(
        "file_id", "row_no", "position + 1 AS col_no", "cell.header", "cell.value"
    )


def find_unreadable_files(sheets: DataFrame) -> DataFrame:
    """Return a violation record, including the reason, for each file that could not be decoded."""
    failed_df = sheets.where("status != 'ok'").select(
        "file_id", "filename", "status", "reason"
    )
    return format_violations(failed_df, "workbook_files", "readable", "file_id")


def read_workbooks(files: DataFrame, header_row: int = 2) -> DataFrame:
    """Return the data rows of every readable workbook as ``file_id``, ``row_no`` and ``cells``."""
    return explode_sheet_rows(
        decode_sheets(files.select("file_id", "content"), header_row)
    )


def build_workbook_catalog(files: DataFrame) -> DataFrame:
    """Build a catalog with each file's status, size, banner, report date and data row count."""
    sheets = decode_sheets(files.select("file_id", "content"), with_rows=False)
    report_date = report_date_from_banner("banner").alias("report_date")
    return sheets.select(
        "file_id", "status", "size_bytes", "banner", report_date, "data_rows"
    )


def select_declared_columns(uploads: DataFrame, table: str) -> DataFrame:
    """Select the columns in the table's declared schema, plus ``sort_name`` for uploads from a landing folder."""
    return uploads.select(
        *SCHEMAS[table].names, *({"sort_name"} & set(uploads.columns))
    )


def sheets_to_reports(sheets: DataFrame, id_column: str, route: str) -> ReportBatch:
    """Convert decoded sheets to a batch of reports."""
    sheets = materialize_sheets(sheets, id_column).withColumnRenamed(
        id_column, "upload_id"
    )
    uploads = sheets.where("chunk = 0").selectExpr(
        *(
            column
            for column in sheets.columns
            if column not in SHEET_CHUNK_SCHEMA.names
        ),
        "banner",
        "nullif(status, 'ok') AS read_error",
        "reason AS read_reason",
    )
    return ReportBatch(uploads, explode_sheet_rows(sheets, "upload_id"), route)


def decode_workbook_reports(files: DataFrame) -> ReportBatch:
    """Decode ``workbook_files`` into a batch of reports."""
    return sheets_to_reports(
        decode_sheets(select_declared_columns(files, "workbook_files")),
        "file_id",
        FILE_ROUTE,
    )
