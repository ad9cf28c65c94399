"""Compare workbook and payload queries against a simple reference decoder followed by SQL."""

import base64
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook.model import SCHEMAS
from musterbook.queries import files, files_sql, loads_sql, reports_sql, streams
from tests.spreadsheets import parse_reference_grid, extract_reference_rows
from tests.support import (
    make_arrow_table,
    assert_same_but_for_new_ids,
    assert_same_rows,
    run_sql,
)


def decode_reference_upload(upload: dict, content: bytes | None) -> dict:
    grid = parse_reference_grid(content)
    status = "no_data" if not content else "unreadable" if grid is None else "ok"
    size = None if content is None else len(content)
    rows = extract_reference_rows(grid or {})
    metadata = (
        {"banner": grid.get((1, 1)), "data_rows": len(rows), "ok_size": size}
        if status == "ok"
        else {}
    )
    return upload | metadata | {"status": status, "size": size, "rows": rows}


def decode_reference_files(data_dir: str) -> list[dict]:
    workbook_files = pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist()
    return [
        decode_reference_upload(file | {"upload_id": file["file_id"]}, file["content"])
        for file in workbook_files
    ]


def decoded_payload(stored: dict) -> dict:
    upload = {"upload_id": stored["payload_id"], "received_at": stored["received_at"]}
    try:
        body = json.loads(stored["body"] or "")
    except json.JSONDecodeError:
        body = None
    if not isinstance(body, dict):
        return upload | {"status": "bad_json", "rows": {}}
    upload |= {"filename": body.get("filename"), "time_date": body.get("timeDate")}
    return decode_reference_upload(
        upload, base64.urlsafe_b64decode((body.get("data") or "") + "==")
    )


def decode_reference_payloads(data_dir: str) -> list[dict]:
    return list(
        map(
            decoded_payload,
            pq.read_table(f"{data_dir}/upload_payloads.parquet").to_pylist(),
        )
    )


def columns(uploads: list[dict], *names: str) -> list[tuple]:
    return [tuple(upload.get(name) for name in names) for upload in uploads]


def flatten_upload_rows(uploads: list[dict]) -> list[tuple]:
    return [
        (upload["upload_id"], row_no, cells)
        for upload in uploads
        for row_no, cells in upload["rows"].items()
    ]


def run_sql_on_decoded(
    statement: str, uploads: list[dict], data_dir: str, work_dir: Path
) -> list[tuple]:
    """Run SQL on a copy of the dataset, with its report tables replaced by the readable ``uploads``."""
    for table in SCHEMAS:
        shutil.copyfile(f"{data_dir}/{table}.parquet", work_dir / f"{table}.parquet")
    readable_uploads = [upload for upload in uploads if upload["status"] == "ok"]
    pq.write_table(
        make_arrow_table("report_uploads", readable_uploads),
        work_dir / "report_uploads.parquet",
    )
    pq.write_table(
        make_arrow_table("report_rows", flatten_upload_rows(readable_uploads)),
        work_dir / "report_rows.parquet",
    )
    return run_sql(str(work_dir), statement)[1]


def test_read_workbooks(spark, data_dir):
    rows = flatten_upload_rows(decode_reference_files(data_dir))
    expected = [
        (id_, row_no, col_no, *cell)
        for id_, row_no, cells in rows
        for col_no, cell in enumerate(cells, 1)
    ]
    assert_same_rows(files.read_workbooks(spark, data_dir), expected)


def test_workbook_catalog(spark, data_dir, tmp_path):
    uploads = decode_reference_files(data_dir)
    months = {
        row[0]: row[1]
        for row in run_sql_on_decoded(
            reports_sql.RESOLVE_SNAPSHOT_DATES, uploads, data_dir, tmp_path
        )
    }
    uploads_with_month = [
        upload | {"month": months.get(upload["file_id"])} for upload in uploads
    ]
    expected = columns(
        uploads_with_month, "file_id", "status", "size", "banner", "month", "data_rows"
    )
    assert_same_rows(files.workbook_catalog(spark, data_dir), expected)


def test_read_payloads(spark, data_dir):
    uploads = decode_reference_payloads(data_dir)
    expected = columns(
        uploads,
        "upload_id",
        "status",
        "filename",
        "time_date",
        "ok_size",
        "banner",
        "data_rows",
    )
    assert_same_rows(files.read_payloads(spark, data_dir), expected)
    assert_same_rows(
        files.read_workbook_payloads(spark, data_dir), flatten_upload_rows(uploads)
    )


@pytest.mark.parametrize(
    "query", [files.ingest_workbooks, streams.stream_ingest_workbooks]
)
def test_workbooks_load_into_empty_star_schema(spark, data_dir, tmp_path, query):
    expected = run_sql_on_decoded(
        files_sql.FACTS_OF_DECODED_FILES,
        decode_reference_files(data_dir),
        data_dir,
        tmp_path,
    )
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_every_payload_gets_a_receipt(spark, data_dir, tmp_path):
    uploads = decode_reference_payloads(data_dir)
    expected = run_sql_on_decoded(
        files_sql.RECEIPTS_OF_DECODED_PAYLOADS, uploads, data_dir, tmp_path
    )
    expected += [
        (*upload, None, 0, 0, 0, 0)
        for upload in columns(uploads, "upload_id", "status")
        if upload[1] != "ok"
    ]
    assert_same_rows(files.ingest_payloads(spark, data_dir), expected)


def test_streamed_payloads_merge_into_existing_star_schema(spark, data_dir, tmp_path):
    expected = run_sql_on_decoded(
        loads_sql.INGEST_REPORTS_WITHOUT_NEW_IDS,
        decode_reference_payloads(data_dir),
        data_dir,
        tmp_path,
    )
    assert_same_but_for_new_ids(
        streams.stream_ingest_payloads(spark, data_dir).collect(), expected
    )


def test_all_upload_errors_are_logged(spark, data_dir, tmp_path):
    expected = []
    for source, uploads in {
        "file": decode_reference_files(data_dir),
        "json": decode_reference_payloads(data_dir),
    }.items():
        errors = run_sql_on_decoded(
            files_sql.ERRORS_OF_DECODED_UPLOADS, uploads, data_dir, tmp_path
        )
        errors += [
            (id_, None, None, status, None, None)
            for id_, status in columns(uploads, "upload_id", "status")
        ]
        expected += [(source, *error) for error in errors if error[3] != "ok"]
    logged_errors = files.upload_error_log(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in logged_errors], expected)
    assert all(row.reason.strip() for row in logged_errors)
