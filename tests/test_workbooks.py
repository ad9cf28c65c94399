import base64
import io
import json
import os
import subprocess
import sys
import zipfile
from datetime import datetime

import pytest
from pyspark import cloudpickle

from musterbook.sources import payloads, workbooks, xlsx
from musterbook.sources.landing import scan_folder
from tests.spreadsheets import payload, make_workbook, workbook_from_xml
from tests.support import NOON, to_multiset, frame

RICH_TEXT = '<r><rPr><b/></rPr><t>ri</t></r><r><t xml:space="preserve">ch </t></r><rPh><t>guide</t></rPh>'


def make_workbook_files_df(spark, *contents):
    return frame(
        spark,
        "workbook_files",
        [(id_, NOON, "f", None, content) for id_, content in enumerate(contents)],
    )


@pytest.mark.parametrize(
    "cell, value",
    [
        ('t="s"><v>0</v>', " a&b "),
        ('t="s"><v>1</v>', "rich "),
        (f't="inlineStr"><is>{RICH_TEXT}</is>', "rich "),
        ('t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is>', "a\rb_x0041_"),
        ("><v>12345.0</v>", "12345"),
        ("><v>0.45000000000000001</v>", "0.45"),
        ("><v>1.2345678E7</v>", "12345678"),
        ("><v>1E21</v>", "1000000000000000000000"),
        ("><v>1e-7</v>", "0.0000001"),
        ("><v>-0</v>", "0"),
        ("><v>007</v>", "7"),
        ('t="b"><v>1</v>', "true"),
        ('t="b"><v>0</v>', "false"),
        ("><f>1+1</f><v>2</v>", "2"),
        ('t="str"><f>A1</f><v>saved</v>', "saved"),
        ('t="e"><v>#N/A</v>', None),
        ("><f>1+1</f>", None),
        ('s="1">', None),
    ],
)
def test_parses_stored_cell_values(cell, value):
    shared_strings = f"<si><t> a&amp;b </t></si><si>{RICH_TEXT}</si>"
    content = workbook_from_xml(
        f'<row r="3"><c r="A3" {cell}</c><c r="B3"><v>1</v></c></row>', shared_strings
    )
    assert xlsx.read_first_sheet(content) == {3: [value, "1"]}


def test_handles_sparse_or_missing_cell_references():
    rows_xml = '<row><c><v>1</v></c><c r="AB1"><v>2</v></c><c><v>3</v></c></row><row r="7"/><row><c/><c><v>4</v></c></row>'
    strict_workbook = workbook_from_xml(
        rows_xml, namespace="http://purl.oclc.org/ooxml/spreadsheetml/main"
    )
    assert xlsx.read_first_sheet(strict_workbook) == {
        1: ["1", *[None] * 26, "2", "3"],
        8: [None, "4"],
    }


def test_headers_get_unique_names_and_rows_are_padded_to_max_width(spark):
    content = make_workbook(
        [["banner"], ["X", None, "X", 5], [], ["a"], [None, None, None, None, "e"]]
    )
    headers = ["X", "__EMPTY", "X_1", "5", "__EMPTY_1"]
    assert to_multiset(
        workbooks.read_workbooks(make_workbook_files_df(spark, content))
    ) == to_multiset(
        [
            (0, 4, list(zip(headers, ["a", *[None] * 4]))),
            (0, 5, list(zip(headers, [*[None] * 4, "e"]))),
        ]
    )


def test_multi_chunk_sheet_round_trips_as_single_report(spark):
    row_count = workbooks.CELLS_PER_CHUNK // 10 * 2 + 1
    content = make_workbook(
        [[], list("abcdefghij"), *([number] for number in range(row_count))]
    )
    reports = workbooks.decode_workbook_reports(make_workbook_files_df(spark, content))
    assert reports.uploads.count() == 1
    assert to_multiset(
        reports.rows.selectExpr("row_no", "cells[0].value")
    ) == to_multiset((n + 3, str(n)) for n in range(row_count))


def test_corrupt_files_are_reported_and_produce_no_rows(spark):
    # The corruption is synthetic; in the last file it occurs after a valid row.
    valid_workbook = make_workbook([[], ["h"], ["v"]])
    bad_string_index = workbook_from_xml('<row r="3"><c t="s"><v>5</v></c></row>')
    malformed_xml = workbook_from_xml('<row r="3"><c><v>1</v></c></row><row>')
    sheets_df = workbooks.decode_sheets(
        make_workbook_files_df(
            spark,
            valid_workbook,
            None,
            b"",
            valid_workbook[:-40],
            b"h\nv",
            bad_string_index,
            malformed_xml,
        )
    )
    assert to_multiset(workbooks.explode_sheet_cells(sheets_df)) == to_multiset(
        [(0, 3, 1, "h", "v")]
    )
    status_by_file = {
        row.row_id: json.loads(row.detail)["status"]
        for row in workbooks.find_unreadable_files(sheets_df).collect()
    }
    assert status_by_file == {1: "no_data", 2: "no_data"} | dict.fromkeys(
        [3, 4, 5, 6], "unreadable"
    )


def test_scan_folder_reads_nested_files_with_metadata(spark, tmp_path):
    partition_dir = tmp_path / "in box" / "2025" / "time_date=2025%2F12"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a b%.XLSX").write_bytes(make_workbook([[], ["h"], ["v"]]))
    os.utime(partition_dir / "a b%.XLSX", (86_400, 86_400))
    files_df = scan_folder(spark, tmp_path / "in box")
    assert to_multiset(files_df.select("received_at", "time_date")) == to_multiset(
        [(datetime(1970, 1, 2), "2025/12")]
    )
    assert to_multiset(
        workbooks.read_workbooks(files_df).drop("file_id")
    ) == to_multiset([(3, [("h", "v")])])


def test_workbook_exceeding_cell_limit_is_rejected(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_CELLS", 3)
    [chunk] = workbooks._iter_sheet_chunks(
        make_workbook([[], ["a", "b"], [1, 2]]), header_row=2, with_rows=True
    )
    assert chunk["status"] == "unreadable" and "more than 3 cells" in chunk["reason"]


def test_decoder_unpickles_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['musterbook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(workbooks._decode_batches),
        check=True,
    )


def get_payload_statuses(spark, bodies) -> list[str]:
    payloads_df = frame(
        spark, "upload_payloads", [(id_, NOON, body) for id_, body in enumerate(bodies)]
    )
    return [
        row.status
        for row in sorted(
            payloads.decode_payloads(payloads_df, with_rows=False).collect()
        )
    ]


def test_payload_statuses(spark):
    # The malformed bodies are synthetic test data.
    content = make_workbook([["banner"], ["h"], ["v"]])
    valid_body = payload(content)
    encodings = [
        base64.encodebytes(content).replace(b"\n", b"\r\n"),
        base64.urlsafe_b64encode(content).rstrip(b"="),
    ]
    expected = {
        **dict.fromkeys(
            [
                valid_body,
                f" {valid_body}\n",
                payload(content, size={"a": []}, type=5, extra=[1]),
            ],
            "ok",
        ),
        **dict.fromkeys(
            [payload(b"", data=encoded.decode()) for encoded in encodings], "ok"
        ),
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                "5",
                valid_body[:-1],
                f"[{valid_body}]",
                f"{valid_body}x",
                f"{valid_body},{valid_body}",
            ],
            "bad_json",
        ),
        **dict.fromkeys(
            ["{'data': 'a'}", '{"size": NaN}', '{"data": "a",}', valid_body + ",{}] x"],
            "bad_json",
        ),
        **dict.fromkeys(
            ["{}", '{"data": null}', '{"data": ""}', '{"Data": "YQ=="}'], "no_data"
        ),
        **dict.fromkeys(
            ['{"data": "%%%"}', '{"data": " "}', '{"data": 12}', payload(content[:99])],
            "unreadable",
        ),
    }
    assert dict(zip(expected, get_payload_statuses(spark, expected))) == expected


def test_decodes_payload_larger_than_20_mb(spark):
    content = io.BytesIO(make_workbook([["banner"]]))
    with zipfile.ZipFile(content, "a") as archive:
        archive.writestr("xl/media/image.bin", bytes(16_000_000))
    assert get_payload_statuses(spark, [payload(content.getvalue())]) == ["ok"]
