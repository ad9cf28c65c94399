"""Builders for small test workbooks, and a deliberately naive reference parser to validate the production parser."""

import base64
import io
import json
import re
import zipfile
import zlib
from collections.abc import Mapping, Sequence
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

import numpy as np

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
    items = "".join(
        f'<Relationship Id="{id_}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for id_, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{items}</Relationships>'


def workbook_from_xml(
    rows_xml: str, shared_strings_xml: str = "", namespace: str = SPREADSHEET_NS
) -> bytes:
    """Build a workbook whose first sheet contains ``rows_xml`` but is stored after a decoy sheet in the archive."""
    sheets_xml = '<sheet name="Sites" sheetId="2" r:id="b"/><sheet name="Decoy" sheetId="1" r:id="a"/>'
    decoy_xml = '<row r="3"><c r="A3"><v>999</v></c></row>'
    parts = {
        "_rels/.rels": _build_relationships_xml(
            ("w", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{namespace}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("s", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{namespace}"><sheetData>{decoy_xml}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{namespace}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_workbook(grid: Sequence[Sequence]) -> bytes:
    """Build a workbook from a grid of text, numbers and empty cells. Supports up to 26 columns."""

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_no: int, values: Sequence) -> str:
        cells_xml = "".join(
            build_cell_xml(f"{chr(ord('A') + column)}{row_no}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    return workbook_from_xml(
        "".join(
            build_row_xml(row_no, values) for row_no, values in enumerate(grid, start=1)
        )
    )


def make_report_workbook(
    records: Sequence[Mapping], banner: str | None = "Data As Of December 2025"
) -> bytes:
    headers = list(records[0]) if records else ["Factory"]
    return make_workbook(
        [
            [banner],
            headers,
            *([record.get(header) for header in headers] for record in records),
        ]
    )


def payload(content: bytes, **overrides) -> str:
    return json.dumps(
        {
            "filename": "sites.xlsx",
            "data": base64.b64encode(content).decode(),
            **overrides,
        }
    )


def parse_reference_grid(content: bytes | None) -> dict[tuple[int, int], str] | None:
    """Return the first sheet's values keyed by (row, column), or None if ``content`` is not a valid workbook."""

    def parse_part(name: str) -> minidom.Document:
        return minidom.parseString(archive.read(name))

    def get_text(node: minidom.Element, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        sheet_rel_id = (
            parse_part("xl/workbook.xml")
            .getElementsByTagName("sheet")[0]
            .getAttribute("r:id")
        )
        relationships = parse_part("xl/_rels/workbook.xml.rels").getElementsByTagName(
            "Relationship"
        )
        [target] = [
            rel.getAttribute("Target")
            for rel in relationships
            if rel.getAttribute("Id") == sheet_rel_id
        ]
        sheet = parse_part(target[1:] if target.startswith("/") else f"xl/{target}")
    except (zipfile.BadZipFile, zlib.error, KeyError, ExpatError):
        return None
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        parse_part("xl/sharedStrings.xml").getElementsByTagName("si")
        if has_shared_strings
        else []
    )
    grid = {}
    for cell in sheet.getElementsByTagName("c"):
        column_letter, row = re.fullmatch(
            r"([A-Z])(\d+)", cell.getAttribute("r")
        ).groups()
        position = (int(row), ord(column_letter) - ord("A") + 1)
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type == "inlineStr":
            grid[position] = get_text(cell, "t")
        elif cell_type == "s":
            grid[position] = get_text(shared_strings[int(raw_value)], "t")
        elif cell_type == "b":
            grid[position] = str(raw_value == "1").lower()
        elif cell_type == "str":
            grid[position] = raw_value
        elif raw_value and cell_type != "e":
            grid[position] = np.format_float_positional(float(raw_value), trim="-")
    return grid


def extract_reference_rows(
    grid: Mapping[tuple[int, int], str],
) -> dict[int, list[tuple]]:
    """Return the (header, value) pairs for each data row in the grid, keyed by row number."""
    columns = range(1, max((column for _, column in grid), default=0) + 1)
    raw_headers = [grid.get((2, column), "__EMPTY") for column in columns]
    headers = [
        f"{name}_{raw_headers[:i].count(name)}" if name in raw_headers[:i] else name
        for i, name in enumerate(raw_headers)
    ]
    row_numbers = {row for row, _ in grid if row >= 3}
    return {
        row: [(headers[column - 1], grid.get((row, column))) for column in columns]
        for row in row_numbers
    }
