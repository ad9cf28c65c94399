"""Read the stored cell values from the first sheet of an .xlsx workbook. Runs on executors, one file at a time."""

import io
import posixpath
import re
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import ZipFile

BLOCK_BYTES = 2**16
MAX_COLUMNS = 16_384
MAX_ROW_NO = 2**31 - 1
# Twice the size of a full sheet of a million report rows. Larger files are rejected to protect task memory.
MAX_UNPACKED_BYTES, MAX_CELLS = 2**31, 50_000_000
ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")

RowValues = list[str | None]


def read_first_sheet(content: bytes) -> dict[int, RowValues]:
    """Return the non-empty rows keyed by row number, each spanning column A to its last value.

    Raises a zip, XML or lookup error if the content is not a valid workbook,
    and ``OverflowError`` if it exceeds the uncompressed size or cell count limit.
    """
    with ZipFile(io.BytesIO(content)) as archive:
        if sum(part.file_size for part in archive.infolist()) > MAX_UNPACKED_BYTES:
            raise OverflowError(f"It unpacks to more than {MAX_UNPACKED_BYTES} bytes")
        workbook = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook)
        sheet = ElementTree.fromstring(archive.read(workbook)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        [sheet_rel_id] = [
            value for name, value in sheet.items() if name.endswith("}id")
        ]
        shared_strings = []
        if parts.get("sharedStrings") in archive.namelist():
            shared_strings = [
                _text(item)
                for item in _iter_children(archive, parts["sharedStrings"], "{*}sst")
            ]
        rows, row_no, cell_count = {}, 0, 0
        for row in _iter_children(archive, parts[sheet_rel_id], "*/{*}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            if not 0 < row_no <= MAX_ROW_NO:
                raise IndexError(f"No sheet has a row {row_no}")
            if values := _parse_row_values(row, shared_strings):
                rows[row_no] = values
            if (cell_count := cell_count + len(values)) > MAX_CELLS:
                raise OverflowError(f"Its sheet has more than {MAX_CELLS} cells")
        return rows


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_children(
    archive: ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path`` without loading the whole XML document into memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while block := stream.read(BLOCK_BYTES):
            parser.feed(block)
            if (parent := document.find(path)) is not None:
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{path}/*")


def _parse_row_values(row: ElementTree.Element, shared_strings: list[str]) -> RowValues:
    namespace = row.tag.removesuffix("row")
    values_by_column, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        address = cell.get("r")
        column = (
            _parse_column_number(address.rstrip("0123456789"))
            if address
            else column + 1
        )
        if (value := _parse_cell_value(cell, namespace, shared_strings)) is not None:
            values_by_column[column] = value
    return [
        values_by_column.get(column)
        for column in range(1, max(values_by_column, default=0) + 1)
    ]


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) % 32
    if not 0 < number <= MAX_COLUMNS:
        raise IndexError(f"No sheet has a column {letters}")
    return number


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    """Return a cell's stored value as text. Formulas return their cached result and error cells return None."""
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline = cell.find(f"{namespace}is")
        return None if inline is None else _text(inline)
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "str":
        return raw_value and _unescape_text(raw_value)
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "true" if raw_value.strip() in ("1", "true") else "false"
    return _normalize_number(raw_value) if cell_type == "n" else raw_value


def _normalize_number(raw_value: str) -> str:
    """Return the shortest decimal for the same double, with no exponent, trailing zeros or negative zero."""
    if raw_value.isdecimal() and len(raw_value) <= 15:
        return str(int(raw_value))
    return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")


def _text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic guides."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(child.findtext(child.tag.removesuffix("r") + "t") or "")
    return _unescape_text("".join(fragments))


def _unescape_text(text: str) -> str:
    """Decode escaped UTF-16 code units, such as _x000D_, which store characters that XML cannot represent."""
    if "_x" not in text:
        return text
    code_units = ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
