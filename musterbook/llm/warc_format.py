"""Serialize and parse WARC records (ISO 28500). Runs on executors, one record at a time."""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\s*")
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")

Fields = list[tuple[str, str]]


class WarcRecord(NamedTuple):
    """A record's header fields (with lowercased names) and content block. ``error`` is set if parsing failed."""

    fields: Fields
    block: bytes
    error: str | None = None


def encode_base32(digest: bytes) -> str:
    return b32encode(digest).decode()


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Format non-null fields as ``Name: value`` lines, percent-encoding control characters to prevent injection."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "".join(
        CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), line) + "\r\n"
        for line in lines
    ).encode()


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as its own gzip member, as the standard recommends, so readers can start at any record."""
    header = (
        b"WARC/1.1" + CRLF + format_fields({**fields, "Content-Length": len(block)})
    )
    return zlib.compress(
        b"".join([header, CRLF, block, CRLF, CRLF]), compression_level, wbits=31
    )


def parse_fields(lines: bytes) -> Fields:
    """Parse header lines into (lowercased name, value) pairs. An indented line continues the previous value."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", lines.decode(errors="replace"))
    split_lines = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip())
        for name, colon, value in split_lines
        if colon
    ]


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (start line and headers) and raw payload."""
    separator = BLANK_LINE_PATTERN.search(block)
    return (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, because a corrupt Content-Length may be too large to allocate."""
    chunks = []
    while length and (chunk := stream.read(min(length, 2**24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_record(stream: BinaryIO) -> WarcRecord:
    lines = []
    while (line := stream.readline()).rstrip(CRLF):
        lines.append(line)
    fields = parse_fields(b"".join(lines))
    length = dict(fields).get("content-length", "")
    if not (length.isdecimal() and len(length) < 20):
        return WarcRecord(fields, b"", "no valid Content-Length")
    block = _read_block(stream, int(length))
    return WarcRecord(fields, block, None if len(block) == int(length) else "cut short")


def parse_archive(content: bytes) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped archive. Blocks are read by length, so they may contain any bytes.

    Corrupt data yields a record with ``error`` set. Parsing resumes at the next record unless decompression fails.
    """
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    in_sync = True
    try:
        for line in stream:
            if VERSION_LINE_PATTERN.fullmatch(line):
                yield (record := _read_record(stream))
                in_sync = record.error is None
            elif in_sync and line.strip():
                yield WarcRecord([], b"", "bytes outside any record")
                in_sync = False
    except (OSError, EOFError, zlib.error) as error:
        yield WarcRecord([], b"", f"broken compression: {error}")


def strip_trailing_zero_byte(members: bytes) -> bytes:
    """Strip the final zero byte from gzip members, first appending an empty member if the last byte is nonzero.

    A gzip member ends with its uncompressed size, whose last byte is zero for sizes below 16 MiB.
    """
    return (
        members if members.endswith(b"\0") else members + gzip.compress(b"", mtime=0)
    )[:-1]
