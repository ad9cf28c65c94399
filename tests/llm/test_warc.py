"""Tests for reading and writing WARC files. Malformed archives are corrupted intentionally."""

import gzip
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest

from musterbook.llm import queries
from musterbook.llm.warc import read_captures, write_warc
from musterbook.llm.warc_format import (
    format_record,
    parse_archive,
    strip_trailing_zero_byte,
)
from musterbook.operators import frames
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
EMBEDDED_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\x00é\U0001f600\r\n\r\n"


def record(record_type, record_id, *concurrent_to, block=b""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n\t<{related_id}>\r\n" for related_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pages = [
        (1, "http://a.example/é?q=1#top", EMBEDDED_WARC_RECORD),
        (2, "http://a.example/\r\nWARC-Type: revisit", EMBEDDED_WARC_RECORD),
        (3, None, None),
        (4, "", ""),
        (None, "http://b.example/", generate_text(1, 50_000)),
        *(
            (page_id, f"http://hot.example/{page_id}", "<p>hot</p>")
            for page_id in range(10, 60)
        ),
    ]
    input_df = with_conflicting_columns(
        spark.createDataFrame(pages + pages[-2:], PAGES_SCHEMA).repartition(3)
    )
    write_warc(input_df, tmp_path / "warc", min_revisit_bytes=1)

    def get_page_id(capture):
        return (
            capture
            and (raw_id := capture.metadata[0].fields.get("page-id"))
            and int(raw_id)
        )

    captures = read_captures(spark, tmp_path / "warc").collect()
    actual = [
        (
            get_page_id(row),
            (row.original or row).response.payload,
            get_page_id(row.original),
        )
        for row in captures
    ]
    original_ids = {1: 2} | dict.fromkeys(range(10, 59), 59)
    assert Counter(actual) == Counter(
        (page_id, (html or "").encode(), original_ids.get(page_id))
        for page_id, _, html in pages
    )
    assert all(
        row.request.http_head.startswith("GET /") and len(row.metadata) == 1
        for row in captures
    )
    assert all(
        row.response.stated_digest[5:] == (row.original or row).response.payload_digest
        for row in captures
    )
    for archive in (tmp_path / "warc").glob("part-*"):
        assert archive.name.endswith(".warc.gz") and gzip.decompress(
            archive.read_bytes()
        ).endswith(b"\r\n\r\n")
        assert (
            zlib.decompressobj(31)
            .decompress(archive.read_bytes())
            .count(b"WARC-Record-ID")
            == 1
        )


def test_splits_large_partition_into_size_limited_archives(spark, tmp_path):
    pages = [
        (page_id, f"http://a.example/{page_id}", generate_text(page_id, 100))
        for page_id in range(300)
    ]
    write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        tmp_path / "warc",
        archive_bytes=2**16,
    )
    sizes = [
        archive.stat().st_size for archive in (tmp_path / "warc").glob("part-*.warc.gz")
    ]
    assert len(sizes) > 4 and max(sizes) <= 2**16
    actual = (
        read_captures(spark, tmp_path / "warc")
        .selectExpr("url", "string(response.payload)")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(page[1:] for page in pages)


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    (tmp_path / "a.warc").write_bytes(
        record("warcinfo", "info")
        + record("request", "q1")
        + record("response", "r2", block=b"two")
        + record("metadata", "m1b", "q1")
        + record("request", "lost", "nowhere")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(
            record("response", "r1", "q1", block=b"one")
            + record("metadata", "m1a", "r1", "q1")
            + record("request", "q2", "r2") * 2
            + record("response", "cut", block=b"0123456789")[:-9]
        )
    )

    def get_record_id(warc_record):
        return warc_record and warc_record.record_id.strip("<>")

    captures = read_captures(spark, tmp_path).collect()
    assert Counter(
        (
            get_record_id(row.response),
            get_record_id(row.request),
            *map(get_record_id, row.metadata),
        )
        for row in captures
    ) == Counter(
        [
            ("r1", "q1", "m1a", "m1b"),
            ("r2", "q2"),
            (None, "lost"),
            (None, None, "info"),
            (None, None, "cut"),
        ]
    )


def test_parser_reports_corruption_and_continues():
    valid_record = record("resource", "good", block=b"fine")
    corrupt_archive = (
        b"noise\nmore\n"
        + valid_record
        + b"WARC/1.0\r\nContent-Length: many\r\n\r\nlost\r\n"
        + valid_record
    )
    errors = [parsed.error for parsed in parse_archive(corrupt_archive)]
    assert errors == ["bytes outside any record", None, "no valid Content-Length", None]
    records = list(
        parse_archive(gzip.compress(valid_record) + gzip.compress(valid_record)[:20])
    )
    assert records[0].block == b"fine" and records[-1].error.startswith(
        "broken compression"
    )


@pytest.mark.parametrize("size", [0, 2**24])
def test_appending_zero_byte_restores_stripped_record_of_any_size(size):
    [parsed] = parse_archive(
        strip_trailing_zero_byte(format_record({}, bytes(size), 1)) + b"\0"
    )
    assert (len(parsed.block), parsed.error) == (size, None)


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), tmp_path / "warc")
    assert read_captures(spark, tmp_path / "warc").isEmpty()


def test_round_trip_preserves_sample_data(spark, sample_dir):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read_table_rows(sample_dir, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(html), b32encode(sha1(html).digest()).decode())
        for page_id, html in pages
    ]
    assert sorted(
        row[:3] for row in queries.round_trip_warc_pages(spark, sample_dir).collect()
    ) == sorted(expected)
