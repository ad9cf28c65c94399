"""Write pages as WARC archives, and read archives back as one nested row per capture.

A capture is one HTTP transaction. It is stored as request, response and metadata records, which reference each
other through ``WARC-Concurrent-To`` and may be in different files. A response whose payload is stored elsewhere is
a revisit, and references the original through ``WARC-Refers-To``. Both kinds of reference are resolved with joins.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from musterbook.llm import warc_format
from musterbook.llm.columns import SLICE_BYTES, encode_utf8
from musterbook.llm.warc_format import (
    CRLF,
    WarcRecord,
    encode_base32,
    format_fields,
    format_record,
)
from musterbook.operators.frames import is_within_broadcast_limit, join_salted, measure
from musterbook.runtime import materialize_as_parquet
from musterbook.sources.folder import Folder

ARCHIVE_BYTES = 64 * 2**20
CHUNKS_PER_ARCHIVE = 16
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
IS_RESPONSE_SQL = "nvl(record_type IN ('response', 'revisit') AND error IS NULL, false)"
STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "http_head": pa.string(),
        "fields": STRING_MAP_TYPE,
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _make_record_id(
    record_type: str, page_id: object, url: str | None, digest: bytes
) -> str:
    """Build a deterministic record id, so task retries are idempotent and a revisit can derive its original's id."""
    return f"<{uuid5(NAMESPACE_URL, repr((record_type, page_id, url, digest))).urn}>"


def _serialize_capture(page: dict, date: str, compression_level: int) -> bytes:
    """Serialize a page as a request record, a response or revisit record, and a metadata record."""
    page_id = page["id"]
    url = page["url"]
    payload = page["payload"]
    digest = page["digest"]
    original = page["original"]
    response_id = _make_record_id("response", page_id, url, digest)
    host, _, path = quote(
        (url or "").partition("#")[0].partition("//")[2], safe="%/:=&?~+!$,;'@()*[]"
    ).partition("/")
    request_head = (
        f"GET /{path} HTTP/1.1".encode() + CRLF + format_fields({"Host": host}) + CRLF
    )
    response_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response_head = b"HTTP/1.1 200 OK" + CRLF + format_fields(response_fields) + CRLF

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
        }
        return format_record(
            fields | extra_fields | {"Content-Type": content_type},
            block,
            compression_level,
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        link = {"WARC-Concurrent-To": response_id}
        return build_record(
            record_type,
            _make_record_id(record_type, page_id, url, digest),
            content_type,
            block,
            link,
        )

    record_type, extra_fields = "response", {
        "WARC-Payload-Digest": f"sha1:{encode_base32(digest)}"
    }
    if original and (original["id"], original["url"]) != (page_id, url):
        record_type, payload = "revisit", b""
        extra_fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                "response", original["id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    return (
        build_concurrent_record(
            "request", "application/http;msgtype=request", request_head
        )
        + build_record(
            record_type,
            response_id,
            "application/http;msgtype=response",
            response_head + payload,
            extra_fields,
        )
        + build_concurrent_record(
            "metadata", "application/warc-fields", format_fields({"page-id": page_id})
        )
    )


def _chunk_captures(captures: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Concatenate whole captures into chunks of at most ``max_bytes``. An oversized capture gets its own chunk."""
    chunk = bytearray()
    for capture in captures:
        if chunk and len(chunk) + len(capture) > max_bytes:
            yield bytes(chunk)
            chunk.clear()
        chunk += capture
    if chunk:
        yield bytes(chunk)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the id and url of the ``original`` to pages with a duplicated payload of at least ``min_revisit_bytes``.

    Duplicates are found by digest. Payloads are shuffled only if the originals exceed the broadcast limit.
    """
    large_pages = pages.where(octet_length("payload") >= min_revisit_bytes)
    digest_groups = large_pages.groupBy("digest").agg(
        expr("max(struct(id, url)) AS original"), expr("count(*) AS copies")
    )
    duplicates = measure(
        digest_groups.where("copies > 1"),
        size=expr("sum(octet_length(to_json(original)) + 64)"),
    )
    if is_within_broadcast_limit(duplicates.figures["size"]):
        return pages.join(broadcast(duplicates.frame), "digest", "left")
    return join_salted(
        pages, duplicates.frame, ["digest"], "copies", ["id", "url"], "left"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
    archive_bytes: int = ARCHIVE_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write each page as a capture into a new ``folder`` of ``.warc.gz`` files.

    Files are limited to ``archive_bytes`` regardless of partition size, so that a single task can read each one.
    Captures are never split, so one larger than a sixteenth of the limit can push a file over it.

    The payload is the UTF-8 encoded HTML, and the page id is stored in a metadata record as ``page-id``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response, and the others as revisits. Null ids sort lowest, and the URL breaks ties.

    Null HTML is treated as empty, and a null URL or id is omitted. Rows with the same id, URL and HTML write
    duplicate records, which are read back as one capture. Other columns are not written, and empty input produces
    archives with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        captures = (
            _serialize_capture(page, date, compression_level)
            for rows in slices
            for page in rows.to_pylist()
        )
        for chunk in _chunk_captures(captures, archive_bytes // CHUNKS_PER_ARCHIVE):
            yield pa.record_batch(
                {
                    "chunk": pa.array(
                        [warc_format.strip_trailing_zero_byte(chunk)], pa.binary()
                    )
                }
            )

    payloads = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        encode_utf8(html_column).alias("payload"),
    )
    pages_with_originals = _with_originals(
        payloads.withColumn("digest", unhex(F.sha1("payload"))), min_revisit_bytes
    )
    # The text writer preserves raw bytes and commits files safely. Its line separator restores each stripped zero byte.
    writer = (
        pages_with_originals.mapInArrow(serialize_partition, "chunk BINARY")
        .selectExpr("string(chunk)")
        .write
    )
    writer.option("maxRecordsPerFile", CHUNKS_PER_ARCHIVE).text(
        str(folder), lineSep="\0"
    )
    output_folder = Folder(pages.sparkSession, str(folder))
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.move(name, name.removesuffix(".txt") + ".warc.gz")


def _record_to_row(
    record: WarcRecord, file: str, record_index: int, with_payloads: bool
) -> dict:
    headers = dict(record.fields)
    content_type = headers.get("content-type", "").lower()
    head, payload = (
        warc_format.split_http(record.block)
        if "application/http" in content_type
        else (None, record.block)
    )
    return {
        "file": file,
        "record_id": headers.get("warc-record-id") or f"<{file}#{record_index}>",
        "record_type": headers.get("warc-type", "").lower() or None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in record.fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "stated_digest": headers.get("warc-payload-digest"),
        "http_head": head and head.decode(errors="replace"),
        "fields": (
            dict(warc_format.parse_fields(payload))
            if "application/warc-fields" in content_type
            else None
        ),
        "payload": payload if with_payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": encode_base32(sha1(payload).digest()),
        "error": record.error,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += row["payload_bytes"] + 1024
        if batch_bytes >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read a folder of plain or gzipped archives as one row per record.

    Each archive must fit in a single task's memory. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are
    computed from the actual payload, regardless of the record's headers. ``fields`` holds the parsed metadata
    block. Corrupt data produces a row with ``error`` set.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _record_to_row(record, file, record_index, with_payloads)
            for batch in batches
            for file, content in zip(batch["path"].to_pylist(), batch["content"])
            for record_index, record in enumerate(
                warc_format.parse_archive(content.as_py())
            )
        )

    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(str(folder))
    )
    return files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _link_records_to_captures(records: DataFrame) -> DataFrame:
    """Map non-response records to the ``capture_id`` of a response one hop away, falling back to two hops.

    Unmatched records are omitted. Links are treated as undirected, because crawlers differ in which record holds
    the reference.
    """
    references = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    links = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    responses = records.where(IS_RESPONSE_SQL).selectExpr("record_id AS other")
    one_hop = (
        links.join(responses, "other", "left_semi")
        .groupBy("record_id")
        .agg(F.min("other").alias("capture_id"))
    )
    one_hop = materialize_as_parquet(one_hop)
    unmatched = links.join(one_hop, "record_id", "left_anti").join(
        responses.toDF("record_id"), "record_id", "left_anti"
    )
    two_hop = unmatched.join(one_hop.toDF("other", "capture_id"), "other")
    return one_hop.union(two_hop.groupBy("record_id").agg(F.min("capture_id")))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``read_records`` into one row per capture.

    The columns are ``capture_id``, ``url``, ``response`` (the response or revisit record), ``request`` (the first
    request by id) and ``metadata`` (the remaining records). Corrupt records and records with no linked response
    are kept in rows with a null ``response``. Records are deduplicated by id.
    """
    records = materialize_as_parquet(records)
    non_responses = records.where(f"NOT {IS_RESPONSE_SQL}").dropDuplicates(
        ["record_id"]
    )
    linked_records = non_responses.join(
        _link_records_to_captures(records), "record_id", "left"
    )
    capture_records = linked_records.unionByName(
        records.where(IS_RESPONSE_SQL), allowMissingColumns=True
    ).select(
        expr("nvl(capture_id, record_id) AS capture_id"),
        expr(f"{IS_RESPONSE_SQL} AS is_response"),
        struct(*records.columns).alias("record"),
    )
    id_comparator = (
        "(a, b) -> if(a.record_id < b.record_id, -1, int(a.record_id > b.record_id))"
    )
    return (
        capture_records.groupBy("capture_id")
        .agg(
            expr("any_value(record) FILTER (WHERE is_response) AS response"),
            expr(
                f"array_sort(collect_list(record) FILTER (WHERE NOT is_response), {id_comparator}) AS others"
            ),
        )
        .withColumn(
            "request",
            expr("get(filter(others, other -> other.record_type = 'request'), 0)"),
        )
        .selectExpr(
            "capture_id",
            "nvl(response.url, get(others, 0).url) AS url",
            "response",
            "request",
            "filter(others, other -> NOT other.record_id <=> request.record_id) AS metadata",
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``capture_id``, ``response`` and ``metadata`` of the capture that a revisit refers to.

    The column is null for non-revisits, and for revisits whose original is missing from the input.
    """
    captures = materialize_as_parquet(captures.drop("original"))
    is_revisit = expr("response.record_type <=> 'revisit'")
    revisits = captures.where(is_revisit).withColumn(
        "_target", col("response.refers_to")
    )
    revisit_counts = materialize_as_parquet(
        revisits.groupBy("_target").agg(expr("count(*) AS _revisits"))
    )
    candidates = captures.where(~is_revisit).select(
        struct("capture_id", "response", "metadata").alias("original")
    )
    originals = materialize_as_parquet(
        revisit_counts.join(candidates, expr("_target = original.capture_id"))
    )
    resolved = join_salted(
        revisits, originals, ["_target"], "_revisits", ["capture_id"], "left"
    )
    return resolved.drop("_target", "_revisits").unionByName(
        captures.where(~is_revisit), allowMissingColumns=True
    )


def read_captures(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the captures from all archives in a folder and resolve their revisits."""
    return resolve_revisits(
        assemble_captures(read_records(spark, folder, with_payloads))
    )
