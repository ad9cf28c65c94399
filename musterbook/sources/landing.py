"""List and read landing folders, which hold one file per upload.

Every file is ingested, regardless of name or size. Spark's built-in file sources skip empty files and names that
start with ``_`` or ``.``, so the executors list and read the files directly.

Senders can attach metadata through ``key=value`` subfolders with percent-encoded values:
``time_date=2026-01-15`` sets the requested date, ``received_at=2026-01-20T08%3A00%3A00`` (UTC) overrides the file's
modification time, and ``upload_id=77`` replaces the path hash with an id that must be unique within its route.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from musterbook.runtime import get_shuffle_partitions
from musterbook.sources.folder import Folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_BATCH = 2**23
PARALLEL_LISTING_DEPTH = 2
PATH_METADATA_KEYS = ("time_date", "received_at", "upload_id")
LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified": pa.int64(),
        **dict.fromkeys(PATH_METADATA_KEYS, pa.string()),
    }
)


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and the path within it."""
    scheme, host, path = re.fullmatch(
        "([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}{quote(path)}"
    )


def _build_listing_entry(info: fs.FileInfo, root: str) -> dict:
    path = info.path.removeprefix(root).lstrip("/")
    segments = (folder.partition("=") for folder in path.split("/")[:-1])
    metadata = {
        key: unquote(value)
        for key, sep, value in segments
        if sep and key in PATH_METADATA_KEYS
    }
    return {
        "path": path,
        "is_folder": info.type == fs.FileType.Directory,
        "modified": info.mtime_ns,
        **metadata,
    }


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    filesystem, root = open_file_system(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(LISTING_SCHEMA)
        for folder in batch["path"].filter(batch["is_folder"]).to_pylist():
            file_infos = filesystem.get_file_info(
                fs.FileSelector(f"{root}/{folder}".rstrip("/"), recursive=recursive)
            )
            yield pa.RecordBatch.from_pylist(
                [_build_listing_entry(info, root) for info in file_infos],
                LISTING_SCHEMA,
            )


def list_landed_files(triggers: DataFrame, folder: str) -> DataFrame:
    """List a folder recursively for each row of ``triggers`` (batch or streaming), scanning subfolders in parallel.

    Each file has a ``file_id``, ``received_at``, ``time_date`` and ``filename`` (its path relative to the folder).
    """
    spark = triggers.sparkSession
    uri = Folder(spark, str(folder)).uri("")
    null_metadata = [f"string(NULL) AS {name}" for name in PATH_METADATA_KEYS]
    entries = triggers.selectExpr(
        "'' AS path", "true AS is_folder", "0L AS modified", *null_metadata
    )
    for level in range(1, PARALLEL_LISTING_DEPTH + 1):
        expand = partial(
            _expand_folders, uri=uri, recursive=level == PARALLEL_LISTING_DEPTH
        )
        entries = (entries.repartition("path") if level > 1 else entries).mapInArrow(
            expand, from_arrow_schema(LISTING_SCHEMA)
        )
    modified_at = (
        "timestampadd(MICROSECOND, modified DIV 1000, TIMESTAMP_NTZ'1970-01-01')"
    )
    return entries.where("NOT is_folder").select(
        coalesce(
            expr("try_cast(upload_id AS BIGINT)"), xxhash64(lit(uri), "path")
        ).alias("file_id"),
        expr(
            f"nvl(try_cast(received_at AS TIMESTAMP_NTZ), {modified_at}) AS received_at"
        ),
        col("path").alias("filename"),
        "time_date",
        expr("if(try_cast(upload_id AS BIGINT) IS NULL, path, NULL) AS sort_name"),
    )


def read_landed_files(listing: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``content`` to the output of ``list_landed_files``, matching the ``workbook_files`` layout."""
    spark = listing.sparkSession
    uri = Folder(spark, str(folder)).uri("")

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_file_system(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["filename"].to_pylist(), start=1):
                with filesystem.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    contents.append(stream.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    output_schema = listing.selectExpr("*", "binary(NULL) AS content").schema
    return listing.repartition(get_shuffle_partitions(spark), "filename").mapInArrow(
        read_contents, output_schema
    )


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files in a folder and read their content."""
    return read_landed_files(
        list_landed_files(spark.range(1, numPartitions=1), folder), folder
    )
