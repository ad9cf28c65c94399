"""Exact deduplication using Grace hashing (Kitsuregawa et al., 1983).

Records are hash-partitioned by content into buckets sized to fit in a task's memory. Each task inserts its bucket
into an open-addressing hash table, where two records are duplicates only if their full content is equal. Records that
overflow the table are spilled to disk and repartitioned with a different hash until none remain.
"""

from array import array
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, xxhash64
from xxhash import xxh3_64_intdigest

from musterbook.llm.columns import encode_utf8
from musterbook.operators.frames import join_per_key, union_all
from musterbook.runtime import scratch_tables, materialize_as_parquet

TABLE_BYTES = 64 * 2**20
ENTRY_BYTES = 96
MAX_BUCKETS = 2**22
FREE = -1


class ContentHashTable:
    """An open-addressing hash table with linear probing that assigns ids to distinct values within a byte budget.

    The first value is accepted regardless of size. Once a value is rejected, all new values are rejected too, so
    duplicates of a value are either all accepted or all rejected.
    """

    def __init__(
        self,
        budget: float = float("inf"),
        hash_of: Callable[[bytes], int] = xxh3_64_intdigest,
    ):
        self.room, self.hash_of = budget, hash_of
        self.contents: list[bytes] = []
        self._hashes = array("Q")
        self._slots = array("q", [FREE]) * 64

    def _slot(self, content: bytes, content_hash: int) -> int:
        slot = content_hash % len(self._slots)
        while (entry_id := self._slots[slot]) != FREE:
            if (
                self._hashes[entry_id] == content_hash
                and self.contents[entry_id] == content
            ):
                break
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = array("q", [FREE]) * (2 * len(self._slots))
        for entry_id, entry in enumerate(zip(self.contents, self._hashes)):
            self._slots[self._slot(*entry)] = entry_id

    def number(self, content: bytes) -> int | None:
        """Get or assign the zero-based insertion-order id of ``content``. Return None if it is new and does not fit."""
        content_hash = self.hash_of(content)
        slot = self._slot(content, content_hash)
        if self._slots[slot] != FREE:
            return self._slots[slot]
        self.room -= len(content) + ENTRY_BYTES
        if self.room < 0 and self.contents:
            return None
        self._slots[slot] = len(self.contents)
        self.contents.append(content)
        self._hashes.append(content_hash)
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return len(self.contents) - 1


def _dedupe_within_batches(
    rows: DataFrame, normalize: Callable[[bytes], bytes]
) -> DataFrame:
    """Combine duplicates within each batch into one record, so that a hot key is not shuffled row by row."""

    def combine_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = ContentHashTable()
            entry_ids = np.array(
                [table.number(normalize(text.as_py())) for text in batch["content"]],
                np.int64,
            )
            end_offsets = np.cumsum(np.bincount(entry_ids), dtype=np.int32)
            ids = pa.ListArray.from_arrays(
                np.insert(end_offsets, 0, 0), batch["id"].take(np.argsort(entry_ids))
            )
            yield pa.record_batch(
                {"ids": ids, "content": pa.array(table.contents, batch["content"].type)}
            )

    deduplicated = rows.mapInArrow(
        combine_duplicates,
        rows.selectExpr("array(id) AS ids", "content").schema.toNullable(),
    )
    return deduplicated.selectExpr(
        "monotonically_increasing_id() AS record",
        "sort_array(ids, false) AS ids",
        "array_max(ids) AS largest",
        "size(ids) AS copies",
        "unhex(sha2(content, 256)) AS sha256",
        f"bigint(octet_length(content)) + {ENTRY_BYTES} AS bytes",
        "content",
    )


def _fill_tables(
    records: DataFrame, depth: int, buckets: int, table_bytes: int
) -> DataFrame:
    """Run one hashing pass. Each record gets its group's ``leader`` or, on overflow, keeps its content for the next pass."""

    def assign_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentHashTable(table_bytes)
        leader_by_entry = {}
        for batch in batches:
            entry_ids = (table.number(content.as_py()) for content in batch["content"])
            pairs = zip(entry_ids, batch["record"].to_pylist())
            leaders = [
                (
                    None
                    if entry_id is None
                    else leader_by_entry.setdefault(entry_id, record_id)
                )
                for entry_id, record_id in pairs
            ]
            spill_indices = pa.array(
                [i if leader is None else None for i, leader in enumerate(leaders)],
                pa.int64(),
            )
            output_batch = batch.drop_columns("content").append_column(
                "content", batch["content"].take(spill_indices)
            )
            yield output_batch.append_column("leader", pa.array(leaders, pa.int64()))

    records = records.select("record", "largest", "copies", "bytes", "content")
    partitioned = records.repartition(buckets, xxhash64(lit(depth), "content"))
    return partitioned.mapInArrow(
        assign_leaders, records.withColumn("leader", col("record")).schema
    )


def _assign_group_leaders(
    records: DataFrame, table_bytes: int, spill: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition recursively until every record has a ``leader`` that uniquely identifies its duplicate group."""
    pass_results = []
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    for depth in count():
        remaining_bytes = records.agg(F.sum("bytes")).first()[0] or 0
        if pass_results and not remaining_bytes:
            return union_all(pass_results)
        # Size buckets at half the table budget so that few overflow, or smaller if cores would otherwise be idle.
        buckets = max(
            -(-2 * remaining_bytes // table_bytes),
            min(parallelism, remaining_bytes // 2**20),
            1,
        )
        processed = spill(
            _fill_tables(records, depth, min(buckets, MAX_BUCKETS), table_bytes)
        )
        pass_results.append(
            processed.filter("leader IS NOT NULL").select(
                "record", "largest", "copies", "leader"
            )
        )
        records = processed.filter("leader IS NULL")


def group_exact_duplicates(
    documents: DataFrame,
    normalize: Callable[[bytes], bytes] = bytes.lower,
    id_column: str = "doc_id",
    text: str = "text",
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Return one row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``sha256`` of its normalized text.

    Texts are duplicates if their UTF-8 bytes are equal after ``normalize``, which by default lowercases A-Z. The largest
    id in each group is kept. A task holds at most ``table_bytes`` of distinct texts, or one text of any length.

    Null text is treated as empty. Every row is counted and exactly one per group is ``kept``, even with duplicate rows
    or ids; null ids sort lowest. Other columns are dropped, and empty input returns no rows.
    """
    rows = documents.select(
        col(id_column).alias("id"), encode_utf8(text).alias("content")
    )
    with scratch_tables(documents.sparkSession, "spill") as spill:
        records = spill(_dedupe_within_batches(rows, normalize))
        assignments = _assign_group_leaders(records, table_bytes, spill)
        groups = assignments.groupBy("leader").agg(
            expr("max(struct(largest, record)) AS winner"),
            expr("sum(copies) AS group_size"),
        )
        record_groups = join_per_key(
            assignments.select("record", "leader"), groups, ["leader"]
        )
        members = records.join(record_groups, "record").select(
            "*", posexplode("ids").alias("rank", "id")
        )
        is_kept = expr("record = winner.record AND rank = 0 AS kept")
        keep_id = col("winner.largest").alias("keep_id")
        return materialize_as_parquet(
            members.select(
                col("id").alias(id_column), keep_id, "group_size", is_kept, "sha256"
            )
        )
