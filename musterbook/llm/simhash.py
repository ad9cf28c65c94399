"""Near-duplicate detection using SimHash fingerprints and a hierarchical index in Gray code order.

When split into bit blocks, fingerprints within Hamming distance k differ in at most k blocks. Each combination
of blocks therefore gets its own index, with those blocks moved to the front as a key (Manku et al., WWW 2007).
Spark sorts each index by Gray rank and splits it into pages, the index's top-level nodes. A self-join on their
common bit patterns selects candidate page pairs, which tasks search with ``gray_index``. There are no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from musterbook.llm.columns import wrap_documents, identity, apply_text_udf
from musterbook.llm.gray_index import group_near_codes
from musterbook.operators.components import connected_components, with_component
from musterbook.operators.frames import join_salted
from musterbook.runtime import materialize_as_parquet

FINGERPRINT_BITS = 64
SEED = 42
PAGE_SIZE = 8192
SHINGLES_PER_STEP = 2**15
PAGE_SCHEMA = "layout INT, keys ARRAY<BIGINT>, mask BIGINT, pattern BIGINT, codes BINARY, fingerprints BINARY"


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Compute a text's SimHash as the bitwise majority of its XXH64 shingle hashes, or 0 if it has no words."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def simhash(text_column: str, shingle_size: int = 4) -> Column:
    """Return the ``fingerprint`` of a text column as a bigint, lowercasing A-Z and splitting on ASCII whitespace."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_size) for text in texts.to_pylist()], pa.int64()
        )

    return apply_text_udf(text_column, fingerprint_batch, pa.int64())


def _choose_bit_blocks(
    num_fingerprints: int, max_distance: int, page_size: int
) -> list[tuple[int, int]]:
    """Split the bits into the fewest (lowest bit, width) blocks for which a key's entries are expected to fit a page."""
    for num_blocks in range(max_distance + 1, max_distance + 4):
        if num_fingerprints <= page_size << (num_blocks - max_distance) * (
            FINGERPRINT_BITS // num_blocks
        ):
            break
    return [
        (low, high - low)
        for low, high in pairwise(
            FINGERPRINT_BITS * i // num_blocks for i in range(num_blocks + 1)
        )
    ]


def _permute_blocks(
    blocks: list[tuple[int, int]], key_blocks: tuple[tuple[int, int], ...]
) -> Column:
    """Permute the fingerprint so that ``key_blocks`` occupy the most significant bits."""

    def append_block(code: Column, block: tuple[int, int]) -> Column:
        low, width = block
        bits = shiftrightunsigned(
            shiftleft("fingerprint", FINGERPRINT_BITS - low - width),
            FINGERPRINT_BITS - width,
        )
        return shiftleft(code, width).bitwiseOR(bits)

    return reduce(
        append_block,
        [*key_blocks, *(block for block in blocks if block not in key_blocks)],
        lit(0).cast("bigint"),
    )


def with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add a ``rank`` column that orders each ``code`` by its position in the reflected Gray code."""
    ranked = codes.withColumn("rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return ranked.withColumn(
        "rank", expr(f"rank ^ shiftleft(1L, {FINGERPRINT_BITS - 1})")
    )


def _build_pages(entries: DataFrame, key_bits: int, page_size: int) -> DataFrame:
    """Sort index entries and split them into pages. Only a page's first and last keys can appear on other pages."""

    def build_page(
        layout: int, codes: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        set_in_all = np.bitwise_and.reduce(codes)
        set_in_any = np.bitwise_or.reduce(codes)
        boundary_keys = np.unique(codes[[0, -1]] >> FINGERPRINT_BITS - key_bits)
        node = {
            "layout": np.int32(layout),
            "keys": boundary_keys,
            "mask": ~(set_in_all ^ set_in_any),
            "pattern": set_in_all,
        }
        return pa.RecordBatch.from_pylist(
            [node | {"codes": codes.tobytes(), "fingerprints": fingerprints.tobytes()}]
        )

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((3, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, np.stack([column.to_numpy() for column in batch.columns])]
            )
            while (
                buffer.size
                and (
                    size := min(
                        page_size, buffer[0].searchsorted(buffer[0, 0], "right")
                    )
                )
                < buffer.shape[1]
            ):
                yield build_page(buffer[0, 0], *buffer[1:, :size])
                buffer = buffer[:, size:]
        if buffer.size:
            yield build_page(buffer[0, 0], *buffer[1:])

    sorted_entries = (
        with_gray_rank(entries)
        .repartitionByRange("layout", "rank")
        .sortWithinPartitions("layout", "rank")
    )
    pages = sorted_entries.select("layout", "code", "fingerprint").mapInArrow(
        split_into_pages, PAGE_SCHEMA
    )
    return materialize_as_parquet(
        pages.withColumn("page", monotonically_increasing_id())
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return every single page, plus page pairs that share a key and whose bit patterns are within ``max_distance``."""
    nodes = pages.selectExpr(
        "layout", "explode(keys) AS key", "page", "mask", "pattern"
    )
    pair_condition = f"a.page < b.page AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
    key_matches = nodes.alias("a").join(nodes.alias("b"), ["layout", "key"])
    pairs = key_matches.filter(pair_condition).selectExpr("a.page", "b.page AS other")
    page_data = pages.select("page", "codes", "fingerprints")
    pair_data = pairs.join(page_data, "page").join(
        page_data.toDF("other", "other_codes", "other_fingerprints"), "other"
    )
    return page_data.unionByName(
        pair_data.repartition("page", "other"), allowMissingColumns=True
    ).drop("page", "other")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges with the same connected components as the full graph of near-duplicate fingerprints.

    The input must be materialized and have distinct ``fingerprint`` values. Rather than emitting all matching pairs,
    a task emits at most one edge per fingerprint, linking it to a member of its group.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}.")
    blocks = _choose_bit_blocks(fingerprints.count(), max_distance, page_size)
    num_key_blocks = len(blocks) - max_distance
    key_bits = num_key_blocks * (FINGERPRINT_BITS // len(blocks))
    key_mask = 2**FINGERPRINT_BITS - 2 ** (FINGERPRINT_BITS - key_bits)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                (
                    code_bytes,
                    fingerprint_bytes,
                    other_code_bytes,
                    other_fingerprint_bytes,
                ) = (value.as_py() for value in row)
                other_codes = (
                    None
                    if other_code_bytes is None
                    else np.frombuffer(other_code_bytes, np.uint64)
                )
                roots = group_near_codes(
                    np.frombuffer(code_bytes, np.uint64),
                    other_codes,
                    max_distance,
                    key_mask,
                )
                members = np.frombuffer(
                    fingerprint_bytes + (other_fingerprint_bytes or b""), np.int64
                )
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {"member": members[non_roots], "partner": members[roots[non_roots]]}
                )

    codes = array(
        *(
            _permute_blocks(blocks, key_blocks)
            for key_blocks in combinations(blocks, num_key_blocks)
        )
    )
    entries = fingerprints.select(
        posexplode(codes).alias("layout", "code"), "fingerprint"
    )
    candidate_pairs = _find_candidate_page_pairs(
        _build_pages(entries, key_bits, page_size), max_distance
    )
    return candidate_pairs.mapInArrow(find_edges, "member BIGINT, partner BIGINT")


def _group_fingerprints(
    fingerprints: DataFrame, order_expr: str, max_distance: int, page_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its count (``rows``), minimum ``order_expr`` (``first``) and component."""
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            expr("count(*) AS rows"), expr(f"min({order_expr}) AS first")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, page_size)
    )
    return with_component(distinct_fingerprints, components, "fingerprint", "component")


def group_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. A text with fewer than
    ``shingle_size`` words is a single shingle. Null and blank texts have fingerprint 0 and are linked like any other.
    Duplicate rows are preserved. Ids do not affect linking, and ``component_id`` is null only if all of the
    component's ids are null. Other columns are dropped. Empty input returns no rows.
    """
    fingerprints = materialize_as_parquet(
        documents.select(
            col(id_column).alias("id"),
            simhash(text_column, shingle_size).alias("fingerprint"),
        )
    )
    groups = materialize_as_parquet(
        _group_fingerprints(fingerprints, "id", max_distance, page_size)
    )
    component_ids = materialize_as_parquet(
        groups.groupBy("component").agg(
            expr("min(first) AS component_id"), expr("count(*) AS size")
        )
    )
    component_lookup = materialize_as_parquet(
        join_salted(groups, component_ids, ["component"], "size", ["fingerprint"]).drop(
            "first", "component", "size"
        )
    )
    labelled = join_salted(
        fingerprints, component_lookup, ["fingerprint"], "rows", ["id"]
    )
    return labelled.select(col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Keep exactly one full row per ``group_near_duplicates`` group, choosing the lowest id with nulls last."""
    fingerprints = documents.select(
        identity(id_column, text_column).alias("identity"),
        simhash(text_column, shingle_size).alias("fingerprint"),
    )
    identities = fingerprints.groupBy("identity", "fingerprint").agg(
        expr("count(*) > 1 AS repeated")
    )
    groups = _group_fingerprints(
        identities,
        "struct(identity.id IS NULL AS unnamed, identity, repeated)",
        max_distance,
        page_size,
    )
    representatives = materialize_as_parquet(
        groups.groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    )
    rows = wrap_documents(documents, id_column, text_column)
    deduplicated = rows.join(
        representatives.filter("NOT repeated"), "identity", "left_semi"
    )
    if not (duplicate_keys := representatives.filter("repeated")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(duplicate_keys, "identity", "left_semi").dropDuplicates(
                ["identity"]
            )
        )
    return deduplicated.select("row.*")
