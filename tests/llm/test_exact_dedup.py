from collections import Counter, defaultdict
from hashlib import sha256
from unittest.mock import patch

from musterbook.llm import exact_dedup
from musterbook.llm.exact_dedup import (
    ENTRY_BYTES,
    ContentHashTable,
    group_exact_duplicates,
)
from musterbook.runtime import get_shared_dir
from musterbook.sources.folder import Folder
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, sha256(content).digest())
            for rank, doc_id in enumerate(ids)
        )


def test_hash_collisions_are_not_treated_as_duplicates():
    table = ContentHashTable(hash_of=lambda _: 63)
    assert [table.number(b"%d" % (i % 100)) for i in range(300)] == [*range(100)] * 3


def test_hash_table_accepts_only_existing_content_after_overflow():
    table = ContentHashTable(budget=2 * ENTRY_BYTES + 10)
    assert [
        table.number(content) for content in (b"a", b"far too long to fit", b"b", b"a")
    ] == [0, None, None, 0]


def test_handles_edge_cases_and_ignores_only_ascii_case(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (20, "Émile Zola"),
        (21, "Émile ZOLA"),
        (22, "émile zola"),
        (23, "Émile Zola "),
    ]
    actual = group_exact_duplicates(documents(spark, rows, clashing=True)).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_exact_dedup(rows))
    assert {
        row.doc_id: row.keep_id for row in actual if row.doc_id in range(20, 24)
    } == {20: 21, 21: 21, 22: 22, 23: 23}


def test_repartitions_overflowing_buckets(spark):
    rows = [
        (doc_id, generate_text(doc_id % 9 if doc_id % 3 else "hot", 30))
        for doc_id in range(300)
    ]
    with (
        patch.object(exact_dedup, "MAX_BUCKETS", 2),
        patch.object(
            exact_dedup, "_fill_tables", wraps=exact_dedup._fill_tables
        ) as fill_tables_spy,
    ):
        actual = group_exact_duplicates(
            documents(spark, rows), table_bytes=600
        ).collect()
    assert fill_tables_spy.call_count > 1
    assert Counter(map(tuple, actual)) == Counter(brute_force_exact_dedup(rows))
    assert not any(
        name.startswith("spill")
        for name in Folder(spark, get_shared_dir(spark)).names()
    )


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).isEmpty()
