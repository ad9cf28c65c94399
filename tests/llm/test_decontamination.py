import re
from collections import Counter

import pytest

from musterbook.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents, get_physical_plan, generate_text

WORDS = [f"w{number}é" for number in range(40)]
BENCHMARK_ITEMS = [
    (10, " ".join(WORDS[:20])),
    (9, ", ".join(WORDS[5:30]).upper().replace("É", "é")),
    (8, "A short question?"),
    (8, "A short question?"),
    (7, None),
    (6, "?!"),
    (5, "antidisestablishmentarianism"),
    (None, "nameless item"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).toDF("item_id", "text")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        n = min(13, len(item_words := tokenize_words(item_text)))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if n
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        frozenset(item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 200])
def test_contamination_matches_brute_force_ngram_search(spark, shard_bytes):
    texts = [
        " - ".join(WORDS),
        " ".join(WORDS[:12]),
        " ".join(WORDS[12:24]),
        " ".join(reversed(WORDS[:13])),
        f"{' '.join(WORDS[:13])} {generate_text(1, 247)}",
        f"{' '.join(WORDS[:13])} {generate_text(1, 248)}",
        "a SHORT\nquestion a short question; nameless item, then a short",
        "question",
        "antidiseSTXXLISHmentarianism",
        f"{generate_text(2, 30_000)} antidisestablishmentarianism",
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(texts, 20),
        (None, texts[0]),
        (None, texts[0]),
        (None, texts[6]),
    ]
    input_df = documents(spark, rows, clashing=True)
    result = find_contamination(
        input_df, benchmark(spark), shard_bytes=shard_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, frozenset(row["items"]), row.contaminated)
        for row in result
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in rows
    )
    assert {(row.row, row.identity) for row in result} == {("mine", "mine")}


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "Ça va? A short question! Déjà vu: nameless item"),
        (2, generate_text(3, 20)),
        (3, None),
    ]
    input_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    findings = find_contamination(input_df, benchmark(spark))
    assert "Exchange" not in get_physical_plan(findings)
    assert sorted(drop_contaminated(findings).collect()) == rows[1:]
    assert sorted(remove_contaminated_spans(findings).collect()) == [
        (1, "Ça va? ! Déjà vu: "),
        *rows[1:],
    ]


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    [unmatched_row] = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    ).collect()
    assert unmatched_row[2:] == (2, 0, [], [], False)
