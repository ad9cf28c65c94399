import random
from collections import Counter, defaultdict

import pytest

from musterbook.llm.line_dedup import LineIndex, dedupe_batch, dedupe_lines, hash_lines
from tests.llm.corpus import EDGE_CASE_DOCS, documents, get_physical_plan, generate_text

NOTICE = "All rights are reserved by nobody"


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    line_docs = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            line_docs[normalize(line)].add((doc_id is not None, doc_id))

    def should_keep(doc_id, line):
        return (
            len(normalize(line)) < 20
            or len(line_docs[normalize(line)]) < min_documents
            or max(line_docs[normalize(line)])[1] == doc_id
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("min_documents", "batches"), [(3, 4), (2, 1)])
def test_line_dedup_matches_brute_force(spark, min_documents, batches):
    rng = random.Random(2)
    pool = [generate_text(seed, 6) for seed in range(120)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "short",
    ]
    pool += [
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        f" {NOTICE}",
        f"É{NOTICE}",
        f"É{NOTICE.upper()}",
    ] * 4
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=rng.randint(1, 6))))
        for doc_id in range(10, 110)
    ]
    rows += [
        *EDGE_CASE_DOCS,
        (None, NOTICE),
        (None, f"{NOTICE}\n"),
        rows[0],
        (rows[1][0], rows[2][1]),
    ]
    actual = dedupe_lines(
        documents(spark, rows, clashing=True),
        min_documents=min_documents,
        batches=batches,
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual
    ) == Counter(brute_force_line_dedup(rows, min_documents))
    assert {(row.lines, row.identity, row.row) for row in actual} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()


def test_index_persists_across_jobs_and_compacts_by_level(spark, tmp_path):
    def run_batch(doc_id, text):
        index = LineIndex(spark, tmp_path, buckets=2, runs_per_level=2)
        return (
            dedupe_batch(index, documents(spark, [(doc_id, text)])).first().text,
            index.runs(),
        )

    first_line = generate_text(1, 8)
    second_line = generate_text(2, 8)
    assert run_batch(1, f"{NOTICE}\n{first_line}") == (
        f"{NOTICE}\n{first_line}",
        [(0, 1)],
    )
    assert run_batch(2, f"{second_line}\n{NOTICE}") == (second_line, [(0, 2)])
    assert run_batch(2, f"{second_line}\n{NOTICE}") == (second_line, [(0, 2), (2, 3)])
    assert run_batch(3, f"{first_line}\nok\n{second_line}") == ("ok", [(0, 4)])

    plan = get_physical_plan(
        LineIndex(spark, tmp_path).unseen(
            hash_lines(spark.range(1).selectExpr("id doc_id", "'' text"))
        )
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Python" not in plan and "Arrow" not in plan
