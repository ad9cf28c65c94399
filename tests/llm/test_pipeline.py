"""End-to-end tests for the corpus pipeline. The insult is synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

import corpus_pipeline
from musterbook.runtime import materialize_as_parquet
from tests.llm.corpus import EDGE_CASE_DOCS, generate_text, with_conflicting_columns

FOOTER = generate_text("footer", 60)
QUESTION = generate_text("question", 30)
STORY = generate_text("story", 2000)
TOXIC_DOC_IDS = range(100, 300, 5)


def write_corpus(folder, rows):
    texts = pa.array([text for _, text in rows], pa.string())
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": texts,
    }
    char_counts = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    tables = {
        "documents": documents
        | {"lang": pa.nulls(len(rows), pa.string()), "n_chars": char_counts},
        "labels": {
            "doc_id": range(100, 250),
            "toxic": [int(doc_id in TOXIC_DOC_IDS) for doc_id in range(100, 250)],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, table in tables.items():
        pq.write_table(pa.table(table), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40) + " you snollygoster" * (doc_id in TOXIC_DOC_IDS),
        )
        for doc_id in range(100, 300)
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 40)}\n{FOOTER}") for doc_id in (20, 21, 22)
    ]
    rows += [(30, STORY), (31, f"{STORY} again")]
    rows += [
        (40, f"{generate_text(40, 100)} {QUESTION}"),
        (41, f"{generate_text(41, 900)} {QUESTION}"),
    ]
    folder = write_corpus(tmp_path, rows + EDGE_CASE_DOCS)
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    remaining_ids = {doc_id for doc_id, _ in rows + EDGE_CASE_DOCS}
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize_as_parquet(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        docs_by_id = {row.doc_id: row for row in docs.collect()}
        removed_by_stage.append(remaining_ids - docs_by_id.keys())
        remaining_ids = set(docs_by_id)
    assert removed_by_stage == [set(TOXIC_DOC_IDS), set(), {2, 3, 31}, {40}]
    assert [FOOTER in docs_by_id[doc_id].text for doc_id in (20, 21, 22)] == [
        False,
        False,
        True,
    ]
    assert docs_by_id[20].n_chars == len(docs_by_id[20].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {
        row.doc_id for row in packed.filter(col("piece") == 0).collect()
    } == remaining_ids


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [])).isEmpty()
