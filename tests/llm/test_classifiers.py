"""Tests for the toxicity and quality classifiers. All insults and target groups are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from musterbook.llm import queries
from musterbook.llm.factorization import FactorizationMachine, SparseRows
from musterbook.llm.quality import (
    estimate_prior_strength,
    score_quality,
    train_quality_classifier,
)
from musterbook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from musterbook.llm.urls import extract_site_levels
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_table_rows


def labels(spark, rows, label_column):
    return spark.createDataFrame(list(rows), f"doc_id BIGINT, {label_column} INT")


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(5)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(3, 5)) / 2
    )
    dense = rng.random((4, 5)) * (rng.random((4, 5)) < 0.7)
    interactions = np.triu(model.factors.T @ model.factors, 1)
    logits = 0.3 + dense @ model.weights + ((dense @ interactions) * dense).sum(axis=1)
    actual = model.probabilities(
        SparseRows(4, *dense.nonzero(), dense[dense.nonzero()])
    )
    assert actual == pytest.approx(1 / (1 + np.exp(-logits)))


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    """Each adjective is toxic for only one group, so every word is equally frequent in toxic and clean texts."""
    rng = random.Random(6)
    choices = [(rng.randrange(2), rng.randrange(2)) for _ in range(1500)]
    adjectives = ("grubby", "soggy")
    groups = ("elves", "gnomes")
    texts = [
        (
            doc_id,
            f"{generate_text(doc_id, 8)} {adjectives[adjective]} {generate_text(-doc_id, 8)} {groups[group]}",
        )
        for doc_id, (adjective, group) in enumerate(choices)
    ]
    label_rows = [
        (doc_id, int(adjective == group))
        for doc_id, (adjective, group) in enumerate(choices)
    ]

    def compute_accuracy(rank):
        model = train_toxicity(
            documents(spark, texts),
            labels(spark, label_rows[:1200], "toxic"),
            rank=rank,
        )
        scored = score_toxicity(documents(spark, texts[1200:]), model).collect()
        return np.mean(
            [(row.toxicity >= 0.5) == label_rows[row.doc_id][1] for row in scored]
        )

    assert compute_accuracy(rank=4) > 0.95
    assert compute_accuracy(rank=0) < 0.8


def test_toxicity_scores_full_text_and_handles_edge_cases(spark):
    examples = [
        (doc_id, generate_text(doc_id, 30) + " snollygoster" * (doc_id % 4 == 0))
        for doc_id in range(100, 500)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in examples] + [
        (None, 1),
        (1, 0),
        (2, None),
        (6, 0),
        (6, 0),
    ]
    model = train_toxicity(
        documents(spark, examples + EDGE_CASE_DOCS, clashing=True),
        labels(spark, label_rows, "toxic"),
    )
    input_df = documents(
        spark,
        [*EDGE_CASE_DOCS, (99, f"{generate_text(99, 30_000)} Snollygosters!")],
        clashing=True,
    )
    scores = [
        (row.doc_id, row.toxicity) for row in score_toxicity(input_df, model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [99]
    assert dict(scores)[1] == dict(scores)[2]
    filtered_df = drop_toxic(input_df, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        input_df.columns,
        len(EDGE_CASE_DOCS),
    )


def test_models_trained_without_labels_keep_all_documents(spark):
    empty_df = documents(spark, [])
    input_df = documents(spark, EDGE_CASE_DOCS[:5])
    model = train_toxicity(empty_df, labels(spark, [], "toxic"))
    assert (
        drop_toxic(input_df, model).count(),
        score_toxicity(empty_df, model).count(),
    ) == (5, 0)
    classifier = train_quality_classifier(empty_df, labels(spark, [], "quality"))
    assert score_quality(empty_df, classifier, {"host": lit("a")}).isEmpty()
    assert score_quality(input_df, classifier, {}).filter("keep").count() == 5


def test_recovers_prior_strength_from_simulated_sites(spark):
    rng = np.random.default_rng(7)
    positive_counts = rng.binomial(50, rng.beta(6, 4, 2000)).tolist()
    site_stats = [(50, float(count), float(count)) for count in positive_counts]
    stats_df = spark.createDataFrame(site_stats, "n LONG, total DOUBLE, squares DOUBLE")
    assert estimate_prior_strength(stats_df, []) == pytest.approx(10, rel=0.15)


def test_ambiguous_text_shrinks_to_site_mean_and_sparse_site_to_corpus_mean(spark):
    def generate_spam(seed):
        return generate_text(seed, 40).replace(" ", "$$$ ")

    ambiguous_text = "a text that half of the readers like"
    examples = [(generate_text(seed, 40), 1) for seed in range(60)] + [
        (generate_spam(seed), 0) for seed in range(60)
    ]
    examples += [(ambiguous_text, seed % 2) for seed in range(40)]
    classifier = train_quality_classifier(
        documents(spark, enumerate(text for text, _ in examples), clashing=True),
        labels(spark, enumerate(label for _, label in examples), "quality"),
    )
    sections = {
        "good.example/news": 1,
        "good.example/blog": 1,
        "good.example/forum": 0,
        "bad.example/a": 0,
    }
    seeds = range(100, 130)
    pages = [
        (url, generate_text(seed, 40) if label else generate_spam(seed))
        for url, label in sections.items()
        for seed in seeds
    ]
    pages += [
        (url, ambiguous_text)
        for url in (*sections, "good.example/new", "bad.example/new", "lone.example/a")
    ]
    rows = [
        (doc_id, text, f"https://{url}/page")
        for doc_id, (url, text) in enumerate(pages, 100)
    ]
    input_df = spark.createDataFrame(
        rows + [(*row, None) for row in EDGE_CASE_DOCS],
        "doc_id LONG, text STRING, url STRING",
    )
    scored = score_quality(
        input_df.withColumn("score", lit("mine")),
        classifier,
        extract_site_levels("url"),
    ).collect()
    assert len(scored) == len(rows) + len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in scored
    )
    scores = {
        f"{row.host}/{row.path}": row.score
        for row in scored
        if row.doc_id in range(220, 230)
    }
    assert (
        scores["good.example/news"] > 0.9
        and max(scores["good.example/forum"], scores["bad.example/a"]) < 0.1
    )
    assert (
        scores["bad.example/new"]
        < scores["lone.example/a"]
        < scores["good.example/new"]
    )
    assert scores["lone.example/a"] == pytest.approx(
        np.mean([row.text_score for row in scored]), abs=0.05
    )


@pytest.mark.parametrize(
    ("query", "decision", "label"),
    [
        (queries.toxicity_scores, "predicted", "toxic"),
        (queries.quality_scores, "keep", "quality"),
    ],
)
def test_predicts_held_out_labels_on_sample_data(
    spark, data_root, query, decision, label
):
    folder = str(data_root / "sf0.1")
    predictions = dict(
        query(spark, folder)
        .filter(queries.held_out())
        .select("doc_id", decision)
        .collect()
    )
    label_rows = read_table_rows(folder, "labels", "doc_id", label)
    outcomes = [
        (y_true, predictions[doc_id])
        for doc_id, y_true in label_rows
        if doc_id in predictions
    ]
    for class_label in (0, 1):
        assert (
            np.mean(
                [
                    y_pred == class_label
                    for y_true, y_pred in outcomes
                    if y_true == class_label
                ]
            )
            > 0.9
        )
    assert np.mean([y_pred == y_true for y_true, y_pred in outcomes]) > 0.98
