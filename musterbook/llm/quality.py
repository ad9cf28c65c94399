"""Document quality scoring from text and source, using hierarchical empirical Bayes.

A classifier scores each text, and the scores are aggregated by host and by path within each host. A group's
posterior is its mean shrunk towards its parent's (the corpus mean for hosts), with smaller groups shrunk more.
Prior strength is estimated from the corpus at each level. If sites do not differ, scores depend only on the text.
"""

import math
import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    tanh,
)

from musterbook.llm.columns import apply_text_udf
from musterbook.llm.examples import sample_labelled_examples
from musterbook.llm.factorization import sigmoid
from musterbook.llm.words import Words
from musterbook.operators.frames import join_salted
from musterbook.runtime import materialize_as_parquet

# ASCII character classes whose relative frequencies are used as features. The last covers all remaining punctuation.
CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "!?",
    "\"'():;-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in char_class for char_class in CHAR_CLASSES] for byte in range(256)],
    float,
)
WORD_BUCKETS = 128
NUM_FEATURES = len(CHAR_CLASSES) + 6 + WORD_BUCKETS
# Ridge penalties on standardized features. Hash buckets mix many words, so they are penalized more than shape features.
RIDGE_PENALTIES = np.array(
    [0.01, *[1.0] * (NUM_FEATURES - WORD_BUCKETS), *[100.0] * WORD_BUCKETS]
)
NEWTON_STEPS = 25
MAX_Z_SCORE = 10
PRIOR_STRENGTH_RANGE = (1.0, 1e9)


def _extract_shape_features(text: bytes, hashes: np.ndarray) -> list[float]:
    """Return features for word count, mean word length, and word and line repetition."""
    _, counts = np.unique(hashes, return_counts=True)
    num_words = len(hashes) + 1
    lines = text.split(b"\n")
    return [
        math.log(num_words),
        math.log((len(text) + 1) / num_words),
        (len(hashes) - len(counts)) / num_words,
        (counts.max(initial=1) - 1) / num_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words,
        1 - len(set(lines)) / len(lines),
    ]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character class frequencies, shape features and hashed word frequencies."""
    texts = texts.to_pylist()
    words = Words(texts)
    features = np.empty((len(texts), NUM_FEATURES))
    for row, text, hashes in zip(
        features, texts, np.split(words.hashes(), words.first[1:-1])
    ):
        class_counts = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ BYTE_CLASS_MATRIX
        )
        bucket_counts = np.bincount(
            hashes.view(np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS
        )
        char_features = np.sqrt(class_counts / (len(text) + 1))
        word_features = np.sqrt(bucket_counts / (len(hashes) + 1))
        row[:] = np.concatenate(
            [char_features, _extract_shape_features(text, hashes), word_features]
        )
    return features


def _standardize(
    features: np.ndarray, means: np.ndarray, stds: np.ndarray
) -> np.ndarray:
    return np.insert(
        np.clip((features - means) / stds, -MAX_Z_SCORE, MAX_Z_SCORE), 0, 1, axis=1
    )


class QualityClassifier(NamedTuple):
    """Logistic regression on ``extract_text_features``. ``prior`` is the smoothed positive rate of the training set."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    def log_odds(self, text_column: str = "text") -> Column:
        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _standardize(extract_text_features(texts), self.means, self.spreads)
                @ self.weights
            )

        return apply_text_udf(text_column, predict_batch, pa.float64())


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityClassifier:
    """Fit the classifier by Newton's method on the features of at most ``max_examples`` labelled documents.

    If either class has no examples, the model predicts the smoothed positive rate for every text.
    """
    vector_type = pa.list_(pa.float64())
    features = apply_text_udf(
        "text",
        lambda texts: pa.array(list(extract_text_features(texts)), vector_type),
        vector_type,
    )
    sampled = sample_labelled_examples(
        documents, labels, label_column, max_examples, id_column, text_column
    )
    examples = materialize_as_parquet(
        sampled.select("draw", "label", features.alias("features"))
    ).distinct()
    examples = examples.orderBy("draw").limit(max_examples).toArrow()
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    y = examples["label"].to_numpy()
    prior = float((y.sum() + 1) / (len(y) + 2))
    weights = np.insert(np.zeros(NUM_FEATURES), 0, math.log(prior / (1 - prior)))
    if len(np.unique(y)) < 2:
        return QualityClassifier(
            np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), weights, prior
        )
    means = feature_matrix.mean(axis=0)
    stds = feature_matrix.std(axis=0) + 1e-3
    x = _standardize(feature_matrix, means, stds)
    weights = np.zeros(NUM_FEATURES + 1)
    for _ in range(NEWTON_STEPS):
        p = sigmoid(x @ weights)
        weights -= np.linalg.solve(
            (x.T * (p * (1 - p))) @ x + np.diag(RIDGE_PENALTIES),
            x.T @ (p - y) + RIDGE_PENALTIES * weights,
        )
    return QualityClassifier(means, stds, weights, prior)


def estimate_prior_strength(group_stats: DataFrame, parent_keys: list[str]) -> float:
    """Estimate the parent prior's weight as a document pseudo-count: within-group over between-group variance.

    Both variances come from a nested ANOVA on each group's score statistics: ``n``, ``total`` and ``squares``.
    """
    parent_stats = group_stats.groupBy(*parent_keys).agg(
        expr("sum(squares - total * total / n) AS within"),
        expr("sum(n - 1) AS within_freedom"),
        expr("sum(total * total / n) - pow(sum(total), 2) / sum(n) AS among"),
        expr("count(*) - 1 AS among_freedom"),
        expr("sum(n) - sum(pow(n, 2)) / sum(n) AS size"),
    )
    totals = parent_stats.drop(*parent_keys).groupBy().sum().first()
    ss_within, dof_within, ss_between, dof_between, effective_size = (
        value or 0 for value in totals
    )
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not dof_within or dof_between < 1:
        return max_strength
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_size
    return (
        min(max(var_within / var_between, min_strength), max_strength)
        if var_between > 0
        else max_strength
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


def _logit(probability: Column) -> Column:
    return log(greatest(probability, lit(1e-12))) - log(
        greatest(1 - probability, lit(1e-12))
    )


def score_quality(
    documents: DataFrame,
    classifier: QualityClassifier,
    levels: Mapping[str, Column],
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, group keys, ``text_score``, ``<level>_quality`` per level, ``score`` and ``keep``.

    ``levels`` defines the groups from coarsest to finest, e.g. ``urls.extract_site_levels``. ``text_score`` is the
    classifier's probability. Each level's quality is a leave-one-out posterior, so the text is not counted twice.
    ``score`` updates the finest posterior with the text's likelihood ratio, and ``keep`` is ``score >= threshold``.

    Null text is treated as empty, and a null host or path forms its own group. Every row is counted and returned,
    including those with null or duplicate ids. Other columns are dropped. Empty input returns no rows.
    """
    keys = [f"level_{depth}" for depth in range(len(levels))]
    level_columns = (level.alias(key) for key, level in zip(keys, levels.values()))
    predictions = documents.select(
        col(id_column).alias("id"),
        *level_columns,
        classifier.log_odds(text_column).alias("log_odds"),
    )
    predictions = materialize_as_parquet(
        predictions.withColumns(
            {"row": monotonically_increasing_id(), "p": _sigmoid(col("log_odds"))}
        )
    )
    global_mean = predictions.agg(
        expr("(nvl(sum(p), 0) + 1) / (count(*) + 2)")
    ).first()[0]
    scored, prior = predictions, lit(global_mean)
    for depth, key in enumerate(keys):
        aggregations = (
            expr("count(*) AS n"),
            expr("sum(p) AS total"),
            expr("sum(p * p) AS squares"),
        )
        group_stats = materialize_as_parquet(
            predictions.groupBy(*keys[: depth + 1]).agg(*aggregations)
        )
        prior_strength = estimate_prior_strength(group_stats, keys[:depth])
        posterior = (expr("total - p") + prior_strength * prior) / (
            expr("n - 1") + prior_strength
        )
        scored = join_salted(
            scored, group_stats, keys[: depth + 1], "n", ["row"]
        ).withColumn(f"{key}_quality", posterior)
        scored = scored.drop("n", "total", "squares")
        prior = col(f"{key}_quality")
    score = _sigmoid(_logit(prior) + col("log_odds") - _logit(lit(classifier.prior)))
    return scored.select(
        col("id").alias(id_column),
        *(col(key).alias(name) for key, name in zip(keys, levels)),
        col("p").alias("text_score"),
        *(
            col(f"{key}_quality").alias(f"{name}_quality")
            for key, name in zip(keys, levels)
        ),
        score.alias("score"),
        (score >= threshold).alias("keep"),
    )
