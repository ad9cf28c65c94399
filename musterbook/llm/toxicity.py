"""Score toxicity with a factorization machine over hashed terms.

A linear model can only sum the effects of individual words. A factorization machine also learns pairwise
interactions, such as an insult combined with the name of a group, where either term alone is harmless.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    log,
    monotonically_increasing_id,
    struct,
    when,
)

from musterbook.llm.columns import apply_text_udf, with_struct_fields
from musterbook.llm.examples import sample_labelled_examples
from musterbook.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from musterbook.llm.words import HashSet, Words, mix64
from musterbook.runtime import scratch_tables

STEM_BYTES = (4, 5, 7)
SATURATION = 7
PRIOR_MASS = 10
MIN_TRUST = 0.1
TERM_BAG_TYPE = pa.struct(
    {
        "sketch": pa.int64(),
        "terms": pa.list_(pa.int64()),
        "values": pa.list_(pa.float32()),
    }
)


def _extract_words(texts: pa.Array) -> Words:
    return Words(
        [text.decode(errors="replace").lower().encode() for text in texts.to_pylist()]
    )


def _extract_terms(words: Words) -> list[np.ndarray]:
    """Hash each word and its stems. The stems let the model generalize across inflected forms."""
    return [words.hashes(), *map(words.stem_hashes, STEM_BYTES)]


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Apply capped, sublinear term frequency scaling, where a single occurrence maps to 1."""
    return np.log2(1 + np.minimum(counts, SATURATION), dtype=np.float32)


def _build_term_bags(texts: pa.Array) -> pa.Array:
    """Return each text's terms and scaled counts, plus a word-trigram MinHash that near-duplicates tend to share."""
    words = _extract_words(texts)
    bags = []
    for terms in np.split(np.stack(_extract_terms(words)), words.first[1:-1], axis=1):
        trigrams = mix64(terms[0, 2:] + mix64(terms[0, 1:-1] + mix64(terms[0, :-2])))
        sketch = (
            np.partition(trigrams, 2)[:2].sum() if len(trigrams) > 2 else terms.sum()
        )
        unique_terms, counts = np.unique(terms, return_counts=True)
        bags.append(
            (
                sketch.view(np.int64),
                unique_terms.view(np.int64),
                _saturate_counts(counts),
            )
        )
    return pa.array(bags, TERM_BAG_TYPE)


class ToxicityModel:
    """A factorization machine with one feature per term in the sorted ``hashes`` array."""

    def __init__(self, hashes: np.ndarray, machine: FactorizationMachine):
        self.hashes, self.machine = hashes, machine

    @cached_property
    def _vocabulary(self) -> HashSet:
        return HashSet(self.hashes)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _extract_words(texts)
        num_features = max(len(self.hashes), 1)
        matches = map(self._vocabulary.find, _extract_terms(words))
        flat_indices = np.concatenate(
            [
                words.text_of(positions) * num_features + columns
                for positions, columns in matches
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        return pa.array(
            self.machine.probabilities(
                SparseRows(
                    len(texts),
                    *np.divmod(flat_indices, num_features),
                    _saturate_counts(counts),
                )
            )
        )

    def score(self, text_column: str = "text") -> Column:
        """Return the probability, from 0 to 1, that each full text is toxic."""
        return apply_text_udf(text_column, self, pa.float64())


def _select_discriminative_terms(bags: DataFrame, max_terms: int) -> DataFrame:
    """Select the terms that best separate the classes by G-test, and return them with their ``log_ratio``.

    A term must occur in at least two examples. The most frequent terms are always included, because a term with no
    signal of its own can still interact with other terms.
    """
    masses = bags.selectExpr(
        "label", "aggregate(values, 0D, (mass, value) -> mass + value) AS mass"
    )
    toxic_prior = masses.agg(
        expr("(nvl(sum(label * mass), 0) + 1) / (nvl(sum(mass), 0) + 2)")
    ).first()[0]
    term_stats = (
        bags.selectExpr("label", "inline(arrays_zip(terms, values)) AS (term, value)")
        .groupBy("term")
        .agg(
            expr("sum(label * value) AS toxic"),
            expr("sum(value) AS mass"),
            expr("count(*) AS examples"),
        )
        .filter("examples > 1")
    )
    classes = [(col("toxic"), toxic_prior), (expr("mass - toxic"), 1 - toxic_prior)]
    g_score = sum(
        when(observed > 0, observed * log(observed / col("mass") / prior)).otherwise(0)
        for observed, prior in classes
    )
    log_toxic, log_clean = (
        log(observed / prior + PRIOR_MASS) for observed, prior in classes
    )
    frequent_terms = term_stats.orderBy(desc("examples"), "term").limit(max_terms // 32)
    discriminative_terms = term_stats.orderBy(g_score.desc(), "term").limit(
        max_terms - max_terms // 32
    )
    return frequent_terms.union(discriminative_terms).select(
        "term", (log_toxic - log_clean).alias("log_ratio")
    )


def _collect_training_rows(
    bags: DataFrame, hashes: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sparse feature rows and labels to the driver, keeping only the terms in ``hashes``."""

    def filter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = HashSet(hashes)
        for batch in batches:
            positions, columns = vocabulary.find(
                batch["terms"].flatten().to_numpy().view(np.uint64)
            )
            input_offsets = np.cumsum([0, *batch["terms"].value_lengths().to_pylist()])
            offsets = pa.array(positions.searchsorted(input_offsets), pa.int32())
            flat_arrays = pa.array(columns, pa.int32()), batch["values"].flatten().take(
                positions
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
            ]
            yield pa.record_batch(
                [batch["draw"], batch["label"], *list_arrays],
                ["draw", "label", "columns", "values"],
            )

    filtered_bags = bags.mapInArrow(
        filter_terms, "draw BIGINT, label INT, columns ARRAY<INT>, values ARRAY<FLOAT>"
    )
    examples = filtered_bags.toArrow().sort_by("draw")
    columns = examples["columns"].combine_chunks()
    values = examples["values"].combine_chunks()
    coo_arrays = (
        array.to_numpy()
        for array in (
            columns.value_parent_indices(),
            columns.flatten(),
            values.flatten(),
        )
    )
    return SparseRows(len(examples), *coo_arrays), examples["label"].to_numpy()


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 2048,
    rank: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` labelled documents, with ``rank`` latent factors per term.

    Spark counts all terms and selects the ``max_terms`` most discriminative. The model is then fitted to that small
    matrix on the driver. Near-duplicates count once, so that the other words in a widely copied insult are not
    learned as toxic. Unless both classes are present, every text scores the smoothed fraction of toxic examples.
    """
    examples = sample_labelled_examples(
        documents, labels, label, max_examples, id_column, text_column
    )
    with scratch_tables(documents.sparkSession, "examples") as materialize:
        bags = with_struct_fields(
            examples, apply_text_udf("text", _build_term_bags, TERM_BAG_TYPE)
        ).drop("text")
        bags = materialize(bags.withColumn("example", monotonically_increasing_id()))
        deduplicated = bags.groupBy("sketch", "label").agg(
            expr("min(struct(draw, example)) AS first")
        )
        bags = bags.join(
            broadcast(
                deduplicated.orderBy("first")
                .limit(max_examples)
                .select("first.example")
            ),
            "example",
        )
        terms = _select_discriminative_terms(
            bags, max_terms if bags.select("label").distinct().count() > 1 else 0
        ).toArrow()
        hashes, term_indices = np.unique(
            terms["term"].to_numpy().view(np.uint64), return_index=True
        )
        features, targets = _collect_training_rows(bags, hashes)
    # As in Wang and Manning's NB-SVM (ACL 2012), weight each term by the magnitude of its log-count ratio.
    squared_log_ratios = terms["log_ratio"].to_numpy()[term_indices] ** 2
    term_weights = np.maximum(
        squared_log_ratios / squared_log_ratios.max(initial=1e-9), MIN_TRUST
    )
    return ToxicityModel(
        hashes, fit_factorization_machine(features, targets, term_weights, rank)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``toxicity`` column with a score from 0 to 1. No shuffle is required.

    The score depends only on the full text, so ids may be null or duplicated. Null or empty text is scored from
    the model's bias alone, and empty input returns no rows.
    """
    return with_struct_fields(
        documents, struct(model.score(text_column).alias("toxicity"))
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    return documents.filter(model.score(text_column) < threshold)
