"""Probabilistic record linkage without manual labels.

Candidate pairs are compared on a few features, each giving an agreement level from 0 to 3, or null
if unknown. The Fellegi-Sunter model ("A Theory for Record Linkage", 1969) is fitted to these levels
by expectation maximisation. Members with the same normalized spelling serve as known matches.

Record ids are hashes of the text, so member ids only affect which member is chosen as the survivor.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, xxhash64

from musterbook.operators.components import (
    connected_components,
    link_to_group_min,
    with_component,
)
from musterbook.operators.frames import first_per_key, join_per_key, union_all
from musterbook.runtime import materialize

NUM_LEVELS = 4
UNKNOWN_LEVEL = NUM_LEVELS
ITERATIONS = 100

# Match pseudocounts per level, reversed for non-matches. They only matter when data is sparse.
PRIOR_MATCHES = np.array([0.1, 0.5, 3.0, 6.4])


@dataclass(frozen=True)
class LinkageModel:
    """The prior log odds of a match and the additive match weight for each level of each feature."""

    prior: float
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        terms = [
            f"zeroifnull(get(array({', '.join(f'{weight!r}D' for weight in weights)}), {feature}))"
            for feature, weights in self.weights.items()
        ]
        return expr(f"1 / (1 + exp(-({self.prior!r}D + {' + '.join(terms)})))")


def fit_linkage(comparisons: DataFrame, features: list[str]) -> LinkageModel:
    """Fit the model to pairs with an agreement level per feature and an ``is_known`` flag marking known matches."""
    # Count pairs per agreement pattern in Spark, so at most 2 * 5^features rows are collected.
    patterns = (
        comparisons.fillna(UNKNOWN_LEVEL, features)
        .groupBy(*features, "is_known")
        .count()
        .collect()
    )
    table = np.array(sorted(patterns), dtype=np.int64).reshape(-1, len(features) + 2)
    levels = table[:, :-2].T
    is_known = table[:, -2] == 1
    pair_counts = table[:, -1]

    def estimate_log_probs(
        observed: np.ndarray, sample_weights: np.ndarray, pseudocounts: np.ndarray
    ) -> np.ndarray:
        counts = (
            np.bincount(observed, sample_weights, NUM_LEVELS + 1)[:NUM_LEVELS]
            + pseudocounts
        )
        return np.log(counts / counts.sum())

    prior, weights = 0.0, [np.log(PRIOR_MATCHES / PRIOR_MATCHES[::-1])] * len(features)
    for _ in range(ITERATIONS):
        log_odds = prior + sum(
            np.append(weight, 0.0)[observed]
            for weight, observed in zip(weights, levels)
        )
        matches = pair_counts * np.where(is_known, 1.0, 1 / (1 + np.exp(-log_odds)))
        non_matches = pair_counts - matches
        prior = np.log((matches[~is_known].sum() + 1) / (non_matches.sum() + 1))
        weights = [
            estimate_log_probs(observed, matches, PRIOR_MATCHES)
            - estimate_log_probs(observed, non_matches, PRIOR_MATCHES[::-1])
            for observed in levels
        ]
    return LinkageModel(
        float(prior),
        {feature: weight.tolist() for feature, weight in zip(features, weights)},
    )


def similarity_level_sql(
    similarity: str, thresholds: tuple[float, float, float]
) -> str:
    """Return SQL for a similarity's agreement level: the number of ascending thresholds it meets."""
    level_sql = " + ".join(
        f"int(_similarity >= {threshold})" for threshold in thresholds
    )
    return f"transform(array({similarity}), _similarity -> {level_sql})[0]"


def exact_match_level_sql(column: str) -> str:
    """Return SQL for an exact-match agreement level: 3 if the column is equal in both records, 0 if it differs."""
    return f"3 * int(a.{column} = b.{column})"


def text_similarity_sql(column: str, min_similarity: float = 0.6) -> str:
    """Return SQL for Levenshtein similarity normalized by the longer text, or 0 if below ``min_similarity``."""
    max_length = f"greatest(length(a.{column}), length(b.{column}), 1)"
    # Above its threshold levenshtein returns -1, which pmod maps to the full length. nullif would evaluate it twice.
    distance = f"pmod(levenshtein(a.{column}, b.{column}, int({1 - min_similarity:.6f} * {max_length})), {max_length} + 1)"
    return f"1 - nvl({distance} / {max_length}, 1)"


def assign_record_ids(
    members: DataFrame,
    id_column: str,
    key_columns: Sequence[str],
    normalized_key: Column,
) -> DataFrame:
    """Add each member's normalized ``spelling`` and its canonical and variant record ids.

    ``whole`` identifies the canonical record shared by all members with that spelling, which is matched against other
    spellings. ``variant`` identifies the raw values of ``key_columns``; variants of one spelling are known matches.
    """
    ids = {
        "variant": xxhash64(lit(0), *key_columns),
        "whole": xxhash64(lit(1), normalized_key),
    }
    return members.withColumns(
        {"member_id": col(id_column), "spelling": normalized_key, **ids}
    )


def build_linkage_records(
    members: DataFrame, facts: DataFrame, attributes: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Build linkage records and their associations from the output of ``assign_record_ids``.

    ``facts`` has ``member_id``, ``tie`` (an associated entity's key) and ``total_workers``. Each record has ``id``,
    ``spelling``, ``is_whole``, the ``attributes``, its association count (``ties``) and its mean log headcount.
    """
    member_records = members.selectExpr(
        "*", "stack(2, whole, true, variant, false) AS (id, is_whole)"
    )
    grouped_facts = facts.dropna(subset=["member_id", "tie"]).groupBy(
        "member_id", "tie"
    )
    member_stats = grouped_facts.agg(
        expr("avg(ln(total_workers)) AS log_workers")
    ).join(member_records, "member_id")
    associations = materialize(
        member_stats.groupBy("id", "tie").agg(expr("avg(log_workers) AS log_workers"))
    )
    summary = associations.groupBy("id").agg(
        expr("count(*) AS ties"), expr("round(avg(log_workers), 9) AS log_workers")
    )
    record_attributes = member_records.select(
        "id", "spelling", "is_whole", "variant", *attributes
    )
    records = (
        first_per_key(record_attributes, ["id"], ["variant", *attributes])
        .drop("variant")
        .join(summary, "id", "left")
    )
    return records, associations.select("id", "tie")


def _join_candidate_pairs(
    records: DataFrame, candidates: DataFrame, associations: DataFrame
) -> DataFrame:
    """Join each pair to its records ``a`` and ``b``, adding ``overlap``: the fraction of a's associations that b shares.

    ``a`` has fewer associations and only those are looked up, so a high-degree record costs no more than its partner.
    Pairs can far outnumber records, so they are shuffled as two ids and the text columns are joined last.
    """
    counts = records.selectExpr("id", "zeroifnull(ties)")
    should_swap = "left_ties > right_ties"
    pairs = materialize(
        candidates.distinct()
        .join(counts.toDF("left_id", "left_ties"), "left_id")
        .join(counts.toDF("right_id", "right_ties"), "right_id")
        .selectExpr(
            f"if({should_swap}, right_id, left_id) AS a_id",
            f"if({should_swap}, left_id, right_id) AS b_id",
        )
    )
    overlap_counts = (
        pairs.join(associations.toDF("a_id", "tie"), "a_id")
        .join(associations.toDF("b_id", "tie"), ["b_id", "tie"], "left_semi")
        .groupBy("a_id", "b_id")
        .count()
    )
    return (
        pairs.join(overlap_counts, ["a_id", "b_id"], "left")
        .join(records.alias("a"), expr("a_id = a.id"))
        .join(records.alias("b"), expr("b_id = b.id"))
        .withColumn("overlap", expr("zeroifnull(count) / a.ties"))
    )


def propose_merges(
    members: DataFrame,
    records: DataFrame,
    associations: DataFrame,
    candidates: DataFrame,
    text_features: Mapping[str, str],
    other_features: Mapping[str, str],
    min_probability: float,
) -> DataFrame:
    """Return each ``member`` that should merge into a differently spelled ``survivor``, with a ``match_probability``.

    ``records`` comes from ``build_linkage_records``, plus any columns the features need. All ``candidates`` (canonical
    record pairs as ``left_id`` and ``right_id``) are scored. Features are SQL over ``a``, ``b`` and ``overlap``.
    Text features are null for known matches, whose text agrees by definition and carries no training signal.
    """
    candidates = union_all(
        [
            candidates,
            link_to_group_min(records.filter("NOT is_whole"), "id", "spelling"),
        ]
    )
    level_exprs = [
        f"if(is_known, NULL, {sql}) AS {name}" for name, sql in text_features.items()
    ]
    level_exprs += [f"{sql} AS {name}" for name, sql in other_features.items()]
    pairs = _join_candidate_pairs(records, candidates, associations).withColumn(
        "is_known", expr("a.spelling = b.spelling")
    )
    comparisons = materialize(
        pairs.selectExpr("a_id", "b_id", "is_known", *level_exprs)
    )
    model = fit_linkage(comparisons, [*text_features, *other_features])
    scored = comparisons.filter("NOT is_known").withColumn(
        "probability", model.probability()
    )
    matches = scored.filter(col("probability") >= min_probability)

    components = connected_components(matches.select("a_id", "b_id"))
    # Score each component by its minimum edge probability. Join on an edge's larger id, which is never a root.
    component_scores = (
        matches.join(components, greatest("a_id", "b_id") == col("node"))
        .groupBy(col("root").alias("entity"))
        .agg(F.min("probability").alias("match_probability"))
    )
    member_structs = members.selectExpr(
        "whole", "struct(member_id AS id, spelling) AS member"
    )
    clustered = materialize(
        join_per_key(
            with_component(member_structs, components, "whole", "entity"),
            component_scores,
            ["entity"],
        )
    )
    survivors = clustered.groupBy("entity").agg(F.min("member").alias("survivor"))
    merges = join_per_key(clustered, survivors, ["entity"]).filter(
        "member.spelling != survivor.spelling"
    )
    return merges.select("member", "survivor", "match_probability")
