"""Secret detection using regex rules and a randomness model. Training and scanning both run in Spark SQL.

Two first-order Markov models estimate character transition probabilities: one for random strings, one for
ordinary identifiers. A long token that is much more likely under the first is flagged as a secret, even
if no rule matches its format. Scanning is row-wise and requires no shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    explode,
    floor,
    from_json,
    get,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from musterbook.llm.columns import bind_once, with_struct_fields
from musterbook.runtime import get_shuffle_partitions

NUM_ASCII_CODES = 128
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
ALPHABET_SIZE = 66
BACKOFF_WEIGHT = 8


class SecretRule(NamedTuple):
    """A regex detection rule. The secret is capture ``group``, which must end the match and meet ``min_length``.

    The span covers that group, the part to redact. With ``whole_match`` it also covers any prefix, such as a key name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)


def _encode_transitions(token: Column) -> Column:
    """Encode each character bigram in a token as an integer."""
    characters = regexp_extract_all(token, lit(f"[{TOKEN_CHARACTERS}]"), 0)

    def encode_bigrams(codes: Column) -> Column:
        return transform(
            F.slice(codes, 2, size(codes)),
            lambda code, i: get(codes, i) * NUM_ASCII_CODES + code,
        )

    return bind_once(
        transform(characters, lambda character: F.ascii(character)), encode_bigrams
    )


def _compute_log_probabilities(counts: dict[int, int]) -> list[float]:
    """Return the log probability of every transition, backing off to unigram frequencies after rare characters."""
    count_matrix = [
        [
            counts.get(first * NUM_ASCII_CODES + second, 0)
            for second in range(NUM_ASCII_CODES)
        ]
        for first in range(NUM_ASCII_CODES)
    ]
    total = sum(counts.values()) + ALPHABET_SIZE
    unigram_probs = [(sum(column) + 1) / total for column in zip(*count_matrix)]
    return [
        math.log((count + BACKOFF_WEIGHT * unigram_prob) / (row_total + BACKOFF_WEIGHT))
        for row, row_total in zip(count_matrix, map(sum, count_matrix))
        for count, unigram_prob in zip(row, unigram_probs)
    ]


class RandomnessModel(NamedTuple):
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: Sequence[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token: positive if it is more likely random than ordinary, 0 if it has fewer than two characters."""
        lookup_table = from_json(
            lit(json.dumps(self.log_ratios, separators=(",", ":"))), "ARRAY<DOUBLE>"
        )
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, bigram: acc + get(lookup_table, bigram),
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train the model by counting transitions in (``token``, ``is_random``) samples, skipping rows with nulls.

    Only two fixed-size count tables are collected to the driver. A class with no samples gets a uniform distribution.
    """
    bigrams = samples.select(
        col("is_random").cast("boolean"),
        explode(_encode_transitions(col("token"))).alias("pair"),
    )
    counts = {True: {}, False: {}}
    for is_random, bigram, count in (
        bigrams.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    random_log_probs = _compute_log_probabilities(counts[True])
    ordinary_log_probs = _compute_log_probabilities(counts[False])
    return RandomnessModel(
        [
            round(log_p - log_q, 2)
            for log_p, log_q in zip(random_log_probs, ordinary_log_probs)
        ]
    )


def generate_training_samples(
    documents: DataFrame, max_documents: int = 500, text_column: str = "text"
) -> DataFrame:
    """Generate synthetic labelled tokens from a hash-based sample of about ``max_documents`` distinct texts.

    Ordinary tokens join up to three corpus words in identifier and path styles, so the model learns the corpus's
    languages. Random tokens are digests of the same words, in encodings commonly used for keys.
    """
    sample_modulus = max(1, -(-documents.count() // max_documents))
    sampled = (
        documents.select(col(text_column).alias("text"))
        .filter(f"pmod(xxhash64(text), {sample_modulus}) = 0")
        .distinct()
    )
    triple_matches = regexp_extract_all(
        "text", lit("[A-Za-z]+(?:[^A-Za-z0-9]+[A-Za-z]+){0,2}"), 0
    )
    repartitioned = sampled.repartition(
        get_shuffle_partitions(documents.sparkSession), "text"
    )
    triples = repartitioned.select(explode(triple_matches).alias("triple"))
    token_parts = triples.selectExpr(
        "split(lower(triple), '[^a-z]+') AS words",
        "sha2(triple, 256) AS digest",
        "pmod(xxhash64(triple), 10000) AS lot",
    )
    ordinary_sql = """CASE lot % 8
        WHEN 0 THEN array_join(words, '')
        WHEN 1 THEN array_join(words, '_')
        WHEN 2 THEN array_join(words, '-')
        WHEN 3 THEN array_join(words, '/')
        WHEN 4 THEN upper(array_join(words, '_'))
        WHEN 5 THEN concat_ws(elt(int(lot DIV 8 % 3) + 1, '_', '-', '/'), words, string(lot))
        ELSE array_join(transform(words, word -> initcap(word)), '') END"""
    random_sql = """CASE lot % 6
        WHEN 0 THEN left(digest, 32)
        WHEN 1 THEN upper(left(digest, 32))
        WHEN 2 THEN base64(unhex(digest))
        WHEN 3 THEN translate(base64(unhex(digest)), '+/', '-_')
        WHEN 4 THEN upper(translate(base64(unhex(digest)), '+/', '47'))
        ELSE lower(translate(base64(unhex(digest)), '+/', '47')) END"""
    return token_parts.selectExpr(
        f"stack(2, {ordinary_sql}, false, {random_sql}, true) AS (token, is_random)"
    )


def _compute_prefix_sums(values: Column) -> Column:
    """Compute prefix sums in O(log n) passes. Growing an array in ``aggregate`` would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda total, i: total + nvl(get(sums, i - offset), lit(0))
        )

    def inclusive_scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1)).cast("int")),
            values,
            scan_step,
        )

    return bind_once(values.cast("ARRAY<INT>"), inclusive_scan)


def _find_rule_spans(
    text: Column, rule: SecretRule, rank: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of rule matches that pass ``predicate``. End offsets are cumulative gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        end_offsets = _compute_prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        secrets = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        candidates = zip_with(
            matches,
            secrets,
            lambda match, secret: struct(match.alias("all"), secret.alias("secret")),
        )

        def build_span(candidate: Column, end: Column) -> Column:
            start = end - length(
                candidate.all if rule.whole_match else candidate.secret
            )
            fields = start.alias("start"), lit(rank).alias("rank"), end.alias("end")
            return when(
                (length(candidate.secret) >= rule.min_length)
                & predicate(candidate.secret),
                struct(*fields),
            )

        return when(
            size(matches) > 0,
            array_compact(zip_with(candidates, end_offsets, build_span)),
        ).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    rules: Sequence[SecretRule] = BASE_RULES,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, as zero-based, end-exclusive code point offsets.

    Each rule finds its leftmost non-overlapping matches. The model adds tokens that meet ``min_length`` and
    ``min_log_ratio`` with kind ``random``, unless the previous span covers them. Spans are sorted by
    start offset, then by rule order.

    Null or empty text has no spans. Each row's full text is scanned independently, so ids may be null or duplicated.
    Other columns are preserved, but an existing ``secrets`` column is replaced. Empty input returns no rows.
    """
    text = coalesce(col(text_column), lit(""))
    token_rule = SecretRule("random", f"[{TOKEN_CHARACTERS}]{{{min_length},}}={{0,2}}")
    kinds = lit([rule.kind for rule in (*rules, token_rule)])
    random_spans = _find_rule_spans(
        text,
        token_rule,
        len(rules),
        lambda token: model.log_likelihood_ratio(token) >= min_log_ratio,
    )
    rule_spans = (
        _find_rule_spans(text, rule, rank, lambda _: lit(True))
        for rank, rule in enumerate(rules)
    )

    def finalize_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span.rank < len(rules)) | (
                nvl(get(spans, i - 1).end, lit(0)) < span.end
            )

        def label_span(span: Column) -> Column:
            return struct(
                get(kinds, span.rank).alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            )

        return transform(F.filter(spans, should_keep), label_span)

    return with_struct_fields(
        documents,
        struct(
            bind_once(
                sort_array(concat(*rule_spans, random_spans)), finalize_spans
            ).alias("secrets")
        ),
    )


def redact_secrets(
    scanned: DataFrame, mask: str = "[SECRET]", text_column: str = "text"
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with ``mask``. Overlapping spans share a single mask."""
    characters = split(text_column, "")
    gap_starts = array_prepend(sort_array("secrets.end"), 0)
    gap_ends = array_append(col("secrets.start"), length(text_column))

    def redact(characters: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            return when(
                start <= end,
                array_join(F.slice(characters, start + 1, end - start), ""),
            )

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), mask)

    return scanned.withColumn(
        text_column,
        when(size("secrets") > 0, bind_once(characters, redact)).otherwise(
            col(text_column)
        ),
    )
