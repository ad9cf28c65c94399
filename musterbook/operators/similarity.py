"""Similarity joins for strings and token sets, using equi-joins to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lag,
    lead,
    length,
    spark_partition_id,
)

from musterbook.operators.frames import join_per_key, join_salted
from musterbook.runtime import materialize, materialize_as_parquet


def _with_common_prefix_length(
    df: DataFrame, text_expr: str, output_column: str
) -> DataFrame:
    """Add ``output_column``, an upper bound on the prefix length that ``text_expr`` shares with any other row.

    The longest common prefix is with an adjacent row in sort order. Rows at a partition boundary get their full length.
    """
    exponents = "sequence(int(log2(length(_text) + 1)), 0)"
    probe_length = "same + shiftleft(1, power)"
    search_step = f"if(left(_text, {probe_length}) != left(_before, {probe_length}), same, {probe_length})"
    range_window = Window.partitionBy("_range").orderBy("_text")
    return (
        df.withColumn("_text", expr(text_expr))
        .repartitionByRange("_text")
        .withColumn("_range", spark_partition_id())
        .withColumn("_before", lag("_text").over(range_window))
        .withColumn(
            "_same", expr(f"aggregate({exponents}, 0, (same, power) -> {search_step})")
        )
        .withColumn(
            "_next", coalesce(lead("_same").over(range_window), length("_text"))
        )
        .selectExpr(
            *df.columns,
            f"least(greatest(_same, _next), length(_text)) AS {output_column}",
        )
    )


def _find_candidate_edit_ranges(names: DataFrame) -> DataFrame:
    """Find names that may be one edit from another. The edit must lie in substring ``stretch``, at offset ``skipped``.

    The text before the edit must be a prefix of another name, and the text after it a suffix of one.
    """
    with_prefix = _with_common_prefix_length(
        names.select("id", "name").filter("name IS NOT NULL"), "name", "head"
    )
    return materialize(
        _with_common_prefix_length(materialize(with_prefix), "reverse(name)", "tail")
        .filter("head + 1 + tail >= length(name)")
        .withColumn("skipped", expr("greatest(length(name) - tail - 1, 0)"))
        .selectExpr(
            "id",
            "name",
            "skipped",
            "substr(name, skipped + 1, head + 1 - skipped) AS stretch",
        )
    )


def hash_deletion_variants(names: DataFrame) -> DataFrame:
    """For each ``id``, compute 128-bit hashes of the full ``name`` and of its single-character deletion variants.

    Deleting any character in a run of identical ones gives the same variant, so each run yields one row covering
    positions ``first_gap`` to ``last_gap``; both are 0 for the full name. Two names are one edit apart if and only if
    they share a variant at the same position, or one is a variant of the other. Positions where no other name can
    be one edit away are pruned, as are variants that no other name shares.
    """
    run_ends = "filter(sequence(0, length(stretch)), at -> at = 0 OR NOT get(letters, at - 1) <=> get(letters, at))"
    runs = "transform(ends, (last, run) -> struct(nvl(get(ends, run - 1) + 1, 0) AS first_gap, last AS last_gap))"
    positions = [
        f"if({column} = 0, 0, skipped + {column}) AS {column}"
        for column in ("first_gap", "last_gap")
    ]
    variant = "if(last_gap = 0, name, overlay(name PLACING '' FROM last_gap FOR 1))"
    return (
        _find_candidate_edit_ranges(names)
        .selectExpr("*", "split(stretch, '') AS letters")
        .selectExpr("id", "name", "skipped", f"{run_ends} AS ends")
        .selectExpr("id", "name", "skipped", f"inline({runs})")
        .selectExpr("id", "name", *positions)
        .selectExpr("id", "first_gap", "last_gap", f"{variant} AS remainder")
        .selectExpr(
            "id",
            "first_gap",
            "last_gap",
            "xxhash64(remainder) AS digest",
            "xxhash64(1, remainder) AS check",
        )
        .withColumn("sharers", count("*").over(Window.partitionBy("digest", "check")))
        .filter("sharers > 1")
        .drop("sharers")
    )


def find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return all pairs (``left_id`` < ``right_id``) of distinct names at Levenshtein distance 1.

    Only names sharing a deletion variant are joined. Their number is bounded by length and alphabet, not table size.
    """
    variants = hash_deletion_variants(names)
    is_single_edit = "a.first_gap <= b.last_gap AND b.first_gap <= a.last_gap OR least(a.last_gap, b.last_gap) = 0"
    candidates = variants.alias("a").join(
        variants.hint("merge").alias("b"), ["digest", "check"]
    )
    pairs = candidates.filter(f"a.id < b.id AND ({is_single_edit})")
    return pairs.selectExpr("a.id AS left_id", "b.id AS right_id").distinct()


def sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    """Deduplicate the ``words`` of each ``id`` and sort by ascending document frequency. Empty sets are dropped."""
    tokens = token_sets.selectExpr("id", "explode(array_distinct(words)) AS word")
    with_counts = join_salted(
        tokens,
        materialize_as_parquet(tokens.groupBy("word").count()),
        ["word"],
        "count",
        ["id"],
    )
    return materialize(
        with_counts.groupBy("id").agg(
            expr("sort_array(collect_list(struct(count, word))).word AS words")
        )
    )


def find_similar_sets(token_sets: DataFrame) -> DataFrame:
    """Return all pairs (``left_id`` < ``right_id``) in a ``scope`` whose Jaccard similarity meets its ``threshold``.

    ``words`` must come from ``sort_tokens_by_frequency``. Similar sets are then guaranteed to share a prefix token
    (prefix filtering; Xiao et al., WWW 2008), so only prefixes are joined and no block needs truncating. A positional
    filter skips the full comparison unless enough tokens follow the matching one. Tokens are shuffled as 64-bit
    hashes, and the join sorts on a single numeric key regardless of text length.
    """
    shared_scopes = (
        token_sets.groupBy("scope")
        .count()
        .filter("count > 1 AND scope IS NOT NULL")
        .select("scope")
    )
    hashed = token_sets.withColumn(
        "words", expr("transform(words, word -> xxhash64(word))")
    )
    candidates = materialize(join_per_key(hashed, shared_scopes, ["scope"]))

    def explode_prefixes(overlap_ratio: str) -> DataFrame:
        prefix_length = (
            f"int(size(words) - ceil({overlap_ratio} * size(words) - 1e-9) + 1)"
        )
        prefix_expr = f"posexplode(slice(words, 1, {prefix_length})) AS (place, word)"
        prefix_tokens = candidates.selectExpr("*", prefix_expr)
        return prefix_tokens.selectExpr(
            "id", "threshold", "words", "place", "xxhash64(scope, word) AS block"
        )

    smaller = explode_prefixes("2 * threshold / (1 + threshold)").alias("a")
    larger = explode_prefixes("threshold").alias("b")
    min_overlap = (
        "(a.threshold * (size(a.words) + size(b.words)) - 1e-9) / (1 + a.threshold)"
    )
    return (
        smaller.join(larger, "block")
        .filter(
            "size(a.words) < size(b.words) OR size(a.words) = size(b.words) AND a.id < b.id"
        )
        .filter(
            f"least(size(a.words) - a.place, size(b.words) - b.place) >= {min_overlap}"
        )
        .filter(f"size(array_intersect(a.words, b.words)) >= {min_overlap}")
        .selectExpr("least(a.id, b.id) AS left_id", "greatest(a.id, b.id) AS right_id")
        .distinct()
    )
