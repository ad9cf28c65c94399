"""Test the general-purpose operators against brute-force reference implementations."""

from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from musterbook.analytics.networks import cluster_factories_by_name, find_similar_names
from musterbook.model import FACTORY
from musterbook.operators.components import connected_components
from musterbook.operators.frames import (
    first_per_key,
    join_per_key,
    last_per_key,
    with_previous_value,
)
from musterbook.operators.keys import NUM_BUCKETS, assign_surrogate_keys
from musterbook.operators.similarity import (
    sort_tokens_by_frequency,
    hash_deletion_variants,
    find_similar_sets,
)
from tests.support import to_multiset, frame


def find_connected_components(edges) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


GRAPHS = {
    "long chain": list(pairwise(Random(1).sample(range(-50, 550), 600))),
    "hub with the highest id": [(2**40, node) for node in range(300)],
    "sparse and random": [
        (Random(n).randrange(200), Random(-n * 7 - 1).randrange(200))
        for n in range(150)
    ],
    "only a loop": [(1, 1)],
}


@pytest.mark.parametrize("pairs", GRAPHS.values(), ids=GRAPHS)
def test_connected_components(spark, pairs):
    actual_df = connected_components(
        spark.createDataFrame(pairs + pairs[:5], "a BIGINT, b BIGINT")
    )
    assert to_multiset(actual_df) == to_multiset(
        (node, root)
        for node, root in find_connected_components(pairs).items()
        if node != root
    )


def test_similar_names_and_clusters_match_brute_force(spark):
    words = [
        "".join(letters)
        for size in range(7)
        for letters in product("AÉ𠮟", repeat=size)
    ]
    long_name = "LONG NAME " * 200 + "LTD"
    names = [
        *Random(2).sample(words[1:], 90),
        "",
        long_name,
        long_name[1:],
        long_name + ".",
        long_name[:999] + "-" + long_name[1000:],
    ]
    factories_df = frame(spark, FACTORY.table, enumerate(names))
    expected_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(names), 2)
        if is_one_edit_apart(a, b)
    ]
    assert to_multiset(find_similar_names(factories_df)) == to_multiset(
        (i, j, names[i], names[j]) for i, j in expected_pairs
    )
    roots = find_connected_components(expected_pairs)
    cluster_ids = [roots.get(id_, id_) for id_ in range(len(names))]
    assert to_multiset(cluster_factories_by_name(factories_df)) == to_multiset(
        (id_, root, cluster_ids.count(root)) for id_, root in enumerate(cluster_ids)
    )


def test_long_repeated_character_run_needs_only_one_deletion_variant(spark):
    base_name = "X" * 100_000
    factories_df = frame(
        spark,
        FACTORY.table,
        enumerate(
            [
                base_name,
                base_name + "X",
                base_name[:500] + "Y" + base_name[501:],
                base_name[2:],
            ]
        ),
    )
    assert to_multiset(
        find_similar_names(factories_df).select("left_id", "right_id")
    ) == to_multiset([(0, 1), (0, 2)])
    assert to_multiset(
        cluster_factories_by_name(factories_df).select("factory_id", "cluster_id")
    ) == to_multiset(enumerate([0, 0, 0, 3]))


def test_generates_deletion_variants_only_at_candidate_edit_positions(spark):
    rng = Random(6)
    names = [
        f"{rng.randrange(40)} {''.join(rng.choices('ABCDEFGHÉ𠮟', k=9))} ROAD, PORTON"
        for _ in range(300)
    ]
    for pos, name in enumerate(names[:24]):
        names += [
            name[:pos] + name[pos + 1 :],
            name[:pos] + "X" + name[pos + 1 :],
            name[:pos] + "X" + name[pos:],
        ]
    names = list(dict.fromkeys(names))
    expected_pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(names), 2)
        if is_one_edit_apart(a, b)
    ]
    assert to_multiset(
        find_similar_names(frame(spark, FACTORY.table, enumerate(names))).select(
            "left_id", "right_id"
        )
    ) == to_multiset(expected_pairs)
    assert hash_deletion_variants(
        spark.createDataFrame(list(enumerate(names)), "id BIGINT, name STRING")
    ).count() < len(names)


def test_similar_sets_match_brute_force(spark):
    rng = Random(5)
    token_sets = [
        sorted(set(rng.choices("abcdefghijkl", range(12, 0, -1), k=rng.randrange(9))))
        for _ in range(120)
    ]
    ranked_df = sort_tokens_by_frequency(
        spark.createDataFrame(
            list(enumerate(token_sets)), "id BIGINT, words ARRAY<STRING>"
        )
    )
    actual_df = find_similar_sets(
        ranked_df.selectExpr(
            "*", "id % 2 AS scope", "if(id % 2 = 0, 0.6D, 0.25D) AS threshold"
        )
    )
    assert to_multiset(actual_df) == to_multiset(
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(map(set, token_sets)), 2)
        if a and i % 2 == j % 2 and len(a & b) / len(a | b) >= (0.6, 0.25)[i % 2]
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(3 * NUM_BUCKETS).selectExpr(
        "string(nullif(id, 0)) AS a", "string(nullif(id % 2, 0)) AS b"
    )
    single_partition_rows, multi_partition_rows = (
        to_multiset(
            assign_surrogate_keys(keys_df.repartition(n), "id", ["a", "b"], 2**40)
        )
        for n in (1, 13)
    )
    ids = {row[2] for row in single_partition_rows}
    assert (
        single_partition_rows == multi_partition_rows
        and len(ids) == 3 * NUM_BUCKETS
        and min(ids) > 2**40
    )


def test_selects_one_full_row_per_key_including_null_keys(spark):
    input_df = spark.createDataFrame(
        [(None, 2, "b"), (None, 1, None), (7, 3, "c")],
        "key INT, turn INT, value STRING",
    )
    assert to_multiset(first_per_key(input_df, ["key"], ["turn"])) == to_multiset(
        [(None, 1, None), (7, 3, "c")]
    )
    last_df = last_per_key(input_df, ["key"], ["turn"]).selectExpr(
        "key", "value AS last"
    )
    assert to_multiset(
        join_per_key(input_df, last_df, ["key"]).select("turn", "last")
    ) == to_multiset([(1, "b"), (2, "b"), (3, "c")])


def test_finds_previous_value_across_block_boundaries(spark):
    values_by_key = {
        key: sorted(Random(key).sample(range(200), size))
        for key, size in enumerate([1, 2, 15, 150])
    }
    input_df = spark.createDataFrame(
        [(key, value) for key in values_by_key for value in values_by_key[key]],
        "key INT, turn INT",
    )
    actual_df = with_previous_value(
        input_df, ["key"], ["turn"], expr("turn DIV 10"), col("turn")
    )
    expected = [
        (key, value, previous)
        for key in values_by_key
        for previous, value in pairwise([None, *values_by_key[key]])
    ]
    assert to_multiset(actual_df) == to_multiset(expected)
