import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from musterbook.llm import queries
from musterbook.llm.gray_index import group_near_codes
from musterbook.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    with_gray_rank,
)
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, read_table_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_pairs(codes, max_distance):
    codes = np.array(codes, np.uint64)
    return np.argwhere(
        np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    ).tolist()


def generate_clustered_hashes():
    """Generate hash chains with steps above and below the Hamming distance threshold, plus one dense cluster."""
    rng = random.Random(3)

    def flip_random_bits(code, num_bits):
        return code ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(500):
        codes.append(flip_random_bits(rng.choice(codes), rng.randint(3, 5)))
    return sorted(
        {*codes, *(flip_random_bits(codes[5], rng.randint(1, 5)) for _ in range(350))}
    )


def test_gray_rank_orders_codes_one_bit_apart(spark):
    ranked_df = with_gray_rank(spark.range(64).selectExpr("shiftleft(id, 58) AS code"))
    codes = [row.code for row in ranked_df.sort("rank").collect()]
    assert codes[0] == 0
    assert {
        ((left ^ right) % 2**64).bit_count() for left, right in zip(codes, codes[1:])
    } == {1}


@pytest.mark.parametrize("max_distance", [0, 4, 9])
def test_gray_index_matches_brute_force(max_distance):
    codes = generate_clustered_hashes()
    expected = find_connected_components(
        range(len(codes)), brute_force_near_pairs(codes, max_distance)
    )
    assert group_near_codes(
        np.array(codes, np.uint64), None, max_distance
    ).tolist() == list(expected.values())


@pytest.mark.parametrize(("max_distance", "page_size"), [(4, 8192), (4, 32), (9, 12)])
def test_links_fingerprints_across_page_boundaries(spark, max_distance, page_size):
    codes = generate_clustered_hashes()[:: 1 if max_distance == 4 else 8]
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed_codes}))
    actual_edges = link_fingerprints(fingerprints_df, max_distance, page_size).collect()
    expected_edges = [
        (signed_codes[i], signed_codes[j])
        for i, j in brute_force_near_pairs(codes, max_distance)
    ]
    assert find_connected_components(
        signed_codes, actual_edges
    ) == find_connected_components(signed_codes, expected_edges)


def test_fingerprints_and_groups_edge_case_documents(spark):
    actual = group_near_duplicates(
        documents(spark, EDGE_CASE_DOCS, clashing=True)
    ).collect()
    blank_texts = {None, "", " \t\n\r\n "}
    expected = [
        (doc_id, plain_fingerprint(text), 1 if text in blank_texts else doc_id)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_full_row_per_group(spark):
    base_text = generate_text("story", 3000)
    duplicates = [(doc_id, base_text.replace("a", "A")) for doc_id in range(31, 60)]
    rows = [*EDGE_CASE_DOCS, (30, f"{base_text} more"), (None, base_text), *duplicates]
    input_df = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 7, 7, None, -(2**62), 2**62, 30]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    fingerprints = list(map(plain_fingerprint, texts))
    components = find_connected_components(
        ids, ((ids[i], ids[j]) for i, j in brute_force_near_pairs(fingerprints, 4))
    )
    expected = [
        (doc_id, f"{code:016x}", components[doc_id])
        for doc_id, code in zip(ids, fingerprints)
    ]
    assert sorted(
        map(tuple, queries.find_near_duplicate_groups(spark, sample_dir).collect())
    ) == sorted(expected)
