import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from musterbook.llm import queries, tokens
from musterbook.llm.packing import assemble_sequences, pack_best_fit, pack
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    read_table_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)


def expected_pieces(rows, max_length, tokenizer_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_name)))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = np.array(token_ids[start : start + max_length], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_sequence_lengths(packed, capacity):
    """Assert that every sequence is contiguous from offset 0 and within capacity, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_pieces_df(spark, lengths):
    return spark.createDataFrame(
        pa.table(
            {"doc_id": range(len(lengths)), "length": pa.array(lengths, pa.int64())}
        )
    )


@pytest.fixture(scope="module")
def word_encoder():
    return tokens.load_encoder(get_tokenizer_path())


SPACES = [" ", "\n", "\x1c", " ", "\x00"]
WORDS = [
    "́",
    "J̌",
    "'s",
    "ΟΣ",
    "İ",
    "<|endoftext|>",
    "12",
    "!",
    ".",
    ", ",
    "a",
    "fourteenletter",
]
EDGE_CASE_FRAGMENTS = st.sampled_from(SPACES + WORDS)


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=6)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoder_matches_full_text_encoding(word_encoder, texts):
    assert isinstance(word_encoder, tokens.CachedWordEncoder)
    actual = word_encoder.encode(
        pa.array([b"skipped", *(text.encode() for text in texts)])[1:]
    )
    expected = word_encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokenize_splits_edge_case_documents_into_chunks(spark, name):
    chunks = tokens.tokenize(
        documents(spark, EDGE_CASE_DOCS, clashing=True),
        get_tokenizer_path(name),
        512,
        1,
    )
    assert Counter(map(tuple, chunks.collect())) == Counter(
        expected_pieces(EDGE_CASE_DOCS, 512, name)
    )


def test_best_fit_selects_fullest_bin():
    bin_ids, offsets = pack_best_fit([6, 5, 4, 3, 1], 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])


def test_merges_residual_bins_across_small_groups(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(1000)]
    packed = pack(
        make_pieces_df(spark, lengths), 1000, group_size=16, fan_in=4
    ).collect()
    assert sorted(row.doc_id for row in packed) == list(range(1000))
    # Without merging, the 63 groups would need at least 63 sequences.
    assert len(validate_sequence_lengths(packed, 1000)) <= 1.25 * sum(lengths) / 1000


def test_unmergeable_bins_do_not_accumulate(spark):
    packed = pack(
        make_pieces_df(spark, [6] * 100 + [10, 0, None]), 10, group_size=32, fan_in=4
    ).collect()
    assert len(validate_sequence_lengths(packed, 10)) == 101


def test_packing_preserves_extra_columns_and_all_tokens(spark):
    chunks = tokens.tokenize(
        documents(spark, EDGE_CASE_DOCS[:-2]), get_tokenizer_path(), 64, 1
    )
    packed = pack(
        chunks.withColumns(
            {name: chunks.piece for name in ("item", "row", "bin", "offset")}
        ),
        64,
    )
    assert packed.columns == [
        *chunks.columns,
        "item",
        "row",
        "bin",
        "sequence_id",
        "offset",
    ]
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    rows = packed.collect()
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
    assert sum(map(len, sequences.values())) == sum(
        len(chunk[-1]) for chunk in expected_pieces(EDGE_CASE_DOCS[:-2], 64)
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        tokens.tokenize(
            with_conflicting_columns(documents(spark, [])), get_tokenizer_path(), 64, 1
        ),
        64,
    ).isEmpty()


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(Exception, match="cut longer ones first"):
        pack(make_pieces_df(spark, [11]), 10).collect()


def test_packs_sample_data_close_to_lower_bound(spark, sample_dir):
    packed = queries.pack_document_chunks(spark, sample_dir).collect()
    expected = expected_pieces(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    assert sorted(row[:5] for row in packed) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    sequence_lengths = validate_sequence_lengths(packed, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 4096 + 2
