"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode
from tokenizers import Tokenizer

from musterbook.llm.columns import SLICE_BYTES, apply_text_udf
from musterbook.llm.words import read_packed_bytes, mix64

TOKEN_DTYPE = np.dtype("<u4")
WORDS_PER_CALL = 100

# Words of up to 15 bytes are cached, keyed by their bytes and length. Each entry points into a pool of token ids.
KEY_BYTES, SLOT_BITS, POOL_TOKENS = 15, 21, 2**23
CACHE_ENTRY_DTYPE = np.dtype(
    [("head", np.uint64), ("tail", np.uint64), ("first", np.int32), ("count", np.int32)]
)
OTHER, SPACE, LETTER, STOP = range(4)
BYTE_CLASSES = bytes(
    (
        SPACE
        if byte.isspace()
        else LETTER if byte.isalpha() else STOP if byte in b".," else OTHER
    )
    for byte in map(int.to_bytes, range(256))
)


class TextEncoder:
    """Encodes whole texts with a tokenizer defined in the JSON format of the ``tokenizers`` library."""

    slice_bytes = SLICE_BYTES // 4

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]


def _find_word_boundaries(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets. A comma or period between a letter and whitespace is a separate word."""
    byte_classes = np.frombuffer(content.translate(BYTE_CLASSES), np.uint8)
    before = byte_classes[:-2]
    current = byte_classes[1:-1]
    after = byte_classes[2:]
    is_split = (before == LETTER) & (current == STOP) & (after == SPACE)
    is_start = (before == SPACE) & (current != SPACE)
    is_end = (before != SPACE) & (current == SPACE)
    return (
        np.flatnonzero(is_start | is_split) + 1,
        np.flatnonzero(is_end | is_split) + 1,
    )


class CachedWordEncoder(TextEncoder):
    """Produces the same ids as ``TextEncoder`` several times faster by using a fixed-size word cache.

    Only valid for tokenizers that discard whitespace.
    """

    slice_bytes = SLICE_BYTES

    def __init__(self, definition: str):
        super().__init__(definition)
        self._forget()

    def _forget(self) -> None:
        self._table, self._pool = np.zeros(2**SLOT_BITS, CACHE_ENTRY_DTYPE), np.zeros(
            0, TOKEN_DTYPE
        )

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, append their ids to the pool, and return each word's pool offset and token count."""
        word_to_index = {}
        indices = [word_to_index.setdefault(word, len(word_to_index)) for word in words]
        unique_words = [word.decode(errors="replace") for word in word_to_index]
        ids = []
        token_offsets = []
        for batch in batched(unique_words, WORDS_PER_CALL):
            encoding = self.tokenizer.encode(" ".join(batch), add_special_tokens=False)
            starts = np.cumsum([0, *map(len, batch[:-1])]) + np.arange(len(batch))
            token_offsets.append(
                len(ids)
                + np.searchsorted([start for start, _ in encoding.offsets], starts)
            )
            ids += encoding.ids
        bounds = np.concatenate([*token_offsets, [len(ids)]]) + len(self._pool)
        self._pool = np.concatenate([self._pool, np.array(ids, TOKEN_DTYPE)])
        return bounds[indices], np.diff(bounds)[indices]

    def _look_up(
        self, content: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each word's cache entry. On a cache miss, encode the word and evict the entry in its slot."""
        if len(self._pool) > POOL_TOKENS:
            self._forget()
        lengths = ends - starts
        head = read_packed_bytes(content, starts, np.minimum(lengths, 8))
        tail = read_packed_bytes(content, starts + 8, np.clip(lengths - 8, 0, 7))
        tail |= np.minimum(lengths, KEY_BYTES + 1).astype(np.uint64) << np.uint64(56)
        slots = (mix64(mix64(head) ^ tail) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(
            (entries["head"] != head)
            | (entries["tail"] != tail)
            | (lengths > KEY_BYTES)
        )
        uncached = [
            content[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        new_entries = np.rec.fromarrays(
            [head[misses], tail[misses], *self._learn(uncached)],
            dtype=CACHE_ENTRY_DTYPE,
        )
        entries[misses] = self._table[slots[misses]] = new_entries
        return entries

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = texts.to_pylist()
        content = b" ".join([b"", *texts, b" " * KEY_BYTES])
        starts, ends = _find_word_boundaries(content)
        entries = self._look_up(content, starts, ends)
        offsets = np.insert(np.cumsum(entries["count"]), 0, 0)
        ids = self._pool[
            np.repeat(entries["first"] - offsets[:-1], entries["count"])
            + np.arange(offsets[-1])
        ]
        return np.split(
            ids,
            offsets[
                starts.searchsorted(np.cumsum([len(text) + 1 for text in texts[:-1]]))
            ],
        )


def load_encoder(tokenizer_file: str | Path) -> TextEncoder:
    """Return the fastest encoder that reproduces the tokenizer's ids. The file is read only on the driver."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    word_suffix = json.loads(definition)["model"].get("end_of_word_suffix")
    spaced_ids, plain_ids = TextEncoder(definition).encode(
        pa.array([b" a , \t\n\v\f\r b .\n", b"a, b."])
    )
    return (
        CachedWordEncoder
        if word_suffix and np.array_equal(spaced_ids, plain_ids)
        else TextEncoder
    )(definition)


def tokenize(
    documents: DataFrame,
    tokenizer_file: str | Path,
    max_tokens: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document chunk: the document id, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    Each document is encoded as its tokens followed by ``end_id``. Only documents longer than ``max_tokens`` are
    split, into full chunks plus a remainder. ``ids`` holds little-endian uint32 values, and ``start`` is the
    chunk's token offset in the document.

    Null or empty text yields only ``end_id``. Rows with null or duplicate ids are still tokenized. Other columns
    are dropped, and empty input returns no rows.
    """
    encoder = load_encoder(tokenizer_file)
    return_type = pa.list_(pa.binary())
    encoder_cls = type(encoder)
    state = documents.sparkSession.sparkContext.broadcast(
        {"definition": encoder.definition}
    )
    end_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()
    step = max_tokens * TOKEN_DTYPE.itemsize

    def encode_chunks(texts: pa.Array) -> pa.Array:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in (worker_state := state.value):
            worker_state["encoder"] = encoder_cls(worker_state["definition"])
        encoded = (
            ids.tobytes() + end_bytes for ids in worker_state["encoder"].encode(texts)
        )
        return pa.array(
            [[ids[i : i + step] for i in range(0, len(ids), step)] for ids in encoded],
            return_type,
        )

    chunks = posexplode(
        apply_text_udf(text_column, encode_chunks, return_type, encoder.slice_bytes)
    ).alias("piece", "ids")
    return documents.select(id_column, chunks).select(
        id_column,
        "piece",
        (col("piece").cast("bigint") * max_tokens).alias("start"),
        expr(f"octet_length(ids) DIV {TOKEN_DTYPE.itemsize} AS length"),
        "ids",
    )
