"""Detection and removal of benchmark contamination in training documents.

The hashes of all benchmark windows (word n-grams) are broadcast together with the benchmark text. Each task slides
a window over its documents, looks up every hash, and verifies each hit against the text. The documents are
not shuffled. A benchmark too large for one broadcast is sharded, with one scan of the documents per shard.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    col,
    collect_list,
    expr,
    flatten,
    get,
    inline,
    lit,
    nvl,
    octet_length,
    pmod,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from musterbook.llm.columns import (
    wrap_documents,
    identity,
    bind_once,
    apply_text_udf,
    encode_utf8,
    with_struct_fields,
)
from musterbook.llm.words import HashSet, Words
from musterbook.operators.frames import union_all
from musterbook.runtime import materialize_as_parquet

SHARD_BYTES = 8 * 2**20
SPAN_TYPE = pa.struct(
    [
        (name, pa.int32())
        for name in ("first_word", "end_word", "first_byte", "end_byte")
    ]
)
CONTAMINATION_COLUMNS = ("n_words", "n_hit", "items", "spans", "contaminated")


def _compute_prefix_hashes(words: Words) -> np.ndarray:
    """Return prefix sums of the word hashes. A window's hash is the difference of two prefix sums."""
    return np.cumsum(np.concatenate([np.zeros(1, np.uint64), words.hashes()]))


def _build_window_index(items: pa.Table, window_size: int) -> dict:
    """Build an index of all item windows, sorted by hash, with each window's item and byte offsets in ``text``."""
    words = Words(
        [b" ".join(Words([text]).folded.split()) for text in items["text"].to_pylist()]
    )
    sizes = np.minimum(words.counts, window_size)
    item_indices = np.repeat(np.arange(len(sizes)), words.counts)
    starts = np.flatnonzero(
        np.arange(len(item_indices)) + sizes[item_indices]
        <= words.first[item_indices + 1]
    )
    ends = starts + sizes[item_indices[starts]]
    prefix_hashes = _compute_prefix_hashes(words)
    hashes = prefix_hashes[ends] - prefix_hashes[starts]
    order = np.argsort(hashes)
    postings = np.stack(
        [words.starts[starts], words.ends[ends - 1], item_indices[starts]],
        axis=1,
        dtype=np.int32,
    )
    return {
        "hashes": hashes[order],
        "places": postings[order],
        "text": words.folded,
        "sizes": np.unique(sizes[sizes > 0]).tolist(),
        "items": items["item"].to_pylist(),
    }


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ranges."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class _ShardScanner:
    """Scans texts for the windows of one broadcast benchmark shard."""

    def __init__(self, index: Broadcast, return_type: pa.DataType):
        self.index, self.returns = index, return_type

    @cached_property
    def hashes(self) -> HashSet:
        return HashSet(self.index.value["hashes"])

    def _items_with(self, window: bytes, position: int) -> set:
        """Return the ids of items containing ``window``, ruling out collisions on the hash at ``position``."""
        index = self.index.value
        candidates = index["places"][
            position : index["hashes"].searchsorted(index["hashes"][position], "right")
        ]
        return {
            index["items"][item_idx]
            for start, end, item_idx in candidates.tolist()
            if index["text"][start:end] == window
        }

    def _hits(self, words: Words) -> Iterator[tuple[int, int, int, set]]:
        """Yield the text index, start and end word offsets, and item ids of each matching window."""
        prefix_hashes = _compute_prefix_hashes(words)
        match_cache = {}
        for size in self.index.value["sizes"]:
            starts, positions = self.hashes.find(
                prefix_hashes[size:] - prefix_hashes[:-size]
            )
            for start, position, text_idx in zip(
                starts.tolist(), positions.tolist(), words.text_of(starts).tolist()
            ):
                if start + size > words.first[text_idx + 1]:
                    continue
                window = b" ".join(
                    words.folded[
                        words.starts[start] : words.ends[start + size - 1]
                    ].split()
                )
                if window not in match_cache:
                    match_cache[window] = self._items_with(window, position)
                if match_cache[window]:
                    yield text_idx, start, start + size, match_cache[window]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts.to_pylist())
        ranges = defaultdict(list)
        items = defaultdict(set)
        for text_idx, start, end, item_ids in self._hits(words):
            ranges[text_idx].append((start, end))
            items[text_idx] |= item_ids
        results = [(count, [], []) for count in words.counts.tolist()]
        for text_idx, hit_ranges in ranges.items():
            word_offset, byte_offset = words.first[text_idx], words.offsets[text_idx]
            spans = [
                (
                    start - word_offset,
                    end - word_offset,
                    words.starts[start] - byte_offset,
                    words.ends[end - 1] - byte_offset,
                )
                for start, end in _merge_ranges(hit_ranges)
            ]
            results[text_idx] = (results[text_idx][0], list(items[text_idx]), spans)
        return pa.array(results, self.returns)


def _split_into_shards(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards of at most ``shard_bytes``, not counting each shard's longest item."""
    item_sizes = items.selectExpr(
        "xxhash64(item, text) AS hash", "octet_length(text) + 64 AS bytes"
    )
    num_shards = 1
    while True:
        shard_sizes = item_sizes.groupBy(pmod("hash", lit(num_shards))).agg(
            expr("sum(bytes) - max(bytes) AS load")
        )
        max_size = shard_sizes.agg(F.max("load")).first()[0] or 0
        if max_size <= shard_bytes:
            return [
                items.where(f"pmod(xxhash64(item, text), {num_shards}) = {shard}")
                for shard in range(num_shards)
            ]
        num_shards = -(-num_shards * max_size // shard_bytes)


def _scan(shard: DataFrame, text: str, window_size: int) -> Column:
    """Scan a text column against one shard, returning a struct of ``n_words``, ``items`` and ``spans``."""
    items = shard.toArrow()
    index = shard.sparkSession.sparkContext.broadcast(
        _build_window_index(items, window_size)
    )
    return_type = pa.struct(
        {
            "n_words": pa.int64(),
            "items": pa.list_(items["item"].type),
            "spans": pa.list_(SPAN_TYPE),
        }
    )
    return apply_text_udf(text, _ShardScanner(index, return_type), return_type)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans; the SQL equivalent of ``_merge_ranges``.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def sort_boundaries(word_field: str, byte_field: str) -> Column:
        return array_sort(
            transform(
                spans,
                lambda span: struct(
                    span[word_field].alias(word_field),
                    span[byte_field].alias(byte_field),
                ),
            )
        )

    def merge_boundaries(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: start.first_word > nvl(get(ends, i - 1).end_word, lit(-1)),
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: nvl(end.end_word < get(starts, i + 1).first_word, lit(True)),
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(
                start.first_word, end.end_word, start.first_byte, end.end_byte
            ),
        ).cast(from_arrow_type(pa.list_(SPAN_TYPE)))

    starts = sort_boundaries("first_word", "first_byte")
    ends = sort_boundaries("end_word", "end_byte")
    return bind_once(
        starts,
        lambda starts: bind_once(ends, lambda ends: merge_boundaries(starts, ends)),
    )


def _build_findings(scan: Column, min_percent: int) -> Column:
    n_hit = aggregate(
        scan.spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    contaminated = (n_hit > 0) & (n_hit * 100 >= scan.n_words * min_percent)
    values = (scan.n_words, n_hit, array_sort(scan["items"]), scan.spans, contaminated)
    return struct(
        *(value.alias(name) for name, value in zip(CONTAMINATION_COLUMNS, values))
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_percent: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` that has ``item_id`` and ``text`` columns.

    Texts are compared word by word, ignoring ASCII case and punctuation. A window is ``window_size`` consecutive
    words of an item, or the whole item if shorter. These columns are added, replacing any with the same name:

    - ``n_words`` and ``n_hit``: the word count, and the number of words covered by a matching window;
    - ``items``: the sorted ids of the items with a matching window;
    - ``spans``: the matched ranges as word and UTF-8 byte offsets, with exclusive ends;
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent of all words, matched.

    Null document or benchmark texts have no words. Each row's result depends only on its full text, so null or duplicate
    ids have no effect. Items that share an id, including null, count as one. An empty benchmark matches nothing.
    """
    items = benchmark.select(
        col("item_id").alias("item"), encode_utf8("text").alias("text")
    ).distinct()
    first_shard, *other_shards = _split_into_shards(items, shard_bytes)
    if not other_shards:
        return with_struct_fields(
            documents,
            _build_findings(_scan(first_shard, text, window_size), min_percent),
        )

    def find_shard_hits(shard: DataFrame) -> DataFrame:
        scan = inline(array(_scan(shard, text, window_size)))
        results = documents.select(identity(id_column, text).alias("identity"), scan)
        return materialize_as_parquet(results.where("size(spans) > 0"))

    grouped_hits = (
        union_all(map(find_shard_hits, other_shards)).distinct().groupBy("identity")
    )
    other_hits = materialize_as_parquet(
        grouped_hits.agg(
            collect_list(struct("n_words", "items", "spans")).alias("more")
        )
    )
    rows = wrap_documents(
        documents.drop(*CONTAMINATION_COLUMNS), id_column, text
    ).withColumn("scan", _scan(first_shard, f"row.{text}", window_size))
    rows = rows.join(other_hits, "identity", "left").selectExpr(
        "row", "concat(array(scan), nvl(more, array())) AS scans"
    )
    merged_scan = struct(
        expr("scans[0].n_words AS n_words"),
        expr("array_distinct(flatten(scans.items)) AS items"),
        _merge_spans(flatten("scans.spans")).alias("spans"),
    )
    return rows.select(
        "row.*",
        inline(
            array(
                bind_once(merged_scan, lambda scan: _build_findings(scan, min_percent))
            )
        ),
    )


def drop_contaminated(findings: DataFrame) -> DataFrame:
    """Drop contaminated documents and the contamination columns from the output of ``find_contamination``."""
    return findings.where("NOT contaminated").drop(*CONTAMINATION_COLUMNS)


def remove_contaminated_spans(findings: DataFrame, text: str = "text") -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from each text and drop its columns, keeping all documents."""
    starts = array_prepend(col("spans.end_byte"), 0)
    ends = array_append(col("spans.first_byte"), octet_length(text))

    def remove_spans(content: Column) -> Column:
        clean_segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(clean_segments, "")

    clean_text = when(
        F.size("spans") > 0, bind_once(encode_utf8(text), remove_spans)
    ).otherwise(col(text))
    return findings.withColumn(text, clean_text).drop(*CONTAMINATION_COLUMNS)
