"""Pack document chunks into training sequences using hierarchical residual bin packing.

Groups of chunks are packed in parallel with best-fit decreasing (Ding et al., "Fewer Truncations Improve Language
Modeling", ICML 2024). Nearly full bins are finalized. Underfull bins from sibling groups are promoted to the next
tree level, where they become the items of another best-fit round. This repeats up to the root.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from musterbook.runtime import materialize_as_parquet

PLACEMENT_SCHEMA = "item BIGINT, bin BIGINT, offset BIGINT, grp BIGINT, residual BIGINT"


def pack_best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items in order to the fullest bin with room. Return their bin ids (index of first item) and offsets."""
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    bin_ids, offsets = [], []
    for item, length in enumerate(lengths):
        free_capacity, bin_id = capacity, item
        if (idx := bisect_left(free_capacities, length)) < len(free_capacities):
            free_capacity = free_capacities[idx]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[idx]
        bin_ids.append(bin_id)
        offsets.append(capacity - free_capacity)
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _pack_round(
    items: DataFrame, capacity: int, fill_threshold: float, max_residuals: int
) -> DataFrame:
    """Pack each group. A bin is identified by its first item, whose ``residual`` is the bin's load if promoted."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        if lengths[0] > capacity or lengths[-1] < 0:
            raise ValueError(
                f"Pieces must have 0 to {capacity} tokens; cut longer ones first."
            )
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        loads = np.bincount(bin_ids, lengths, len(lengths)).astype(np.int64)
        underfull = np.flatnonzero(
            (bin_ids == np.arange(len(lengths))) & (loads < fill_threshold * capacity)
        )
        is_final = np.ones(len(lengths), bool)
        is_final[
            underfull[np.argsort(loads[underfull], kind="stable")[:max_residuals]]
        ] = False
        placements = {
            "item": group["item"],
            "bin": group["item"].take(bin_ids),
            "offset": offsets,
        }
        return pa.table(
            placements
            | {"grp": group["grp"], "residual": pa.array(loads, mask=is_final)}
        )

    return items.groupBy("grp").applyInArrow(pack_group, PLACEMENT_SCHEMA)


def _assign_bins(
    items: DataFrame,
    num_groups: int,
    capacity: int,
    fill_threshold: float,
    group_size: int,
    fan_in: int,
) -> DataFrame:
    """Pack recursively from this tree level to the root and return each item's final ``bin`` and ``offset``."""
    if num_groups == 1:
        return _pack_round(items, capacity, fill_threshold, 0).select(
            "item", "bin", "offset"
        )
    placements = materialize_as_parquet(
        _pack_round(items, capacity, fill_threshold, group_size // fan_in)
    )
    promoted_bins = placements.filter("residual IS NOT NULL")
    residuals = promoted_bins.selectExpr(
        "item", "residual AS length", f"grp DIV {fan_in} AS grp"
    )
    merged = _assign_bins(
        residuals,
        -(-num_groups // fan_in),
        capacity,
        fill_threshold,
        group_size,
        fan_in,
    ).toDF("bin", "host", "shift")
    return placements.join(merged, "bin", "left").selectExpr(
        "item", "nvl(host, bin) AS bin", "offset + nvl(shift, 0) AS offset"
    )


def pack(
    chunks: DataFrame,
    capacity: int,
    fill_threshold: float = 0.999,
    group_size: int = 8192,
    fan_in: int = 8,
) -> DataFrame:
    """Pack chunks into sequences of up to ``capacity`` tokens, adding ``sequence_id`` and ``offset`` columns.

    Chunks require a ``length`` column. They are hash-partitioned into groups of about ``group_size``, so the input
    needs no particular order. A bin is finalized once its fill ratio reaches ``fill_threshold``. Every ``fan_in``
    groups share a parent, and each promotes at most ``group_size // fan_in`` bins, emptiest first; the rest are
    finalized as is. This bounds task size regardless of input size. Packing rounds process lengths, not payloads.

    Every row is placed exactly once, including duplicates, and a null length counts as 0. A chunk over ``capacity``
    raises an error. Other columns are preserved unless they collide with an added one. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be 2 or more.")
    chunks = chunks.drop("sequence_id", "offset")
    indexed = materialize_as_parquet(
        chunks.select(
            monotonically_increasing_id().alias("item"), struct("*").alias("row")
        )
    )
    num_groups = max(1, -(-indexed.count() // group_size))
    items = indexed.selectExpr(
        "item",
        "nvl(row.length, 0L) AS length",
        f"pmod(xxhash64(item), {num_groups}) AS grp",
    )
    placements = _assign_bins(
        items, num_groups, capacity, fill_threshold, group_size, fan_in
    )
    return indexed.join(placements, "item").selectExpr(
        "row.*", "bin AS sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed chunks into one row per sequence: concatenated ``ids`` and ``documents`` with start offsets."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", id_column, "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias(
                "documents"
            ),
        )
    )
