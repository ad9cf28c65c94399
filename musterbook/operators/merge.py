"""Deduplicate dimension members by normalized natural key and remap their facts.

Each pass keeps the lowest id in a duplicate group as the canonical id and remaps the group's facts to it. Facts
that then share all four keys (null-safe) are aggregated into one, provided at least one of them was remapped.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    min_by,
    struct,
    when,
)

from musterbook.functions.numbers import sum_or_zero
from musterbook.functions.spelling import CURRENT_RULES, Rules
from musterbook.functions.text import is_present
from musterbook.model import FACT_GRAIN, MEASURES, PRODUCT, SOURCE_COLUMNS, Dimension
from musterbook.operators.frames import (
    broadcast_if_small,
    first_per_key,
    fits_broadcast,
    join_per_key,
    measure,
    to_struct,
    union_all,
)
from musterbook.runtime import materialize


class MergeMapping(NamedTuple):
    """Id mapping for one merge pass. ``ids`` maps each ``member_id`` that has duplicates to its ``canonical_id``."""

    dimension: Dimension
    ids: DataFrame
    size: int


def _with_dedupe_key(
    members: DataFrame, dimension: Dimension, rules: Rules
) -> DataFrame:
    """Add the deduplication key ``spelling``. Products without a type get a unique key, so they never merge."""
    key_columns = [rules.spell(column).alias(column) for column in dimension.key]
    if dimension == PRODUCT:
        key_columns.append(
            when(~is_present("product_type"), col("product_id")).alias("untyped")
        )
    return members.withColumn("spelling", struct(*key_columns))


def _map_to_canonical_ids(
    members: DataFrame, dimension: Dimension, rules: Rules, how: str
) -> DataFrame:
    keyed = _with_dedupe_key(members, dimension, rules).selectExpr(
        f"{dimension.id} AS member_id", "spelling"
    )
    groups = keyed.groupBy("spelling").agg(
        F.min("member_id").alias("survivor"), count("*").alias("size")
    )
    return join_per_key(keyed, groups.filter("size > 1"), ["spelling"], how).selectExpr(
        "member_id", "coalesce(survivor, member_id) AS canonical_id"
    )


def canonical_id_map(
    members: DataFrame, dimension: Dimension, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Map every ``member_id`` to the ``canonical_id`` of its duplicate group, or to itself if it is unique."""
    return _map_to_canonical_ids(members, dimension, rules, "left")


def plan_move(
    members: DataFrame, dimension: Dimension, rules: Rules = CURRENT_RULES
) -> MergeMapping:
    """Eagerly compute the id mapping for members with duplicates under ``rules``, including the canonical ones."""
    id_map = measure(_map_to_canonical_ids(members, dimension, rules, "inner"))
    return MergeMapping(
        dimension, broadcast_if_small(id_map.frame, id_map.rows), id_map.rows
    )


def drop_duplicate_members(members: DataFrame, mapping: MergeMapping) -> DataFrame:
    """Drop the non-canonical members in ``mapping``, leaving all other rows unchanged."""
    return members.join(
        mapping.ids,
        expr(f"{mapping.dimension.id} = member_id AND member_id != canonical_id"),
        "left_anti",
    )


def canonicalize_attributes(
    members: DataFrame,
    dimension: Dimension,
    rules: Rules = CURRENT_RULES,
    key_only: bool = False,
) -> DataFrame:
    """Normalize text columns with ``rules``. Postal codes are trimmed for comparison but never rewritten."""
    columns = dimension.key if key_only else (*dimension.key, *dimension.attributes)
    return members.withColumns(
        rules.spell_all(*(column for column in columns if column != "postal_code"))
    )


def canonical_members(
    members: DataFrame, dimension: Dimension, rules: Rules = CURRENT_RULES
) -> DataFrame:
    """Return the deduplicated, normalized dimension, with each duplicate group's size in the ``members`` column."""
    canonical_row = min_by(to_struct(members.columns), dimension.id).alias("survivor")
    groups = _with_dedupe_key(members, dimension, rules).groupBy("spelling")
    deduplicated = groups.agg(canonical_row, count("*").alias("members")).select(
        "survivor.*", "members"
    )
    return canonicalize_attributes(deduplicated, dimension, rules)


def _join_canonical_ids(
    facts: DataFrame, mapping: MergeMapping, flag_column: str
) -> DataFrame:
    """Remap the foreign key to canonical ids. ``flag_column`` is null if the fact's member has no duplicates."""
    foreign_key = mapping.dimension.id
    return (
        facts.join(mapping.ids, col(foreign_key) == col("member_id"), "left")
        .withColumns(
            {
                foreign_key: coalesce("canonical_id", foreign_key),
                flag_column: expr("member_id != canonical_id"),
            }
        )
        .drop("member_id", "canonical_id")
    )


def remap_fact_keys(
    facts: DataFrame, mapping: MergeMapping, flag_column: str = "moved"
) -> DataFrame:
    """Remap the foreign key to canonical ids without aggregating. ``flag_column`` marks the rows that changed."""
    return _join_canonical_ids(facts, mapping, flag_column).fillna(False, flag_column)


def find_fact_collisions(facts: DataFrame, mapping: MergeMapping) -> DataFrame:
    """Pair each remapped fact with the lowest-id existing fact that it would collide with on the fact grain."""
    remapped = remap_fact_keys(facts, mapping).withColumn(
        "measures", to_struct(MEASURES)
    )
    sources = remapped.filter("moved").selectExpr(
        *FACT_GRAIN, "fact_id AS source_fact_id", "measures"
    )
    canonical_facts = facts.join(
        mapping.ids, col(mapping.dimension.id) == col("canonical_id"), "left_semi"
    )
    targets = canonical_facts.select(
        *FACT_GRAIN, "fact_id", to_struct(MEASURES).alias("target_measures")
    )
    return join_per_key(
        sources, first_per_key(targets, FACT_GRAIN, ["fact_id"]), FACT_GRAIN
    ).selectExpr(
        "source_fact_id",
        "fact_id AS target_fact_id",
        "measures = target_measures AS same_measures",
    )


def merge_colliding_facts(
    facts: DataFrame, mappings: Sequence[MergeMapping]
) -> DataFrame:
    """Apply all ``mappings`` as if run sequentially, and return the merged facts with 64-bit measures.

    Merged facts sum their measures, treating null as 0. All other facts keep their ids and nulls.

    Facts merge if and only if they share their final keys and at least one was remapped in some pass. Only facts
    whose members have duplicates can collide, so one aggregation over that subset finds all collisions without
    shuffling the rest. The passes are replayed on colliding facts only, to determine which id is kept. A merged
    fact takes the lineage of its latest source report, so that an older report cannot overwrite it.
    """
    remapped = facts
    flag_columns = [f"moved_{step}" for step in range(len(mappings))]
    for step, mapping in enumerate(mappings):
        remapped = _join_canonical_ids(
            remapped, mapping, flag_columns[step]
        ).withColumn(f"grain_{step}", to_struct(FACT_GRAIN))
    remapped = remapped.withColumn(
        "involved", coalesce(*flag_columns).isNotNull()
    ).fillna(False, flag_columns)
    if not all(fits_broadcast(mapping.ids, mapping.size) for mapping in mappings):
        # The remapped facts are read several times, so materialize them when the joins require a shuffle.
        remapped = materialize(remapped)
    candidates = remapped.filter("involved")
    is_collision = expr(
        f"count(*) > 1 AND any({' OR '.join(flag_columns)}) AS collides"
    )
    collision_keys = measure(
        candidates.groupBy(*FACT_GRAIN)
        .agg(is_collision)
        .filter("collides")
        .drop("collides")
    )
    if fits_broadcast(collision_keys.frame, collision_keys.rows):
        collisions = broadcast(collision_keys.frame)
        non_colliding = join_per_key(remapped, collisions, FACT_GRAIN, "left_anti")
    else:
        collisions = collision_keys.frame
        non_colliding = union_all(
            [
                remapped.filter("NOT involved"),
                join_per_key(candidates, collisions, FACT_GRAIN, "left_anti"),
            ]
        )
    colliding = join_per_key(candidates, collisions, FACT_GRAIN, "left_semi")
    return union_all(
        [
            non_colliding.select(*facts.columns),
            _apply_merge_passes(colliding, len(mappings)),
        ]
    )


def _apply_merge_passes(colliding: DataFrame, num_passes: int) -> DataFrame:
    """Aggregate facts pass by pass, keeping the lowest non-remapped fact id, or else the lowest id overall."""
    sums = [sum_or_zero(name).alias(name) for name in MEASURES]
    colliding = colliding.withColumn(
        "source",
        to_struct(name for name in SOURCE_COLUMNS if name in colliding.columns),
    )
    for step in range(num_passes):
        pending_columns = [
            f"{prefix}_{later}"
            for later in range(step + 1, num_passes)
            for prefix in ("grain", "moved")
        ]
        merged_id = expr(
            f"coalesce(min(fact_id) FILTER (WHERE NOT moved_{step}), min(fact_id)) AS fact_id"
        )
        colliding = colliding.groupBy(f"grain_{step}", *pending_columns).agg(
            merged_id, expr("max(source) AS source"), *sums
        )
    return colliding.select(
        "fact_id", f"grain_{num_passes - 1}.*", *MEASURES, "source.*"
    )
