"""Upsert snapshot facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from musterbook.model import FACT_GRAIN, MEASURES, NATURAL_KEYS, SOURCE_COLUMNS
from musterbook.operators.frames import (
    first_per_key,
    join_per_key,
    to_struct,
    union_all,
)
from musterbook.operators.keys import assign_surrogate_keys


def upsert_facts(
    existing: DataFrame, incoming: DataFrame, max_id: int, can_broadcast: bool = False
) -> DataFrame:
    """Upsert ``incoming``, which must be unique at the fact grain and have no null keys, into ``existing``.

    A matched fact keeps its id and has its measures overwritten, even with nulls, unless it came
    from a later report than the incoming one. This makes the upsert idempotent and independent of
    report delivery order. Unmatched incoming facts are inserted with ids greater than ``max_id``.
    ``is_changed`` flags updated and inserted facts.

    Set ``can_broadcast`` when ``incoming`` is small enough to broadcast, to avoid shuffling the existing facts.
    """
    update_columns = (*MEASURES, *SOURCE_COLUMNS)
    updates = incoming.select(*FACT_GRAIN, to_struct(update_columns).alias("offer"))
    existing_keys = existing.select(*FACT_GRAIN)
    if can_broadcast:
        updates = broadcast(updates)
        existing_keys = broadcast(
            join_per_key(existing_keys, updates, FACT_GRAIN, "left_semi").distinct()
        )

    is_outdated = f"({', '.join(f'offer.{name}' for name in SOURCE_COLUMNS)}) < ({', '.join(SOURCE_COLUMNS)})"
    should_update = expr(
        f"offer IS NOT NULL AND (offer.source_time IS NULL OR NOT {is_outdated})"
    )
    merge_exprs = (
        f"if(is_changed, offer.{name}, {name}) AS {name}" for name in update_columns
    )
    updated = join_per_key(existing, updates, FACT_GRAIN, "left").withColumn(
        "is_changed", should_update
    )
    inserted = assign_surrogate_keys(
        incoming.join(existing_keys, list(FACT_GRAIN), "left_anti"),
        "fact_id",
        FACT_GRAIN,
        max_id,
    )
    return union_all(
        [
            updated.selectExpr("fact_id", *FACT_GRAIN, *merge_exprs, "is_changed"),
            inserted.selectExpr("*", "true AS is_changed"),
        ]
    )


def preview_upsert(incoming: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Label each incoming fact with the action a load would take: ``insert``, ``update`` or ``unchanged``.

    Both inputs must include natural keys. ``snapshot`` holds the existing facts for the date being loaded.
    """
    existing = snapshot.select(
        *NATURAL_KEYS, "fact_id", to_struct(MEASURES).alias("old")
    )
    is_unchanged = " AND ".join(f"{measure} <=> old.{measure}" for measure in MEASURES)
    return incoming.join(
        first_per_key(existing, NATURAL_KEYS, ["fact_id"]), list(NATURAL_KEYS), "left"
    ).selectExpr(
        *NATURAL_KEYS,
        f"CASE WHEN fact_id IS NULL THEN 'insert' WHEN {is_unchanged} THEN 'unchanged' ELSE 'update' END AS action",
        "fact_id",
        *MEASURES,
        *(f"old.{measure} AS old_{measure}" for measure in MEASURES),
    )
