"""Migrate an existing star schema to the current normalization rules.

Facts are rewritten before any dimension member is deleted, which preserves referential integrity. A rerun
after an interruption finds no facts left to remap, so measures are never double-counted.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from musterbook.functions.dates import utc_timestamp_literal
from musterbook.functions.spelling import CURRENT_RULES, NAME_RULES, SITE_RULES, Rules
from musterbook.model import (
    FACTORY,
    FACT_TABLE,
    LOCATION,
    PRODUCT,
    WIDE_FACT_SCHEMA,
    Dimension,
)
from musterbook.operators.constraints import (
    format_violations,
    check_foreign_keys,
    check_natural_key,
)
from musterbook.operators.frames import union_all
from musterbook.operators.merge import (
    MergeMapping,
    canonicalize_attributes,
    drop_duplicate_members,
    merge_colliding_facts,
    plan_move,
)
from musterbook.plans.staged_import import ImportResult, process_import
from musterbook.runtime import run_concurrently
from musterbook.sources.warehouse import Warehouse


class MergePass(NamedTuple):
    """A deduplication pass that merges the members of ``dimension`` that are equal under ``rules``."""

    dimension: Dimension
    rules: Rules


# The normalization rules were introduced in three stages. The passes follow the same order because
# it determines which id a merged fact keeps.
MIGRATION_PASSES = (
    MergePass(FACTORY, NAME_RULES),
    MergePass(LOCATION, SITE_RULES),
    MergePass(PRODUCT, CURRENT_RULES),
    MergePass(LOCATION, CURRENT_RULES),
)
MIGRATION_NAME = "spelling_rules_4"


def merge_members(
    warehouse: Warehouse,
    passes: Sequence[MergePass],
    output_rules: Rules,
    key_only: bool = True,
) -> None:
    """Run merge passes with a single fact table rewrite, and normalize the remaining members with ``output_rules``.

    A later pass over a dimension must merge everything an earlier one does. Its canonical members are then
    the same whether or not the earlier pass has run, so all passes are planned against the stored members.
    Fact measures are always widened to 64 bits, even if nothing was merged, because sums of valid counts
    can exceed 32 bits.
    """
    members = warehouse.members(*(merge_pass.dimension for merge_pass in passes))

    def rewrite_dimension(mapping: MergeMapping) -> None:
        deduplicated = drop_duplicate_members(members[mapping.dimension], mapping)
        normalized = canonicalize_attributes(
            deduplicated, mapping.dimension, output_rules, key_only
        )
        warehouse.dimensions[mapping.dimension].overwrite(normalized)

    def report_blank_products() -> None:
        blank_products = canonicalize_attributes(
            members[PRODUCT], PRODUCT, output_rules
        ).filter("product_type = ''")
        warehouse.report_violations(
            "blank_products", check_natural_key(blank_products, PRODUCT.table)
        )

    check_tasks = [report_blank_products] if PRODUCT in members else []
    plan_tasks = [
        partial(plan_move, members[dimension], dimension, rules)
        for dimension, rules in passes
    ]
    mappings = run_concurrently(warehouse.spark, plan_tasks + check_tasks)[
        : len(passes)
    ]
    if any(mapping.size for mapping in mappings):
        warehouse.facts.overwrite(
            merge_colliding_facts(warehouse.facts.read(lineage=True), mappings),
            WIDE_FACT_SCHEMA,
        )
    else:
        warehouse.facts.widen(WIDE_FACT_SCHEMA)
    final_mappings = {mapping.dimension: mapping for mapping in mappings}
    run_concurrently(
        warehouse.spark,
        [partial(rewrite_dimension, mapping) for mapping in final_mappings.values()],
    )


def dedupe_factories(warehouse: Warehouse) -> None:
    """Merge factories whose names differ only in case or surrounding spaces. Canonical rows keep their attributes."""
    merge_members(warehouse, [MergePass(FACTORY, NAME_RULES)], NAME_RULES)


def dedupe_locations(warehouse: Warehouse, ignore_region_case: bool = True) -> None:
    """Merge locations with the same normalized key. Regions are case-sensitive unless ``ignore_region_case`` is set."""
    rules = CURRENT_RULES if ignore_region_case else SITE_RULES
    merge_members(warehouse, [MergePass(LOCATION, rules)], rules)


def dedupe_products(warehouse: Warehouse) -> None:
    """Merge product types that differ only in case or surrounding spaces.

    Null and blank types are never merged. Blank types that become duplicates after trimming are first
    reported as ``blank_products`` violations.
    """
    merge_members(warehouse, [MergePass(PRODUCT, CURRENT_RULES)], CURRENT_RULES)


def canonicalize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the factory, location and product dimensions, and return any remaining key violations."""
    merge_members(warehouse, MIGRATION_PASSES, CURRENT_RULES, key_only=False)
    facts = warehouse.facts.read()
    members = warehouse.members()
    violations = [
        *(check_natural_key(df, dimension.table) for dimension, df in members.items()),
        check_natural_key(facts, FACT_TABLE),
        format_violations(
            check_foreign_keys(facts, members), FACT_TABLE, "foreign_key", "fact_id"
        ),
    ]
    return warehouse.report_violations("canonicalize_warehouse", union_all(violations))


def migrate(warehouse: Warehouse) -> bool:
    """Canonicalize the warehouse unless the migration is already recorded. Return whether it ran.

    The migration record is needed because a load can add a location that differs from an existing one only
    by spaces around the postal code, and simply restarting the job must not merge the two.
    """
    if not warehouse.migrations.read().filter(col("name") == MIGRATION_NAME).isEmpty():
        return False
    canonicalize_warehouse(warehouse)
    entry = warehouse.spark.sql(f"SELECT '{MIGRATION_NAME}' AS name").withColumn(
        "applied_at", utc_timestamp_literal()
    )
    warehouse.migrations.append(entry)
    return True


def migrate_then_import(
    warehouse: Warehouse, snapshot_date: str | date | None = None
) -> ImportResult:
    """Migrate the warehouse, then load its staging table. A rejected load does not roll back the migration."""
    migrate(warehouse)
    return process_import(warehouse, snapshot_date)
