from datetime import date

import pytest

from musterbook.model import (
    FACTORY,
    FACT_TABLE,
    INT_MAX,
    LOCATION,
    PRODUCT,
    STAGING_TABLE,
    TIME,
)
from musterbook.operators.constraints import check_foreign_keys
from musterbook.plans import cleanup
from musterbook.plans.export import export_labor_metrics
from musterbook.plans.ingest import ingest_reports
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    SITE,
    to_multiset,
    contents,
    collect_denormalized_facts,
    make_report_row,
    reports,
    staged,
    stopping_before_commit_to,
    write_dataset,
)


@pytest.fixture
def stored(spark, tmp_path):
    def build_warehouse(tables: dict, name: str = "warehouse") -> Warehouse:
        return Warehouse(spark, tmp_path / name).adopt(
            Dataset(spark, write_dataset(tmp_path / f"{name}_in", tables))
        )

    return build_warehouse


def factory(factory_id: int, name: str, brand: str | None = None) -> dict:
    return {
        "factory_id": factory_id,
        "factory_name": name,
        "brand": brand,
        "created_at": NOON,
    }


def location(location_id: int, **overrides) -> tuple:
    return (location_id, *(SITE | overrides).values())


def collect_facts(warehouse: Warehouse):
    return to_multiset(
        warehouse.facts.read().drop("female_workers_count", "migrant_workers_count")
    )


def test_dedupe_remaps_facts_to_lowest_id_and_sums_measures(stored):
    factories = [
        factory(1, "Acme", " x"),
        factory(2, "ACME ", "y"),
        factory(3, "acme"),
        factory(4, "Beta"),
    ]
    colliding = [
        (1, 1, 1, 1, 1, 100, None),
        (2, 1, 1, 2, 1, 50, None),
        (7, 1, 1, 3, 1, INT_MAX, None),
    ]
    remapped_only = [(3, 2, 1, 2, 1, 30, None)]
    equal_null_keys = [(4, 3, None, 3, 1, 20, 2), (5, 3, None, 1, 1, 10, 1)]
    both_remapped = [(9, 4, 1, 2, 1, 1, None), (8, 4, 1, 3, 1, 2, None)]
    existing_duplicates = [(10, None, 1, 1, 1, 1, None), (11, None, 1, 1, 1, 2, 2)]
    unchanged = [(6, 1, 1, 4, 1, 7, 7), (12, 1, 1, 99, 1, 3, 3), *existing_duplicates]
    facts = colliding + remapped_only + equal_null_keys + both_remapped + unchanged
    warehouse = stored({FACTORY.table: factories, FACT_TABLE: facts})
    cleanup.dedupe_factories(warehouse)
    merged = [
        (1, 1, 1, 1, 1, INT_MAX + 150, 0),
        (5, 3, None, 1, 1, 30, 3),
        (8, 4, 1, 1, 1, 3, 0),
    ]
    assert collect_facts(warehouse) == to_multiset(
        [*merged, (3, 2, 1, 1, 1, 30, None), *unchanged]
    )
    survivors = (
        warehouse.dimensions[FACTORY]
        .read()
        .select("factory_id", "factory_name", "brand", "created_at")
    )
    assert to_multiset(survivors) == to_multiset(
        [(1, "ACME", " x", NOON), (4, "BETA", None, NOON)]
    )


@pytest.mark.parametrize(
    "fold_region, regions", [(True, {1: "EAST"}), (False, {1: "East", 3: "EAST"})]
)
def test_region_case_folding_is_optional(stored, fold_region, regions):
    variants = [
        location(1, region="East", postal_code=" 01234"),
        location(2, region="East ", city="Porton/x"),
    ]
    warehouse = stored({LOCATION.table: [*variants, location(3)]})
    cleanup.dedupe_locations(warehouse, fold_region)
    survivors = sorted(warehouse.dimensions[LOCATION].read().collect())
    assert {row.location_id: row.region for row in survivors} == regions
    assert survivors[0].postal_code == " 01234"


def test_blank_products_are_reported_before_any_write_and_never_merged(stored):
    products = [(1, ""), (2, "  "), (3, None), (4, None), (5, "Socks"), (6, "socks ")]
    warehouse = stored(
        {
            PRODUCT.table: products,
            FACT_TABLE: [(id_, 1, 1, 1, id_, 1, 1) for id_ in range(1, 7)],
        }
    )
    with stopping_before_commit_to(FACT_TABLE):
        cleanup.dedupe_products(warehouse)
    assert [
        row.row_id for row in warehouse.violations("blank_products").read().collect()
    ] == [1]
    cleanup.dedupe_products(warehouse)
    assert to_multiset(warehouse.dimensions[PRODUCT].read()) == to_multiset(
        [(1, ""), (2, ""), (3, None), (4, None), (5, "socks")]
    )
    assert warehouse.facts.read().count() == 5


def test_dedupe_order_determines_surviving_fact_id(stored):
    warehouse = stored(
        {
            FACTORY.table: [factory(1, "A"), factory(2, "a")],
            PRODUCT.table: [(1, "p"), (2, "P")],
            FACT_TABLE: [
                (1, 1, 7, 1, 2, 1, 1),
                (2, 1, 7, 2, 1, 1, 1),
                (3, 1, 7, 2, 2, 1, 1),
            ],
        }
    )
    violations = cleanup.canonicalize_warehouse(warehouse)
    assert collect_facts(warehouse) == to_multiset([(2, 1, 7, 1, 1, 3, 3)])
    assert to_multiset(violations.select("rule", "row_id")) == {("foreign_key", 2): 2}


def test_older_report_does_not_overwrite_merged_fact(spark, stored):
    dimensions = {
        TIME.table: [(1, date(2025, 12, 1))],
        LOCATION.table: [location(1)],
        PRODUCT.table: [(1, "apparel")],
    }
    warehouse = stored(
        dimensions
        | {FACTORY.table: [factory(1, "acme")], FACT_TABLE: [(1, 1, 1, 1, 1, 50)]}
    )
    ingest_reports(warehouse, reports(spark, {9: [make_report_row("Acme", 900)]}))
    cleanup.dedupe_factories(warehouse)
    ingest_reports(warehouse, reports(spark, {1: [make_report_row("Acme", 1)]}))
    assert collect_denormalized_facts(
        warehouse, "factory_name", "total_workers"
    ) == to_multiset([("ACME", 950)])


@pytest.mark.parametrize("second_name", ["a", "B"])
def test_cleanup_column_types_are_consistent_with_or_without_merge(
    stored, tmp_path, second_name
):
    warehouse = stored(
        {
            FACTORY.table: [factory(1, "A"), factory(2, second_name)],
            FACT_TABLE: [(1, 1, 1, 2, 1, 50)],
        }
    )
    cleanup.dedupe_factories(warehouse)
    export = export_labor_metrics(
        warehouse.facts.read(), warehouse.members(), tmp_path / "export"
    )
    assert [
        dict(df.dtypes)["total_workers"] for df in (warehouse.facts.read(), export)
    ] == ["bigint", "int"]
    assert export.first().total_workers == 50


def test_interrupted_cleanup_orphans_no_facts_and_rerun_is_idempotent(
    spark, tmp_path, odd_dir
):
    baseline, interrupted = (
        Warehouse(spark, tmp_path / name).adopt(Dataset(spark, odd_dir))
        for name in "ab"
    )

    def collect_orphaned_keys() -> set:
        return set(
            check_foreign_keys(interrupted.facts.read(), interrupted.members())
            .drop("fact_id")
            .collect()
        )

    initial_orphaned_keys = collect_orphaned_keys()
    cleanup.canonicalize_warehouse(baseline)
    for table in (FACT_TABLE, LOCATION.table):
        with stopping_before_commit_to(table):
            cleanup.canonicalize_warehouse(interrupted)
        assert collect_orphaned_keys() == initial_orphaned_keys
    for _ in range(2):
        cleanup.canonicalize_warehouse(interrupted)
        assert contents(interrupted) == contents(baseline)


def test_restarted_migration_does_not_merge_newly_imported_rows(stored):
    tables = {
        LOCATION.table: [location(1, postal_code="01234 ")],
        STAGING_TABLE: [staged(1)],
    }
    baseline = stored(tables, "unbroken")
    interrupted = stored(tables, "broken")
    cleanup.migrate_then_import(baseline, "2025-12-01")
    with stopping_before_commit_to(STAGING_TABLE):
        cleanup.migrate_then_import(interrupted, "2025-12-01")
    assert cleanup.migrate_then_import(interrupted, "2025-12-01").processed
    assert contents(interrupted) == contents(baseline)
    assert interrupted.dimensions[LOCATION].read().count() == 2


def test_rejected_import_does_not_roll_back_migration(stored):
    warehouse = stored(
        {
            FACTORY.table: [factory(1, "a", " "), factory(2, "A")],
            STAGING_TABLE: [staged(1, region="r" * 51)],
        }
    )
    assert not cleanup.migrate_then_import(warehouse, "2025-12-01").processed
    assert to_multiset(
        warehouse.dimensions[FACTORY].read().select("factory_name", "brand")
    ) == to_multiset([("A", None)])
    assert warehouse.staging.read().count() == 1
