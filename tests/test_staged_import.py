from datetime import UTC, date, datetime

import pytest

from musterbook.functions.spelling import TRIM_RULES
from musterbook.model import FACTORY, FACT_TABLE, INT_MAX, MEASURES, STAGING_TABLE, TIME
from musterbook.operators.constraints import check_foreign_keys
from musterbook.operators.dimensions import lookup_month_key
from musterbook.plans.raw_snapshot import load_snapshot_raw
from musterbook.plans.staged_import import (
    LoadRejectedError,
    resolve_import_date,
    process_import,
    stage_rows,
)
from musterbook.plans.star_load import StarLoad
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    to_multiset,
    contents,
    collect_denormalized_facts,
    frame,
    make_report_row,
    reports,
    staged,
    stopping_before_commit_to,
)

DAY = "2025-12-01"
FIRST_REPORT = [
    make_report_row(
        " Alpha Works ",
        "1,005",
        factory_type="goods",
        line_workers=800,
        pct_female="50%",
        pct_migrant=10,
    ),
    make_report_row(
        "ALPHA WORKS",
        5,
        factory_type="other",
        product_type="APPAREL",
        address="1 MILL ROAD",
        pct_female=50,
    ),
    make_report_row(
        "Alpha Works",
        5,
        product_type="Footwear",
        line_workers=4,
        pct_female=50,
        pct_migrant=0,
    ),
    make_report_row(
        "Beta Knit", "n/a", address="2 dock lane", pct_female=60, pct_migrant=5
    ),
    make_report_row("Gamma Ltd", 70, product_type="Equipment", postal_code=None),
    make_report_row(" ", 10, address="3 hill street"),
]


def stage_and_import(warehouse, report_rows):
    stage_rows(warehouse, reports(warehouse.spark, {1: report_rows}).rows)
    assert process_import(warehouse, DAY, now=NOON).processed


def sizes(warehouse) -> list[int]:
    return [table.read().count() for table in warehouse.tables.values()]


def test_load_reload_and_correction(warehouse):
    stage_and_import(warehouse, FIRST_REPORT)
    unchanged_facts = [
        ("ALPHA WORKS", "footwear", 5, 4, 3, 0),
        ("BETA KNIT", "apparel", None, None, 0, 0),
    ]
    columns = ("factory_name", "product_type", *MEASURES)
    assert sizes(warehouse) == [0, 1, 3, 3, 3, 3]
    assert collect_denormalized_facts(warehouse, *columns) == to_multiset(
        [("ALPHA WORKS", "apparel", 1010, 800, 505, 101), *unchanged_facts]
    )

    original_contents = contents(warehouse)
    original_ids = collect_denormalized_facts(
        warehouse, "fact_id", "factory_name", "product_type"
    )
    stage_and_import(warehouse, FIRST_REPORT)
    assert contents(warehouse) == original_contents

    stage_and_import(
        warehouse,
        [make_report_row("alpha works", 200, factory_type="other", pct_female=25)],
    )
    assert collect_denormalized_facts(warehouse, *columns) == to_multiset(
        [("ALPHA WORKS", "apparel", 200, None, 50, 0), *unchanged_facts]
    )
    assert (
        collect_denormalized_facts(warehouse, "fact_id", "factory_name", "product_type")
        == original_ids
    )
    alpha_factory = (
        warehouse.dimensions[FACTORY]
        .read()
        .filter("factory_name = 'ALPHA WORKS'")
        .first()
    )
    assert (alpha_factory.factory_type, alpha_factory.created_at) == ("GOODS", NOON)


def test_empty_staging_only_adds_time_dimension_row(warehouse):
    assert process_import(warehouse, date(2026, 1, 15)).snapshot_date == date(
        2026, 1, 15
    )
    assert sizes(warehouse) == [0, 1, 0, 0, 0, 0]


def test_blank_import_date_defaults_to_current_utc_date():
    start_date = datetime.now(UTC).date()
    assert start_date <= resolve_import_date(" \t") <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    "day, rows, reason",
    [
        ("2025-12-1", [], "bad_format"),
        ("2025-02-30", [], "bad_date"),
        (DAY, [staged(2, factory=None, city="c" * 101)], "city: too_long"),
        (DAY, [staged(2, product_type="p" * 101, city=None)], "product_type: too_long"),
        (DAY, [staged(2, total=INT_MAX)], "total_workers: sum_overflow"),
    ],
)
def test_rejected_load_reports_reason_and_leaves_tables_unchanged(
    spark, warehouse, day, rows, reason
):
    warehouse.staging.append(frame(spark, STAGING_TABLE, [staged(1), *rows]))
    result = process_import(warehouse, day)
    assert not result.processed and reason in result.reason
    assert sizes(warehouse) == [1 + len(rows), 0, 0, 0, 0, 0]


def test_trim_rules_keep_case_variants_distinct(spark, warehouse):
    warehouse.staging.append(
        frame(
            spark,
            STAGING_TABLE,
            [staged(1, "Acme"), staged(2, " Acme"), staged(3, "ACME")],
        )
    )
    process_import(warehouse, DAY, TRIM_RULES)
    assert collect_denormalized_facts(
        warehouse, "factory_name", "total_workers"
    ) == to_multiset([("Acme", 20), ("ACME", 10)])


def test_new_surrogate_keys_do_not_collide_with_orphaned_foreign_keys(spark, warehouse):
    warehouse.facts.overwrite(frame(spark, FACT_TABLE, [(1, *[10**9] * 4)]))
    warehouse.staging.append(frame(spark, STAGING_TABLE, [staged(1)]))
    process_import(warehouse, DAY)
    assert all(
        dimension_df.first()[0] > 10**9 for dimension_df in warehouse.members().values()
    )


def test_retried_load_matches_uninterrupted_load(spark, tmp_path, odd_dir):
    baseline, interrupted = (
        Warehouse(spark, tmp_path / name).adopt(Dataset(spark, odd_dir))
        for name in "ab"
    )
    initial_violations = to_multiset(
        check_foreign_keys(interrupted.facts.read(), interrupted.members())
    )
    process_import(baseline, "2026-01-01")
    for table in (FACTORY.table, FACT_TABLE, STAGING_TABLE):
        with stopping_before_commit_to(table):
            process_import(Warehouse(spark, interrupted.path), "2026-01-01")
        assert (
            to_multiset(
                check_foreign_keys(interrupted.facts.read(), interrupted.members())
            )
            == initial_violations
        )
        assert not interrupted.staging.read().isEmpty()
    process_import(Warehouse(spark, interrupted.path), "2026-01-01")
    assert contents(interrupted) == contents(baseline)


def test_rows_staged_during_load_are_not_lost(spark, warehouse, monkeypatch):
    original_upsert = StarLoad.upsert

    def upsert_then_stage_row(load, facts):
        original_upsert(load, facts)
        warehouse.staging.append(frame(spark, STAGING_TABLE, [staged(2, total=5)]))

    warehouse.staging.append(frame(spark, STAGING_TABLE, [staged(1, total=10)]))
    with monkeypatch.context() as patch:
        patch.setattr(StarLoad, "upsert", upsert_then_stage_row)
        assert not process_import(warehouse, DAY).processed
    assert process_import(warehouse, DAY).processed
    assert collect_denormalized_facts(warehouse, "total_workers") == to_multiset(
        [(15,)]
    )


def test_staging_preserves_row_order_and_records_status_per_upload(spark, warehouse):
    warehouse.staging.append(frame(spark, STAGING_TABLE, [staged(50)]))
    rows_by_upload = {
        1: [make_report_row(f"F{n}") for n in range(40)],
        2: [make_report_row(), make_report_row(pct_female=1000)],
        3: [{}],
    }
    stage_rows(warehouse, reports(spark, rows_by_upload).rows)
    ordered_rows = (
        warehouse.staging.read(lineage=True)
        .orderBy("staging_id")
        .select("upload_id", "row_no")
        .collect()
    )
    assert ordered_rows == [
        (None, None),
        *((1, row_no) for row_no in range(3, 43)),
        (3, 3),
    ]
    assert to_multiset(warehouse.staging_receipts.read().select("status")) == {
        ("staged",): 2,
        ("bad_value",): 1,
    }
    assert to_multiset(
        warehouse.staging_receipts.read().drop("filename", "status", "reason")
    ) == to_multiset(
        [
            (1, 40, 40, 0, None, []),
            (2, 2, 0, 1, 4, [("pct_female", "out_of_range")]),
            (3, 1, 1, 0, None, []),
        ]
    )
    assert sizes(warehouse)[1:] == [0] * 5


def test_raw_load_reports_constraint_violations_and_rejects_rerun(spark, warehouse):
    staging_df = frame(
        spark, STAGING_TABLE, [staged(1, brand="X"), staged(2, brand="Y", state=None)]
    )
    violations_df = load_snapshot_raw(warehouse, staging_df, DAY)
    assert warehouse.facts.read().count() == 4
    assert to_multiset(violations_df.select("table_name", "rule")) == to_multiset(
        [
            ("dim_factory", "natural_key"),
            ("dim_location", "not_null"),
            (FACT_TABLE, "natural_key"),
            (FACT_TABLE, "natural_key"),
        ]
    )
    with pytest.raises(LoadRejectedError):
        load_snapshot_raw(warehouse, staging_df, DAY)


def test_lookup_month_key_requires_at_most_one_match(spark):
    days = [date(2025, 1, 1), date(2025, 2, 1), date(2025, 2, 15)]
    dim_time_df = frame(
        spark,
        TIME.table,
        [(id_, day, day.month, "", 1, day.year) for id_, day in enumerate(days)],
    )
    assert lookup_month_key(spark.range(1), dim_time_df, 2025, 1).first().time_id == 0
    assert (
        lookup_month_key(spark.range(1), dim_time_df, 2025, 3).first().time_id is None
    )
    with pytest.raises(Exception, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        lookup_month_key(spark.range(1), dim_time_df, 2025, 2).first()
