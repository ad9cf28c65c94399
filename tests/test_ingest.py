import os
from datetime import date

import pytest

from musterbook.cli import main
from musterbook.model import FACTORY, FACT_TABLE, MEASURES, NATURAL_KEYS, TIME
from musterbook.operators.constraints import check_foreign_keys
from musterbook.plans.ingest import (
    get_error_log,
    ingest_payloads,
    ingest_reports,
    ingest_workbooks,
)
from musterbook.plans.staged_import import process_import, stage_rows
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse
from tests.spreadsheets import payload, make_report_workbook
from tests.support import (
    to_multiset,
    contents,
    collect_denormalized_facts,
    make_report_row,
    reports,
    stopping_before_commit_to,
)

BACKLOG = {
    1: [
        make_report_row("Acme", brand="refused", pct_female=1000),
        make_report_row("Ghost"),
    ],
    2: [
        make_report_row("Acme", 1, brand="first", city=None),
        make_report_row("ACME", 10, brand="b"),
        make_report_row("Beta", 7),
    ],
    3: [
        make_report_row("acme", None, brand="later", line_workers=3),
        make_report_row("acme", None, line_workers=4),
    ],
}


def test_batch_ingest_matches_sequential_loads(spark, warehouse, tmp_path):
    receipts = ingest_reports(warehouse, reports(spark, BACKLOG))
    assert collect_denormalized_facts(
        warehouse, "factory_name", "brand", "total_workers", "line_workers"
    ) == to_multiset([("ACME", "FIRST", None, 7), ("BETA", None, 7, None)])
    assert to_multiset(
        receipts.select(
            "upload_id", "status", "rows_inserted", "incomplete_rows", "errors"
        )
    ) == to_multiset(
        [
            (1, "bad_value", 0, 0, [("pct_female", "out_of_range")]),
            (2, "loaded", 3, 1, []),
            (3, "loaded", 2, 0, []),
        ]
    )
    sequential_warehouse = Warehouse(spark, tmp_path / "one_by_one")
    for upload_id, rows in BACKLOG.items():
        stage_rows(sequential_warehouse, reports(spark, {upload_id: rows}).rows)
        process_import(sequential_warehouse, "2025-12-01")
    columns = ("date", *NATURAL_KEYS, *FACTORY.attributes, *MEASURES)
    assert collect_denormalized_facts(
        warehouse, *columns
    ) == collect_denormalized_facts(sequential_warehouse, *columns)


def test_late_arriving_report_does_not_overwrite_but_staged_import_does(
    spark, warehouse
):
    ingest_reports(warehouse, reports(spark, {9: [make_report_row("A", 9)]}))
    ingest_reports(
        warehouse,
        reports(spark, {1: [make_report_row("A", 1), make_report_row("B", 1)]}),
    )
    assert collect_denormalized_facts(
        warehouse, "factory_name", "total_workers"
    ) == to_multiset([("A", 9), ("B", 1)])
    stage_rows(warehouse, reports(spark, {1: [make_report_row("A", 5)]}).rows)
    process_import(warehouse, "2025-12-01")
    assert collect_denormalized_facts(
        warehouse, "factory_name", "total_workers"
    ) == to_multiset([("A", 5), ("B", 1)])


def test_interrupted_ingest_recovers_and_rerun_is_idempotent(spark, tmp_path, odd_dir):
    dataset = Dataset(spark, odd_dir)
    baseline, interrupted = (
        Warehouse(spark, tmp_path / name).adopt(dataset) for name in "ab"
    )
    ingest_reports(baseline, dataset.reports())
    for table in (TIME.table, FACT_TABLE):
        with stopping_before_commit_to(table):
            ingest_reports(interrupted, dataset.reports())
        assert interrupted.receipts.read().isEmpty()
    for _ in range(2):
        ingest_reports(interrupted, dataset.reports())
        assert contents(interrupted) == contents(baseline)
        assert to_multiset(interrupted.receipts.read()) == to_multiset(
            baseline.receipts.read()
        )
    assert interrupted.receipts.read().count() == dataset.read("report_uploads").count()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("command", ["ingest-workbooks", "watch", "stage"])
def test_every_file_gets_a_receipt_and_path_breaks_mtime_ties(
    warehouse, inbox, tmp_path, command
):
    names = [
        ".hidden",
        "_x.xlsx",
        "m.xlsm",
        *(f"upload_v{version}" for version in range(6)),
    ]
    workbooks = {
        name: make_report_workbook([make_report_row("A", total)])
        for total, name in enumerate(names)
    }
    for name, content in (
        workbooks | {"empty.xlsx": b"", "notes.txt": b"not a workbook"}
    ).items():
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (1000, 1000))
    args = (
        [tmp_path / "checkpoint", "--workbooks", inbox]
        if command == "watch"
        else [inbox]
    )
    assert main([command, warehouse.path, *map(str, args)]) == 0
    receipts, success_status = (
        (warehouse.staging_receipts, "staged")
        if command == "stage"
        else (warehouse.receipts, "loaded")
    )
    statuses = dict.fromkeys(names, success_status) | {
        "empty.xlsx": "no_data",
        "notes.txt": "unreadable",
    }
    assert to_multiset(receipts.read().select("filename", "status")) == to_multiset(
        statuses.items()
    )
    assert collect_denormalized_facts(warehouse, "total_workers") == to_multiset(
        [] if command == "stage" else [(len(names) - 1,)]
    )


def test_errors_identify_row_and_cell_and_clear_when_file_is_fixed(warehouse, inbox):
    rows = [
        make_report_row("A"),
        make_report_row("B", " 9,999,999,999"),
        make_report_row("C", city="c" * 101),
    ]
    (inbox / "values.xlsx").write_bytes(make_report_workbook(rows))
    (inbox / "notes.txt").write_text("not a workbook")
    ingest_workbooks(warehouse, inbox)
    errors = get_error_log(warehouse)
    assert to_multiset(
        errors.select("row_no", "problem", "header", "raw_value")
    ) == to_multiset(
        [
            (4, "out_of_range", "total_workers", " 9,999,999,999"),
            (5, "too_long", "city", "c" * 101),
            (None, "unreadable", None, None),
        ]
    )
    reasons = dict(errors.select("problem", "reason").collect())
    assert (
        "not a zip file" in reasons["unreadable"]
        and "100 characters" in reasons["too_long"]
    )
    (inbox / "values.xlsx").write_bytes(make_report_workbook(rows[:1]))
    ingest_workbooks(warehouse, inbox)
    assert to_multiset(get_error_log(warehouse).select("problem")) == to_multiset(
        [("unreadable",)]
    )


def test_ingests_workbook_directory(warehouse, inbox):
    workbooks = {
        "z_first.xlsx": make_report_workbook(
            [make_report_row("A", 1), make_report_row("B", 2)]
        ),
        "a_correction.xlsx": make_report_workbook([make_report_row("A", 3)]),
        "undated.xlsx": make_report_workbook([make_report_row("A", 4)], banner=None),
        "no_rows.xlsx": make_report_workbook([], banner="Data As Of May 2020"),
        # Deliberately truncated to simulate a corrupt file.
        "cut_short.xlsx": make_report_workbook([make_report_row("C")])[:200],
    }
    for mtime, (name, content) in enumerate(workbooks.items()):
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (mtime, mtime))
    receipts = ingest_workbooks(warehouse, inbox, snapshot_date="2026-01-15")
    banner_date = date(2025, 12, 1)
    requested_date = date(2026, 1, 15)
    assert collect_denormalized_facts(
        warehouse, "date", "factory_name", "total_workers"
    ) == to_multiset(
        [(banner_date, "A", 3), (banner_date, "B", 2), (requested_date, "A", 4)]
    )
    assert {row.date for row in warehouse.dimensions[TIME].read().collect()} == {
        banner_date,
        requested_date,
        date(2020, 5, 1),
    }
    assert to_multiset(receipts.select("status")) == {
        ("loaded",): 4,
        ("unreadable",): 1,
    }
    assert check_foreign_keys(warehouse.facts.read(), warehouse.members()).isEmpty()


def test_ingests_json_payload_directory(warehouse, inbox):
    undated_workbook = make_report_workbook([make_report_row("A", 4)], banner=None)
    (inbox / "good.json").write_text(payload(undated_workbook, timeDate="2026-01-15"))
    # Simulate a corrupt payload with invalid UTF-8 bytes.
    (inbox / "garbled.json").write_bytes(b'{"filename": "\xff"}')
    receipts = ingest_payloads(warehouse, inbox)
    assert to_multiset(receipts.select("status", "filename")) == to_multiset(
        [("loaded", "sites.xlsx"), ("bad_json", None)]
    )
    assert collect_denormalized_facts(
        warehouse, "date", "total_workers"
    ) == to_multiset([(date(2026, 1, 15), 4)])
