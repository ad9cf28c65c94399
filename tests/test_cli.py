import pytest

from musterbook.cli import main
from tests.spreadsheets import make_report_workbook
from tests.support import to_multiset, make_report_row


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_workbook_ingest_to_export_end_to_end(spark, run, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "sites.xlsx").write_bytes(
        make_report_workbook([make_report_row("Acme", "1,200")])
    )
    assert run("init", warehouse) == 0
    assert run("ingest-workbooks", warehouse, inbox) == 0
    assert run("stage", warehouse, inbox) == 0
    assert run("import-staging", warehouse, "--date", "2026-02-30") == 1
    assert "bad_date" in capsys.readouterr().err
    assert run("import-staging", warehouse, "--date", "2026-02-01") == 0
    assert run("audit", warehouse) == 0
    assert run("export", warehouse, tmp_path / "export") == 0
    export = spark.read.parquet(str(tmp_path / "export"))
    actual = export.selectExpr("string(date)", "factory_name", "total_workers")
    assert to_multiset(actual) == to_multiset(
        [("2025-12-01", "ACME", 1200), ("2026-02-01", "ACME", 1200)]
    )
    assert run("list-unused", warehouse) == 0
    assert f"{warehouse}/staging_rows/write=" in capsys.readouterr().out


def test_audit_fails_on_constraint_violations(run, tmp_path, odd_dir, capsys):
    assert run("init", tmp_path, "--rows-from", odd_dir) == 0
    assert run("audit", tmp_path) == 1
    assert "break foreign_key" in capsys.readouterr().err


def test_audit_fails_on_missing_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("audit", tmp_path / "elsewhere")


def test_query_command_writes_named_query_result(spark, run, tmp_path, odd_dir):
    assert (
        run("query", "rule_version_impact", odd_dir, "--output", tmp_path / "out") == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
