import os
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from musterbook.model import FACTORY, STAGING_TABLE
from musterbook.streaming import ingest, monitors
from musterbook.streaming.runner import read_landing
from tests.spreadsheets import payload, make_report_workbook
from tests.support import (
    NOON,
    make_arrow_table,
    as_cells,
    to_multiset,
    collect_denormalized_facts,
    frame,
    make_report_row,
    staged,
    stopping_before_commit_to,
)


@pytest.fixture
def deliveries(spark, tmp_path):
    """Return a function that builds a table stream with one micro-batch per list of rows, in order."""

    def make_stream(table: str, *batches: list):
        (tmp_path / "landing").mkdir()
        for batch_index, rows in enumerate(batches):
            file_path = tmp_path / "landing" / f"{batch_index}.parquet"
            pq.write_table(make_arrow_table(table, rows), file_path)
            os.utime(file_path, (batch_index + 1, batch_index + 1))
        return read_landing(spark, tmp_path / "landing", table, files_per_batch=1)

    return make_stream


def test_file_stream_handles_corrections_and_late_files_across_restarts(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(filename: str, mtime_days: int, content: bytes) -> None:
        (landing_dir / filename).write_bytes(content)
        os.utime(landing_dir / filename, (mtime_days * 86_400,) * 2)
        ingest.stream_reports(
            warehouse, landing_dir, tmp_path / "checkpoint"
        ).awaitTermination()

    write_and_ingest(
        "first.xlsx",
        500,
        make_report_workbook([make_report_row("A", 1), make_report_row("B", 1)]),
    )
    original_ids = collect_denormalized_facts(
        warehouse, "fact_id", "factory_id", "factory_name"
    )
    write_and_ingest(
        "correction.xlsx", 600, make_report_workbook([make_report_row("A", 2)])
    )
    write_and_ingest(
        "very_old.xlsx",
        1,
        make_report_workbook([make_report_row("A", 3), make_report_row("C", 3)]),
    )
    assert collect_denormalized_facts(
        warehouse, "factory_name", "total_workers"
    ) == to_multiset([("A", 2), ("B", 1), ("C", 3)])
    assert original_ids <= collect_denormalized_facts(
        warehouse, "fact_id", "factory_id", "factory_name"
    )
    assert warehouse.receipts.read().count() == 3


def test_stream_with_two_sources_recovers_from_failure_without_losing_files(
    warehouse, tmp_path
):
    def write_file(path: str, content: bytes) -> None:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (1000, 1000))

    def make_undated_workbook(*rows: dict) -> bytes:
        return make_report_workbook(rows, banner=None)

    def ingest_available_files() -> None:
        source_dirs = {"workbooks": tmp_path / "files", "payloads": tmp_path / "bodies"}
        ingest.stream_reports(
            warehouse, checkpoint=tmp_path / "checkpoint", **source_dirs
        ).awaitTermination()

    write_file(
        "files/time_date=2026-01-15/a",
        make_undated_workbook(make_report_row("A", 1), make_report_row("B", 1)),
    )
    write_file(
        "bodies/a",
        payload(
            make_undated_workbook(make_report_row("A", 2)), timeDate="2026-01-15"
        ).encode(),
    )
    write_file("bodies/empty", b"")
    with stopping_before_commit_to("import_receipts", skip=1):
        ingest_available_files()
    write_file(
        "files/time_date=2026-01-15/z",
        make_undated_workbook(make_report_row("A", 3), make_report_row("B", 3)),
    )
    write_file("files/time_date=soon/a", make_undated_workbook(make_report_row("C", 4)))
    ingest_available_files()
    day = date(2026, 1, 15)
    assert collect_denormalized_facts(
        warehouse, "date", "factory_name", "total_workers"
    ) == to_multiset([(day, "A", 2), (day, "B", 3)])
    expected_status_counts = {
        ("file", "loaded"): 2,
        ("file", "date_error"): 1,
        ("json", "loaded"): 1,
        ("json", "bad_json"): 1,
    }
    assert (
        to_multiset(warehouse.receipts.read().select("route", "status"))
        == expected_status_counts
    )
    folders_before_rerun = warehouse.receipts.data_folders()
    ingest_available_files()
    assert warehouse.receipts.data_folders() == folders_before_rerun


def test_payload_batch_replay_is_idempotent_after_partial_failure(
    warehouse, tmp_path, deliveries
):
    # The malformed body of payload 3 is synthetic test data.
    newer_batch = [
        (2, NOON, payload(make_report_workbook([make_report_row("A", 2)]))),
        (3, NOON, "{"),
    ]
    older_batch = [
        (
            1,
            NOON,
            payload(
                make_report_workbook([make_report_row("A", 1), make_report_row("B", 1)])
            ),
        )
    ]
    stream = deliveries("upload_payloads", newer_batch, older_batch)
    with stopping_before_commit_to("import_receipts", skip=1):
        ingest.stream_payloads(
            warehouse, stream, tmp_path / "checkpoint"
        ).awaitTermination()
    ingest.stream_payloads(
        warehouse, stream, tmp_path / "checkpoint"
    ).awaitTermination()
    assert collect_denormalized_facts(
        warehouse, "factory_name", "total_workers"
    ) == to_multiset([("A", 2), ("B", 1)])
    receipts_df = warehouse.receipts.read().select("upload_id", "status")
    assert to_multiset(receipts_df) == to_multiset(
        [(1, "loaded"), (2, "loaded"), (3, "bad_json")]
    )


def test_triage_writes_rows_exactly_once_after_failure_between_sinks(
    tmp_path, deliveries
):
    complete_cells = as_cells(make_report_row(total=2**31))
    incomplete_cells = as_cells(make_report_row(city="/x"))
    stream = deliveries(
        "report_rows",
        *([(id_, 3, complete_cells), (id_, 4, incomplete_cells)] for id_ in (1, 2)),
    )
    with stopping_before_commit_to("quarantine", skip=1):
        monitors.triage_rows(stream, tmp_path).query.awaitTermination()
    triage = monitors.triage_rows(stream, tmp_path)
    triage.query.awaitTermination()
    assert to_multiset(
        triage.complete.read().select("upload_id", "row_no")
    ) == to_multiset([(1, 3), (2, 3)])
    assert to_multiset(
        triage.quarantine.read().select("upload_id", "row_no")
    ) == to_multiset([(1, 4), (2, 4)])


def run_with_second_batch_failure(start_monitor, table: str):
    with stopping_before_commit_to(table, skip=1):
        start_monitor().query.awaitTermination()
    monitor = start_monitor()
    monitor.query.awaitTermination()
    return monitor.table.read()


def test_running_headcounts_are_rounded_once_across_batches(tmp_path, deliveries):
    half_female = {"pct_female": Decimal(50)}
    stream = deliveries(
        STAGING_TABLE,
        [staged(1, "A", 1005, **half_female), staged(2, "B", None)],
        [staged(3, "a", 5, **half_female)],
    )
    totals_df = run_with_second_batch_failure(
        lambda: monitors.monitor_headcounts(stream, tmp_path), "totals"
    )
    result_df = totals_df.select(
        "factory_name", "staged_rows", "total_workers", "female_workers_count"
    )
    assert to_multiset(result_df) == to_multiset(
        [("A", 2, 1010, 505), ("B", 1, None, 0)]
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_late_upload_is_aggregated_by_event_date(tmp_path, deliveries):
    later_timestamp = NOON + timedelta(days=400)
    first_batch = [
        (1, NOON, None, "2026-01-07", None),
        (2, later_timestamp, None, "soon", None),
    ]
    stream = deliveries(
        "report_uploads", first_batch, [(3, NOON, None, "2026-01-06", None)]
    )
    daily_totals_df = run_with_second_batch_failure(
        lambda: monitors.monitor_uploads(stream, tmp_path), "totals"
    )
    assert to_multiset(daily_totals_df) == to_multiset(
        [
            (date(2026, 1, 5), "request", 2, 0, -1),
            (later_timestamp.date(), "request", 1, 1, None),
        ]
    )


def test_each_new_factory_is_emitted_once(spark, tmp_path, deliveries):
    existing_factories_df = frame(
        spark, FACTORY.table, [(1, "KNOWN"), (5, "Variant"), (4, "variant ")]
    )
    first_batch = ["known", "new", "NEW", " "]
    second_batch = ["New ", "VARIANT", None]
    stream = deliveries(
        STAGING_TABLE,
        *(
            [staged(id_, name) for id_, name in enumerate(names)]
            for names in (first_batch, second_batch)
        ),
    )
    emitted_df = run_with_second_batch_failure(
        lambda: monitors.monitor_new_factories(stream, existing_factories_df, tmp_path),
        "announced",
    )
    assert to_multiset(emitted_df) == to_multiset([("NEW", None), ("VARIANT", 4)])
