"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from musterbook.model import SCHEMAS
from musterbook.operators.dimensions import join_dimensions
from musterbook.operators.reports import ReportBatch
from musterbook.sources.folder import Folder
from musterbook.sources.warehouse import Warehouse

SITE = {
    "address": "1 mill road",
    "city": "PORTON",
    "state": "north",
    "postal_code": "01234",
    "country_region": "ARDEN",
    "region": "EAST",
}
NOON = datetime(2026, 1, 5, 12)


def make_arrow_table(table: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with ``table``'s schema from dicts or tuples in column order. Missing fields are null."""
    column_names = SCHEMAS[table].names
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))


def frame(
    spark: SparkSession, table: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write every table in ``SCHEMAS`` to Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def staged(
    staging_id: int, factory: str | None = "ALPHA", total: int | None = 10, **fields
) -> dict:
    """Build a complete staging row, with ``fields`` overriding the defaults."""
    return {
        "staging_id": staging_id,
        **make_report_row(factory, total),
        "total_workers": total,
        **fields,
    }


def make_report_row(
    factory: str | None = "ALPHA", total: object = 10, **overrides
) -> dict:
    """Build a complete report row keyed by header."""
    return {
        "factory_name": factory,
        "product_type": "apparel",
        **SITE,
        "total_workers": total,
        **overrides,
    }


def as_cells(line: Mapping) -> list[dict]:
    return [
        {"header": header, "value": None if value is None else str(value)}
        for header, value in line.items()
    ]


def reports(
    spark: SparkSession, records_by_upload: Mapping[int, list[dict]], **upload_fields
) -> ReportBatch:
    """Build a batch of December 2025 reports whose ``received_at`` increases with the upload ID."""
    uploads = [
        {
            "upload_id": id_,
            "received_at": NOON + timedelta(minutes=id_),
            "time_date": "2025-12-01",
            **upload_fields,
        }
        for id_ in records_by_upload
    ]
    rows = [
        (id_, row_no, as_cells(record))
        for id_, records in records_by_upload.items()
        for row_no, record in enumerate(records, start=3)
    ]
    return ReportBatch(
        frame(spark, "report_uploads", uploads), frame(spark, "report_rows", rows)
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of plain tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def collect_denormalized_facts(warehouse: Warehouse, *columns: str) -> Counter:
    return to_multiset(
        join_dimensions(warehouse.facts.read(), warehouse.members()).select(*columns)
    )


def contents(warehouse: Warehouse) -> dict[str, Counter]:
    """Collect all six warehouse tables, excluding the factory ``created_at`` timestamp."""
    return {
        name: to_multiset(table.read().drop("created_at"))
        for name, table in warehouse.tables.items()
    }


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, with a float tolerance of 1e-9 relative or 1e-6 absolute."""
    actual = to_multiset(actual)
    expected = to_multiset(expected)

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    unexpected = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    approx_missing = [
        tuple(pytest.approx(v, 1e-9, 1e-6) if isinstance(v, float) else v for v in row)
        for row in missing
    ]
    assert (
        unexpected == approx_missing
    ), f"{len(unexpected)} unexpected: {unexpected[:2]}; {len(missing)} missing: {missing[:2]}"


def assert_same_but_for_new_ids(actual: list, expected: list) -> None:
    """Assert that rows match, ignoring the exact values of newly assigned IDs in the first column.

    New IDs are null in ``expected``. They must be unique and greater than all existing IDs.
    """
    existing_ids = {row[0] for row in expected} - {None}
    new_ids = [row[0] for row in actual if row[0] not in existing_ids]
    assert len(new_ids) == len(set(new_ids))
    assert all(id_ > max(existing_ids, default=0) for id_ in sorted(new_ids)[:1])
    assert_same_rows(
        [(row[0] if row[0] in existing_ids else None, *row[1:]) for row in actual],
        expected,
    )


class SimulatedFailure(Exception):
    """Raised to simulate an arbitrary job failure."""


@contextmanager
def stopping_before_commit_to(table: str, skip: int = 0) -> Iterator[None]:
    """Fail the job after it writes data files for ``table`` but before it commits them."""
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith((f"/{table}", f"/{table}_changes"))
            and next(commit_counter) >= skip
        ):
            raise SimulatedFailure(table)
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail), pytest.raises(
        (SimulatedFailure, StreamingQueryException)
    ):
        yield
