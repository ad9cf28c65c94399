"""Compare each query with its DuckDB reference SQL on the sample and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from musterbook.queries.catalog import QUERIES
from tests.support import (
    assert_same_but_for_new_ids,
    assert_same_rows,
    run_sql,
    write_dataset,
)


def get_sql_statements(suffix: str = "") -> dict[str, str]:
    """Map query names to their reference SQL, where defined, looked up by uppercase query name plus `suffix`."""
    statements = {
        name: getattr(
            import_module(f"{query.__module__}_sql"), name.upper() + suffix, None
        )
        for name, query in QUERIES.items()
    }
    return {name: statement for name, statement in statements.items() if statement}


EXACT_SQL = get_sql_statements()
SQL_WITHOUT_NEW_IDS = get_sql_statements("_WITHOUT_NEW_IDS")


def compare(spark, data_dir: str, name: str) -> None:
    expected_columns, expected_rows = run_sql(
        data_dir, (EXACT_SQL | SQL_WITHOUT_NEW_IDS)[name]
    )
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert_rows_match = (
        assert_same_rows if name in EXACT_SQL else assert_same_but_for_new_ids
    )
    assert_rows_match(result_df.collect(), expected_rows)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.function is test_query_equals_its_statement
    ]
    cases = [
        (item.callspec.params["dataset"], item.callspec.params["name"])
        for item in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (data, name): pool.submit(compare, spark, request.getfixturevalue(data), name)
        for data, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", EXACT_SQL | SQL_WITHOUT_NEW_IDS)
def test_query_equals_its_statement(comparisons, dataset, name):
    comparisons[dataset, name].result()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name", ["create_star_schema", "process_import_restart", "rule_version_impact"]
)
def test_aggregates_match_sql_on_empty_tables(spark, empty_dir, name):
    compare(spark, empty_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_workbooks",
        "lookup_month_key",
        "match_location_entities",
        "stream_upload_monitor",
    ],
)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
