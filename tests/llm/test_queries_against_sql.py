import duckdb
import pytest

from musterbook.llm import queries, queries_sql
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_copy_groups, queries_sql.EXACT_DEDUP_SQL),
        (queries.repeated_lines, queries_sql.LINE_DEDUP_SQL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact_copy_groups", "repeated_lines", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        result = query(spark, sample_dir)
        assert result.columns == list(expected.columns)
        assert to_multiset(result) == to_multiset(expected.fetchall())
