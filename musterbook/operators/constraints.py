"""Star schema constraint checks that return violating rows, since file storage enforces no constraints."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_json

from musterbook.functions.numbers import sum_or_zero
from musterbook.model import (
    DIMENSIONS,
    FACTORY,
    FACT_TABLE,
    FACT_GRAIN,
    LOCATION,
    MAX_LENGTH,
    SCHEMAS,
    TIME,
)
from musterbook.operators.dimensions import Members
from musterbook.operators.frames import all_not_null, to_struct, union_all

CONSTRAINT_TYPES = ("primary_key", "natural_key", "not_null", "length", "foreign_key")
PRIMARY_KEY = {dimension.table: dimension.id for dimension in DIMENSIONS} | {
    FACT_TABLE: "fact_id"
}
NATURAL_KEY = {dimension.table: dimension.key for dimension in DIMENSIONS} | {
    FACT_TABLE: FACT_GRAIN
}
NOT_NULL = {
    TIME.table: SCHEMAS[TIME.table].names,
    LOCATION.table: SCHEMAS[LOCATION.table].names,
    FACTORY.table: ["factory_name", "created_at"],
}


def check_unique(df: DataFrame, key: Sequence[str], id_column: str) -> DataFrame:
    """Return each duplicate ``key`` with its row count (``copies``) and minimum id (``first_id``).

    Keys containing a null are never treated as duplicates.
    """
    aggregates = [count("*").alias("copies"), F.min(id_column).alias("first_id")]
    return (
        df.filter(all_not_null(key)).groupBy(*key).agg(*aggregates).filter("copies > 1")
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``."""
    return df.filter(~all_not_null(columns))


def check_lengths(df: DataFrame, limits: Mapping[str, int] = MAX_LENGTH) -> DataFrame:
    """Return rows where any column exceeds its maximum length in ``limits``, measured in code points."""
    too_long = [
        f"length({column}) > {limits[column]}"
        for column in df.columns
        if column in limits
    ]
    return df.filter(" OR ".join(too_long) or "false")


def check_foreign_keys(facts: DataFrame, members: Members) -> DataFrame:
    """Find orphaned foreign keys in a single scan, as distinct ``fact_id``, ``key_column``, ``missing_id`` rows."""
    for dimension, dim_df in members.items():
        existing_ids = dim_df.selectExpr(dimension.id, f"true AS has_{dimension.id}")
        facts = facts.join(existing_ids, dimension.id, "left")
    missing_ids = {dim.id: f"if(has_{dim.id}, NULL, {dim.id})" for dim in members}
    stack_args = ", ".join(f"'{key}', {value}" for key, value in missing_ids.items())
    return (
        facts.filter(f"coalesce({', '.join(missing_ids.values())}) IS NOT NULL")
        .selectExpr(
            "fact_id",
            f"stack({len(missing_ids)}, {stack_args}) AS (key_column, missing_id)",
        )
        .filter("missing_id IS NOT NULL")
        .distinct()
    )


def format_violations(
    violations: DataFrame, table: str, rule: str, id_column: str
) -> DataFrame:
    """Convert violations to the common report schema: table, rule, row id and the remaining columns as JSON."""
    detail = to_json(
        to_struct(column for column in violations.columns if column != id_column)
    )
    return violations.select(
        lit(table).alias("table_name"),
        lit(rule).alias("rule"),
        col(id_column).alias("row_id"),
        detail.alias("detail"),
    )


def check_natural_key(df: DataFrame, table: str) -> DataFrame:
    """Return the natural key violations for a star schema table."""
    duplicates = check_unique(df, NATURAL_KEY[table], PRIMARY_KEY[table])
    return format_violations(duplicates, table, "natural_key", "first_id")


def _constraint_violations(
    table: str, tables: Mapping[str, DataFrame]
) -> Iterator[tuple[str, DataFrame, str]]:
    """Yield each of a table's rules with its violations and a SQL expression for the row count per violation."""
    df, id_column = tables[table], PRIMARY_KEY[table]
    yield "primary_key", df.groupBy(id_column).count().filter(
        f"count > 1 OR {id_column} IS NULL"
    ), "count"
    yield "natural_key", check_unique(df, NATURAL_KEY[table], id_column), "copies"
    yield "length", check_lengths(df), "1"
    if table in NOT_NULL:
        yield "not_null", check_not_null(df, NOT_NULL[table]), "1"
    if table == FACT_TABLE:
        orphans = check_foreign_keys(
            df, {dimension: tables[dimension.table] for dimension in DIMENSIONS}
        )
        yield "foreign_key", orphans.select("fact_id").distinct(), "1"


def audit_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``checked_rows`` and ``bad_rows`` for each star schema table and rule."""
    rules = ", ".join(f"'{rule}'" for rule in CONSTRAINT_TYPES)
    counts = []
    for table, df in tables.items():
        name_sql = f"'{table}' AS table_name"
        count_df = df.agg(count("*").alias("checked_rows"))
        counts.append(
            count_df.selectExpr(
                name_sql,
                f"explode(array({rules})) AS rule",
                "checked_rows",
                "0L AS bad_rows",
            )
        )
        counts.extend(
            violations.selectExpr(
                name_sql,
                f"'{rule}' AS rule",
                "0L AS checked_rows",
                f"{count_sql} AS bad_rows",
            )
            for rule, violations, count_sql in _constraint_violations(table, tables)
        )
    totals = [
        sum_or_zero(column).alias(column) for column in ("checked_rows", "bad_rows")
    ]
    return union_all(counts).groupBy("table_name", "rule").agg(*totals)
