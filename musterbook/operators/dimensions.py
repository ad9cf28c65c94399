"""Find new dimension members and resolve natural keys to surrogate keys.

The factory and location dimensions grow with the data, so no broadcast hints are used. Spark broadcasts
small dimensions automatically and otherwise uses a shuffle join, with skewed keys split across tasks.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date

from musterbook.functions.dates import build_calendar_attributes
from musterbook.functions.spelling import CURRENT_RULES, Rules
from musterbook.model import (
    FACTORY,
    LOCATION,
    NATURAL_KEYS,
    TEXT_DIMENSIONS,
    TIME,
    Dimension,
)
from musterbook.operators.frames import (
    ROWS_PER_TASK,
    row_size_bytes,
    first_per_key,
    is_within_broadcast_limit,
    find_skewed_ids,
    join_skewed_ids,
    join_per_key,
    all_not_null,
    union_all,
)
from musterbook.operators.keys import assign_surrogate_keys

Members = Mapping[Dimension, DataFrame]


def create_date_df(spark: SparkSession, snapshot_date: date) -> DataFrame:
    """Create a single-row DataFrame with the snapshot date, as input for the time dimension."""
    return spark.sql(
        f"SELECT * FROM VALUES (DATE'{snapshot_date.isoformat()}') AS snapshot(date)"
    )


def extract_distinct_members(
    df: DataFrame,
    dimension: Dimension,
    order_by: Sequence[str] = (),
    rules: Rules = CURRENT_RULES,
) -> DataFrame:
    """Return one candidate member per fully non-null natural key. Keys in ``df`` must already be canonical.

    Dates get calendar attributes. Factories take all attributes from their first row, sorted by ``order_by``.
    """
    valid_df = df.filter(all_not_null(dimension.key))
    if dimension == TIME:
        return (
            valid_df.select("date")
            .distinct()
            .withColumns(build_calendar_attributes("date"))
        )
    if not dimension.attributes:
        return valid_df.select(*dimension.key).distinct()
    candidates = valid_df.select(*dimension.key, *dimension.attributes, *order_by)
    deduplicated = first_per_key(candidates, dimension.key, order_by).drop(*order_by)
    return deduplicated.withColumns(rules.spell_all(*dimension.attributes))


def find_new_members(
    candidates: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return candidates whose natural key has no exact match in ``existing``."""
    return candidates.join(
        existing.select(*dimension.key).distinct(), list(dimension.key), "left_anti"
    )


def resolve_members(
    df: DataFrame, dates: DataFrame, existing: Members, max_ids: Mapping[Dimension, int]
) -> DataFrame:
    """Resolve the members referenced by a batch across all four dimensions in a single aggregation.

    Each row has its ``dimension``, natural key (other key columns are null), reference count (``uses``) and ``id``.
    Existing keys get the minimum id among exact matches; ``is_new`` keys get an id above the one in ``max_ids``.
    """
    keys = ["date", *NATURAL_KEYS]
    stack_args = ", ".join(
        f"if({' AND '.join(f'{key} IS NOT NULL' for key in dimension.key)}, '{dimension.name}', NULL), "
        + ", ".join(
            key if key in dimension.key else "string(NULL)" for key in NATURAL_KEYS
        )
        for dimension in TEXT_DIMENSIONS
    )
    unpivot_sql = f"stack({len(TEXT_DIMENSIONS)}, {stack_args}) AS (dimension, {', '.join(NATURAL_KEYS)})"
    key_dfs = [
        df.selectExpr(unpivot_sql, "1 AS uses").filter("dimension IS NOT NULL"),
        dates.selectExpr(f"'{TIME.name}' AS dimension", "date", "1 AS uses"),
    ]
    for dimension, dim_df in existing.items():
        key_dfs.append(
            dim_df.selectExpr(
                f"'{dimension.name}' AS dimension",
                *dimension.key,
                f"{dimension.id} AS id",
            )
        )
    members = (
        union_all(key_dfs)
        .groupBy("dimension", *keys)
        .agg(
            expr("min(id) AS id"),
            expr("count(uses) AS uses"),
            expr("count(id) = 0 AS is_new"),
        )
        .filter("uses > 0")
    )
    cases = " ".join(
        f"WHEN '{dimension.name}' THEN {max_id}L"
        for dimension, max_id in max_ids.items()
    )
    id_offset = expr(f"CASE dimension {cases} END")
    with_ids = assign_surrogate_keys(
        members, "fresh", keys, id_offset, apart=["dimension", "is_new"]
    )
    return with_ids.selectExpr(
        "dimension", *keys, "nvl(id, fresh) AS id", "is_new", "uses"
    )


def lookup_dimension_keys(df: DataFrame, members: Members) -> DataFrame:
    """Add each dimension's surrogate key: the minimum id among exact natural key matches, or null if unmatched."""
    for dimension, dim_df in members.items():
        valid_members = dim_df.filter(all_not_null(dimension.key))
        id_lookup = valid_members.groupBy(*dimension.key).agg(
            F.min(dimension.id).alias(dimension.id)
        )
        df = join_per_key(df, id_lookup, dimension.key, "left")
    return df


def lookup_time_key(df: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add the ``time_id`` for each row's ``date``, or null if the date is not in ``dim_time``."""
    return lookup_dimension_keys(df, {TIME: dim_time})


def lookup_snapshot_key(
    df: DataFrame, dim_time: DataFrame, snapshot_date: str
) -> DataFrame:
    """Add the ``time_id`` for ``snapshot_date`` (YYYY-MM-DD) to every row, or null if it is not in ``dim_time``."""
    snapshots = dim_time.filter(col("date") == to_date(lit(snapshot_date)))
    return df.withColumn("time_id", snapshots.agg(F.min("time_id")).scalar())


def lookup_month_key(
    df: DataFrame, dim_time: DataFrame, year: int, month: int
) -> DataFrame:
    """Add the ``time_id`` of the month's snapshot, or null if there is none. The query fails if there are several."""
    snapshots = dim_time.filter((col("year") == year) & (col("month") == month))
    return df.withColumn("time_id", snapshots.select("time_id").scalar())


def lookup_partial_location(staged: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Join staged rows to every location with exactly the same address and city.

    Adds ``location_id``, the row's match count (``matches``) and ``same_location``, which is true when
    the other four location fields also match. Unmatched rows are dropped.
    """
    join_keys = ["address", "city"]
    match_counts = dim_location.groupBy(*join_keys).agg(count("*").alias("matches"))
    candidates = join_per_key(dim_location, match_counts, join_keys).selectExpr(
        *join_keys,
        "location_id",
        "matches",
        "struct(state, postal_code, country, region) AS stored",
    )
    is_full_match = expr(
        "state = stored.state AND postal_code = stored.postal_code"
        " AND country_region = stored.country AND region = stored.region"
    )
    return (
        staged.join(candidates, join_keys)
        .withColumn("same_location", is_full_match.eqNullSafe(True))
        .drop("stored")
    )


def join_dimensions(
    facts: DataFrame, members: Members, how: str = "left", whole_rows: bool = False
) -> DataFrame:
    """Join facts to their dimensions. An ``inner`` join keeps only facts that match every dimension.

    Facts are counted first so that skewed factory and location ids can be salted across several tasks.
    Set ``whole_rows`` when keeping every column, to size partitions by row count. Repeated dimension strings
    compress so well that Spark would otherwise give a single task millions of wide rows to sort.
    """
    growing_dimensions = members.keys() & {LOCATION, FACTORY}
    fact_count = facts.count() if growing_dimensions and not facts.isStreaming else 0
    salt_columns = [
        column
        for column in facts.columns
        if whole_rows or column in (TIME.id, LOCATION.id, FACTORY.id)
    ]
    joined = facts
    for dimension, dim_df in members.items():
        salt_counts, num_partitions = {}, None
        if dimension in growing_dimensions and fact_count > ROWS_PER_TASK:
            salt_counts = find_skewed_ids(facts, dimension.id, fact_count)
            if whole_rows and not is_within_broadcast_limit(
                dim_df.agg(F.sum(row_size_bytes(dim_df))).first()[0]
            ):
                num_partitions = max(
                    ceil(fact_count / ROWS_PER_TASK),
                    facts.sparkSession.sparkContext.defaultParallelism,
                )
        joined = join_skewed_ids(
            joined, dim_df, dimension.id, salt_counts, salt_columns, how, num_partitions
        )
    return joined
