"""Data quality checks to run on staged rows before loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    element_at,
    expr,
    lit,
    min_by,
    when,
)

from musterbook.functions.spelling import CURRENT_RULES, RULE_VERSIONS, TRIM_RULES
from musterbook.functions.text import is_present
from musterbook.model import (
    FACTORY,
    LOCATION,
    MAX_LENGTH,
    NATURAL_KEYS,
    PRODUCT,
    STAGING_KEYS,
    STAGING_LOCATION_KEY,
    STAGING_FIELDS,
)
from musterbook.operators.constraints import check_lengths, check_unique
from musterbook.operators.frames import (
    join_per_key,
    join_salted,
    last_per_key,
    all_not_null,
    to_struct,
    union_all,
)
from musterbook.operators.staging import (
    all_present,
    canonicalize_keys,
    require_complete,
)
from musterbook.runtime import materialize_as_parquet

PROFILED_FIELDS = (
    "factory_name",
    "supplier_group",
    "product_type",
    "city",
    "country_region",
)


def incomplete_rows(staged: DataFrame) -> DataFrame:
    """Return rows that produce no fact, with their ``missing_fields`` and the dimensions they still populate."""
    missing = concat_ws(",", *(when(~is_present(key), key) for key in STAGING_KEYS))
    return staged.filter(~all_present()).select(
        "staging_id",
        missing.alias("missing_fields"),
        is_present("factory_name").alias("gives_factory"),
        is_present("product_type").alias("gives_product"),
        all_present(STAGING_LOCATION_KEY).alias("gives_location"),
        "total_workers",
    )


def find_overlong_values(staged: DataFrame) -> DataFrame:
    """Find key values that exceed the star schema's length limits after canonicalization.

    ``refuses_load`` is true unless the value belongs to an incomplete location, which is never stored.
    """
    key_columns = (*PRODUCT.key, *LOCATION.key)
    stack_args = ", ".join(
        f"'{column}', length({column}), {MAX_LENGTH[column]}" for column in key_columns
    )
    return (
        check_lengths(canonicalize_keys(staged))
        .withColumn("gives_location", all_not_null(LOCATION.key))
        .selectExpr(
            "*",
            f"stack({len(key_columns)}, {stack_args}) AS (column_name, length, max_length)",
        )
        .filter("length > max_length")
        .withColumn(
            "refuses_load", expr("gives_location OR column_name = 'product_type'")
        )
        .select("staging_id", "column_name", "length", "max_length", "refuses_load")
    )


def find_conflicting_factories(staged: DataFrame) -> DataFrame:
    """Find factory names (matched exactly) with multiple distinct attribute sets, counted in ``copies``."""
    attribute_sets = staged.groupBy(*FACTORY.key, *FACTORY.attributes).agg(
        F.min("staging_id").alias("staging_id")
    )
    return check_unique(attribute_sets, FACTORY.key, "staging_id")


def find_unique_key_conflicts(staged: DataFrame) -> DataFrame:
    """Find the unique key violations that inserting the rows into the star schema without merging would cause."""
    conflicts = {
        "factory_name": find_conflicting_factories(staged),
        "fact_grain": check_unique(staged, STAGING_KEYS, "staging_id"),
    }
    return union_all(
        violations.selectExpr(
            f"'{key}' AS unique_key",
            "first_id AS first_staging_id",
            "factory_name",
            "copies",
        )
        for key, violations in conflicts.items()
    )


def find_duplicate_rows(staged: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier staged rows, with each group's first staging ID and row count."""
    groups = staged.groupBy(*STAGING_FIELDS).agg(
        F.min("staging_id").alias("first_staging_id"), count("*").alias("copies")
    )
    return (
        join_salted(
            staged,
            materialize_as_parquet(groups.filter("copies > 1")),
            STAGING_FIELDS,
            "copies",
            ["staging_id"],
        )
        .filter("staging_id != first_staging_id")
        .select("staging_id", "first_staging_id", "copies", "total_workers")
    )


def reconcile_totals(staged: DataFrame) -> DataFrame:
    """Return row counts and worker totals per country, split into what a load keeps and what it drops."""
    scopes = {"staged": "true", "kept": "is_kept", "dropped": "NOT is_kept"}
    row_counts = [
        f"count_if({condition}) AS {scope}_rows" for scope, condition in scopes.items()
    ]
    worker_totals = [
        f"zeroifnull(sum(total_workers) FILTER (WHERE {condition})) AS {scope}_workers"
        for scope, condition in scopes.items()
    ]
    country = expr("upper(trim(nvl(country_region, ''))) AS country")
    return (
        staged.withColumn("is_kept", all_present())
        .groupBy(country)
        .agg(*map(expr, row_counts + worker_totals))
    )


def find_frequent_values(
    staged: DataFrame, fields: Sequence[str] = PROFILED_FIELDS, min_percent: int = 1
) -> DataFrame:
    """Find values in at least ``min_percent`` of a field's non-blank rows, ignoring case and surrounding spaces.

    The counts are exact. Map-side aggregation combines frequent values, so hot keys do not skew the reducers.
    """
    values = (
        staged.unpivot([], list(fields), "field_name", "value")
        .selectExpr("field_name", "upper(trim(value)) AS value")
        .filter("value != ''")
    )
    counts = values.groupBy("field_name", "value").agg(
        count("*").alias("estimated_rows")
    )
    non_blank_counts = ", ".join(
        f"'{field}', count_if(trim({field}) != '')" for field in fields
    )
    field_rows = element_at(
        staged.selectExpr(f"map({non_blank_counts})").scalar(), col("field_name")
    )
    return counts.withColumn("field_rows", field_rows).filter(
        f"estimated_rows * 100 >= field_rows * {min_percent}"
    )


def _canonical_factory_attributes(staged: DataFrame) -> DataFrame:
    columns = (*FACTORY.key, *FACTORY.attributes)
    factory_rows = require_complete(staged, FACTORY.key).select("staging_id", *columns)
    return factory_rows.withColumns(CURRENT_RULES.spell_all(*columns))


def get_first_factory_attributes(staged: DataFrame) -> DataFrame:
    """Return each factory's earliest staged attributes and its number of distinct ``attribute_sets``."""
    attribute_sets = _canonical_factory_attributes(staged).groupBy(
        *FACTORY.key, *FACTORY.attributes
    )
    first = min_by(to_struct(["staging_id", *FACTORY.attributes]), "staging_id").alias(
        "first"
    )
    return (
        attribute_sets.agg(F.min("staging_id").alias("staging_id"))
        .groupBy("factory_name")
        .agg(first, count("*").alias("attribute_sets"))
        .select("factory_name", "first.*", "attribute_sets")
    )


def find_stale_attributes(staged: DataFrame, dim_factory: DataFrame) -> DataFrame:
    """Find stored factory attributes that differ from the factory's latest staged values."""
    latest = last_per_key(
        _canonical_factory_attributes(staged), FACTORY.key, ["staging_id"]
    )
    stored = dim_factory.withColumns(
        CURRENT_RULES.spell_all(*FACTORY.attributes)
    ).select(
        "factory_id", "factory_name", to_struct(FACTORY.attributes).alias("stored")
    )
    stack_args = ", ".join(
        f"'{attribute}', stored.{attribute}, {attribute}"
        for attribute in FACTORY.attributes
    )
    unpivot_expr = f"stack({len(FACTORY.attributes)}, {stack_args}) AS (attribute, stored_value, staged_value)"
    return (
        join_per_key(stored, latest, FACTORY.key)
        .selectExpr("factory_id", unpivot_expr, "staging_id")
        .filter("NOT stored_value <=> staged_value")
    )


def rule_version_impact(staged: DataFrame) -> DataFrame:
    """Count the dimension members and facts that the rows produce under each version of the spelling rules."""
    keys = {
        "factories": FACTORY.key,
        "locations": LOCATION.key,
        "products": PRODUCT.key,
        "facts": NATURAL_KEYS,
    }
    counts = [
        count_distinct(when(all_not_null(key), to_struct(key))).alias(name)
        for name, key in keys.items()
    ]
    # Every rule version trims its input, so they can share one pass that trims and deduplicates the keys.
    trimmed = canonicalize_keys(staged.select(*STAGING_KEYS), TRIM_RULES).distinct()
    return union_all(
        trimmed.withColumns(rules.spell_all(*NATURAL_KEYS)).agg(
            lit(version).alias("rule_version"), *counts
        )
        for version, rules in RULE_VERSIONS.items()
    )
