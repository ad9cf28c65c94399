"""Aggregate staged rows into headcounts per factory, location and product."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from musterbook.functions.numbers import pct_to_headcount, round_headcount
from musterbook.functions.spelling import CURRENT_RULES, Rules
from musterbook.functions.text import is_present
from musterbook.model import FACTORY, NATURAL_KEYS, STAGING_KEYS
from musterbook.operators.frames import all_not_null
from musterbook.operators.limits import overflow_findings


def all_present(columns: Sequence[str] = STAGING_KEYS) -> Column:
    """Return a predicate that is true when none of ``columns`` is null, empty or only spaces."""
    return reduce(operator.and_, map(is_present, columns))


def require_complete(
    staged: DataFrame, columns: Sequence[str] = STAGING_KEYS
) -> DataFrame:
    """Filter to rows where all ``columns`` are present. Defaults to the keys required to build a fact."""
    return staged.filter(all_present(columns))


def canonicalize_keys(staged: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Normalize the natural key columns in ``staged`` to match the star schema. Blank keys become null.

    Presence is checked before normalization, so a city like "/x" becomes empty but still counts as present.
    """
    renamed = staged.withColumnRenamed("country_region", "country")
    keys = [column for column in renamed.columns if column in NATURAL_KEYS]
    return renamed.withColumns(
        {key: when(is_present(key), rules.spell(key)) for key in keys}
    )


def _totals() -> list[Column]:
    """Build the aggregates. Percentages are converted to exact headcounts per row and rounded once after summing."""

    def sum_headcount(pct_column: str) -> Column:
        return round_headcount(
            F.sum(pct_to_headcount(col("total_workers"), col(pct_column)))
        )

    return [
        count("*").alias("staged_rows"),
        F.sum("total_workers").alias("total_workers"),
        F.sum("line_workers").alias("line_workers"),
        sum_headcount("pct_female").alias("female_workers_count"),
        sum_headcount("pct_migrant").alias("migrant_workers_count"),
    ]


def aggregate_facts(staged: DataFrame, rules: Rules = CURRENT_RULES) -> DataFrame:
    """Aggregate complete staged rows by natural key into ``staged_rows`` and the four measures."""
    complete = require_complete(staged).withColumnRenamed("country_region", "country")
    return (
        complete.withColumns(rules.spell_all(*NATURAL_KEYS))
        .groupBy(*NATURAL_KEYS)
        .agg(*_totals())
    )


def summarize(
    df: DataFrame,
    order_column: str,
    group_by: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    detail_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of ``canonicalize_keys`` for a load, using two grouping sets in one hash aggregation.

    The first has one row per ``group_by`` and natural key, with measure overflows in ``overflows``. Incomplete keys
    are kept because they still produce dimension members. The second, marked by ``describes``, has one row per
    distinct combination of ``group_by``, factory key, factory attributes and ``detail_columns``. Both include the
    totals, the minimum ``order_column`` and ``extra_aggs``. All are numeric, which avoids a sort-based aggregation.
    """
    fact_keys = [*group_by, *NATURAL_KEYS]
    detail_keys = [*group_by, *FACTORY.key, *FACTORY.attributes, *detail_columns]
    aggregated = df.groupingSets(
        [fact_keys, detail_keys], *dict.fromkeys(fact_keys + detail_keys)
    ).agg(
        expr("grouping(product_type) = 1 AS describes"),
        *_totals(),
        F.min(order_column).alias(order_column),
        *extra_aggs
    )
    return aggregated.withColumn(
        "overflows", when(all_not_null(NATURAL_KEYS), overflow_findings()).otherwise(0)
    )
