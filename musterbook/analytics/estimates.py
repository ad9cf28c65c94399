"""Approximate dashboard metrics using mergeable sketches, which shuffle a few KB per group instead of fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    year,
)

from musterbook.analytics.star_join import join_dimension_labels
from musterbook.functions.numbers import sum_or_zero
from musterbook.operators.dimensions import Members
from musterbook.operators.frames import union_all

# 2^14 HLL registers give a standard error of 0.8%. Quantiles have a rank error of at most 0.1%.
HLL_PRECISION_BITS = 14
QUANTILE_ACCURACY = 1_000


def estimate_member_counts(facts: DataFrame, members: Members) -> DataFrame:
    """Estimate distinct factory and location counts per year and region, with subtotals and a grand total."""
    id_columns = {"factories": "factory_id", "locations": "location_id"}
    sketches = [
        hll_sketch_agg(column, HLL_PRECISION_BITS).alias(name)
        for name, column in id_columns.items()
    ]
    grouped = join_dimension_labels(facts, members, "date", "region").groupBy(
        year("date").alias("year"), "region"
    )
    sketch_df = grouped.agg(count("*").alias("facts"), *sketches)
    metrics = [sum_or_zero("facts").alias("facts")]
    metrics += [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns
    ]
    subtotals = sketch_df.groupingSets(
        [["year", "region"], ["year"], ["region"]], "year", "region"
    ).agg(*metrics)
    # Unlike a grouping set, a global aggregate returns the grand total row even when the input is empty.
    return union_all([subtotals, sketch_df.agg(*metrics)])


def estimate_headcount_quantiles(facts: DataFrame, members: Members) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of reported headcounts per year and country."""
    quantiles = percentile_approx("total_workers", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        join_dimension_labels(
            facts.filter("total_workers IS NOT NULL"), members, "date", "country"
        )
        .groupBy(year("date").alias("year"), "country")
        .agg(count("*").alias("facts"), quantiles.alias("at"))
        .selectExpr(
            "year", "country", "facts", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
