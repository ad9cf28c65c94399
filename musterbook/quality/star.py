"""Data quality checks on the star schema beyond its declared constraints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, trunc

from musterbook.model import MEASURES
from musterbook.operators.dimensions import Members
from musterbook.operators.frames import join_per_key, all_not_null, union_all

SERIES_KEY = ("location_id", "factory_id", "product_id")


def find_unreferenced_members(facts: DataFrame, members: Members) -> DataFrame:
    """Return the ``dimension`` and ``member_id`` of each member that no fact references."""
    return union_all(
        dimension_df.join(
            facts.select(dimension.id).distinct(), dimension.id, "left_anti"
        ).selectExpr(f"'{dimension.name}' AS dimension", f"{dimension.id} AS member_id")
        for dimension, dimension_df in members.items()
    )


def find_implausible_facts(facts: DataFrame) -> DataFrame:
    """Find fact measures that are ``negative`` or exceed the total they are part of (``above_total``)."""
    stack_args = ", ".join(f"'{measure}', {measure}" for measure in MEASURES)
    return (
        facts.filter(
            (least(*MEASURES) < 0) | (greatest(*MEASURES) > col("total_workers"))
        )
        .selectExpr(
            "fact_id",
            "total_workers",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, workers)",
        )
        .filter("workers < 0 OR workers > total_workers")
        .selectExpr(
            "fact_id",
            "measure",
            "if(workers < 0, 'negative', 'above_total') AS problem",
            "workers",
            "total_workers",
        )
    )


def find_headcount_outliers(
    facts: DataFrame, factor: int = 5, min_facts: int = 6
) -> DataFrame:
    """Find headcounts at least ``factor`` times above or below the exact median per location, factory and product.

    Medians are computed from each series' histogram, so the cost depends on distinct values, not series length.
    """
    eligible_facts = facts.filter(all_not_null(SERIES_KEY) & (col("total_workers") > 0))
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("total_workers")
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        eligible_facts.groupBy(*SERIES_KEY, "total_workers")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(series_window),
                "series_facts": F.sum("count").over(full_window),
            }
        )
    )
    lower_median = "min(total_workers) FILTER (WHERE up_to * 2 >= series_facts)"
    upper_median = "min(total_workers) FILTER (WHERE up_to * 2 > series_facts)"

    def is_outlier(column: str) -> str:
        return f"({column} >= median_workers * {factor} OR double({column}) * {factor} <= median_workers)"

    series_with_outliers = (
        histogram.filter(col("series_facts") >= min_facts)
        .groupBy(*SERIES_KEY, "series_facts")
        .agg(
            expr(f"(double({lower_median}) + {upper_median}) / 2 AS median_workers"),
            F.min("total_workers").alias("lowest"),
            F.max("total_workers").alias("highest"),
        )
        .filter(f"{is_outlier('lowest')} OR {is_outlier('highest')}")
    )
    outliers = join_per_key(eligible_facts, series_with_outliers, SERIES_KEY).filter(
        is_outlier("total_workers")
    )
    return outliers.select("fact_id", "total_workers", "median_workers", "series_facts")


def check_month_keys(dim_time: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each month spanned by ``dim_time`` as ``ok`` (exactly one ``time_id``), ``missing`` or ``ambiguous``."""
    month_range = dim_time.selectExpr(
        "sequence(trunc(min(date), 'MM'), max(date), INTERVAL 1 MONTH) AS months"
    )
    monthly_stats = (
        dim_time.join(facts.groupBy("time_id").count(), "time_id", "left")
        .groupBy(trunc("date", "MM").alias("start"))
        .agg(
            count("*").alias("snapshots"),
            F.min("time_id").alias("time_id"),
            F.sum("count").alias("facts"),
        )
    )
    return (
        month_range.selectExpr("explode(months) AS start")
        .join(monthly_stats, "start", "left")
        .selectExpr(
            "year(start) AS year",
            "month(start) AS month",
            "zeroifnull(snapshots) AS snapshots",
            "CASE WHEN snapshots = 1 THEN 'ok' WHEN snapshots > 1 THEN 'ambiguous' ELSE 'missing' END AS status",
            "if(snapshots = 1, time_id, NULL) AS time_id",
            "zeroifnull(facts) AS facts",
        )
    )
