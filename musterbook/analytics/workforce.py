"""Workforce reports by geography, product and supplier. Headcounts are additive across factories, but not dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    max_by,
    quarter,
    row_number,
    year,
)

from musterbook.analytics.star_join import join_dimension_labels
from musterbook.functions.numbers import sum_or_zero
from musterbook.functions.text import split_comma_list
from musterbook.model import MEASURES
from musterbook.operators.dimensions import Members


def _build_sum_exprs(*columns: str) -> list[Column]:
    return [sum_or_zero(column).alias(column) for column in columns]


def workforce_by_geography(facts: DataFrame, members: Members) -> DataFrame:
    """Roll up headcounts and female and migrant worker shares per date at country, region and overall level."""
    group_cols = ["date", "region", "country"]
    by_country = join_dimension_labels(facts, members, *group_cols).groupBy(*group_cols)
    return (
        by_country.agg(count("*").alias("facts"), *_build_sum_exprs(*MEASURES))
        .groupingSets([group_cols, ["date", "region"], ["date"]], *group_cols)
        .agg(*_build_sum_exprs("facts", *MEASURES))
        .selectExpr(
            "date",
            "nvl2(country, 'country', nvl2(region, 'region', 'all')) AS level",
            "region",
            "country",
            "facts",
            *MEASURES,
            "if(total_workers > 0, female_workers_count / total_workers, NULL) AS female_share",
            "if(total_workers > 0, migrant_workers_count / total_workers, NULL) AS migrant_share",
        )
    )


def workforce_by_product_brand(facts: DataFrame, members: Members) -> DataFrame:
    """Sum workers per date, product and brand. A fact counts in full toward every product and brand it lists."""
    group_cols = ["date", "product_type", "brand"]
    worker_cols = ("total_workers", "line_workers")
    return (
        join_dimension_labels(facts, members, *group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("facts"), *_build_sum_exprs(*worker_cols))
        .withColumn("product", explode(split_comma_list("product_type")))
        .withColumn("brand", explode(split_comma_list("brand")))
        .groupBy("date", "product", "brand")
        .agg(*_build_sum_exprs("facts", *worker_cols))
    )


def quarterly_headcount(facts: DataFrame, members: Members) -> DataFrame:
    """Compute average, peak and closing headcount per country and quarter from first-of-month snapshots."""
    return (
        join_dimension_labels(facts, members, "date", "country")
        .filter("day(date) = 1")
        .groupBy("country", "date")
        .agg(sum_or_zero("total_workers").alias("workers"))
        .groupBy(
            "country", year("date").alias("year"), quarter("date").alias("quarter")
        )
        .agg(
            count("*").alias("snapshots"),
            avg("workers").alias("average_workers"),
            F.max("workers").alias("peak_workers"),
            F.max("date").alias("closing_date"),
            max_by("workers", "date").alias("closing_workers"),
        )
    )


def _sum_workers_by_employer(
    facts: DataFrame, members: Members, employer_col: str
) -> DataFrame:
    labeled_facts = join_dimension_labels(
        facts.filter("total_workers > 0"), members, "date", "country", employer_col
    )
    return labeled_facts.groupBy("date", "country", employer_col).agg(
        F.sum("total_workers").alias("workers")
    )


def top_factories_by_country(
    facts: DataFrame, members: Members, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` factories by headcount per date and country, with their share of the country total.

    Totals come from a separate aggregation rather than the ranking window, so that each task can keep
    only its local top N rows before a large country is shuffled.
    """
    factories = _sum_workers_by_employer(facts, members, "factory_name")
    totals = factories.groupBy("date", "country").agg(
        F.sum("workers").alias("all_workers")
    )
    window = Window.partitionBy("date", "country").orderBy(
        desc("workers"), "factory_name"
    )
    top_factories = factories.withColumn("position", row_number().over(window)).filter(
        col("position") <= top_n
    )
    return top_factories.join(totals, ["date", "country"]).selectExpr(
        "date",
        "country",
        "position",
        "factory_name",
        "workers AS total_workers",
        "workers / all_workers AS share",
    )


def supplier_concentration(facts: DataFrame, members: Members) -> DataFrame:
    """Return the largest supplier group and the Herfindahl index of group shares per date and country."""
    groups = _sum_workers_by_employer(facts, members, "supplier_group").filter(
        "supplier_group IS NOT NULL"
    )
    return groups.groupBy("date", "country").agg(
        expr("sum(workers) AS total_workers"),
        expr("count(*) AS supplier_groups"),
        expr("min_by(supplier_group, struct(-workers, supplier_group)) AS top_group"),
        expr("max(workers) / sum(workers) AS top_share"),
        expr("sum(pow(workers, 2)) / pow(sum(workers), 2) AS concentration"),
    )
