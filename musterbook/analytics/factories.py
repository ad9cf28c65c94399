"""Factory time series: headcount trends, churn and reporting streaks.

Facts are first aggregated to one row per factory and month, so a factory's window partition is
bounded by the number of months, regardless of how many sites it has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    first,
    lag,
    lead,
    regr_intercept,
    row_number,
    sort_array,
)

from musterbook.analytics.star_join import join_dimension_labels
from musterbook.functions.dates import to_month_index
from musterbook.operators.dimensions import Members
from musterbook.runtime import materialize


def compute_monthly_headcounts(facts: DataFrame, members: Members) -> DataFrame:
    """Sum ``total_workers`` across sites and products for each factory and first-of-month snapshot."""
    labeled_facts = join_dimension_labels(
        facts.filter("total_workers IS NOT NULL"), members, "date", "factory_name"
    )
    monthly_facts = labeled_facts.filter("day(date) = 1")
    return monthly_facts.groupBy("factory_name", "date").agg(
        F.sum("total_workers").alias("total_workers")
    )


def compute_headcount_change(facts: DataFrame, members: Members) -> DataFrame:
    """Compute month-over-month and year-over-year headcount changes, or null if the earlier month is missing."""
    window = Window.partitionBy("factory_name").orderBy("month")
    changes = {
        name: col("total_workers")
        - first("total_workers").over(window.rangeBetween(-months, -months))
        for name, months in {"month_change": 1, "year_change": 12}.items()
    }
    headcounts = compute_monthly_headcounts(facts, members).withColumn(
        "month", to_month_index("date")
    )
    return headcounts.withColumns(changes).drop("month")


def forecast_headcount(
    facts: DataFrame, members: Members, min_snapshots: int = 6
) -> DataFrame:
    """Forecast each factory's headcount by linear regression, for the month after the latest snapshot overall."""
    headcounts = materialize(compute_monthly_headcounts(facts, members))
    forecast_date = headcounts.agg(add_months(F.max("date"), 1)).scalar()
    # Month offsets are relative to the forecast date, so the regression intercept is the forecast.
    offset = to_month_index("date") - to_month_index("forecast_date")
    return (
        headcounts.withColumn("forecast_date", forecast_date)
        .groupBy("factory_name", "forecast_date")
        .agg(
            count("*").alias("snapshots"),
            regr_intercept("total_workers", offset).alias("forecast_workers"),
        )
        .filter(col("snapshots") >= min_snapshots)
        .select("factory_name", "snapshots", "forecast_date", "forecast_workers")
    )


def _get_active_months(facts: DataFrame, members: Members) -> DataFrame:
    """Return the months in which each factory has at least one fact row.

    ``turn`` is the index among months in which any factory reported, so a month with no reports at all
    does not count as a gap. ``is_latest`` flags the most recent reporting month.
    """
    joined = join_dimension_labels(facts, members, "date", "factory_name")
    active_months = materialize(
        joined.selectExpr("factory_name", "trunc(date, 'MM') AS month_start").distinct()
    )
    calendar = active_months.agg(sort_array(collect_set("month_start"))).scalar()
    return active_months.withColumn("calendar", calendar).selectExpr(
        "factory_name",
        "month_start",
        "array_position(calendar, month_start) AS turn",
        "month_start = try_element_at(calendar, -1) AS is_latest",
    )


def compute_factory_churn(facts: DataFrame, members: Members) -> DataFrame:
    """Count the factories that are ``active``, and that joined, stayed, returned or departed, per reporting month."""
    window = Window.partitionBy("factory_name").orderBy("turn")
    transitions = _get_active_months(facts, members).withColumns(
        {"before": lag("turn").over(window), "after": lead("turn").over(window)}
    )
    # If a factory is missing from the next reporting month, emit a departure event for that month.
    events = expr("""inline(array(
            named_struct('month', turn, 'start', month_start, 'event',
                CASE WHEN before IS NULL THEN 'joined' WHEN before = turn - 1 THEN 'stayed' ELSE 'returned' END),
            named_struct('month', turn + 1, 'start', date(NULL), 'event',
                if(is_latest OR after <=> turn + 1, NULL, 'departed'))
        ))""")
    counts = [
        expr(f"count_if(event = '{kind}') AS {kind}")
        for kind in ("joined", "stayed", "returned", "departed")
    ]
    return (
        transitions.select(events)
        .filter("event IS NOT NULL")
        .groupBy("month")
        .agg(
            F.max("start").alias("month_start"), count("start").alias("active"), *counts
        )
        .drop("month")
    )


def find_reporting_streaks(facts: DataFrame, members: Members) -> DataFrame:
    """Find each factory's streaks of consecutive reporting months, flagging those that include the latest month."""
    streak_id = col("turn") - row_number().over(
        Window.partitionBy("factory_name").orderBy("turn")
    )
    return (
        _get_active_months(facts, members)
        .withColumn("spell", streak_id)
        .groupBy("factory_name", "spell")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").alias("months"),
            bool_or("is_latest").alias("is_current"),
        )
        .drop("spell")
    )
