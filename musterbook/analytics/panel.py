"""Forward-filled monthly headcounts, so that a missing report does not look like a drop in headcount."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, lit, months_between, trunc

from musterbook.functions.numbers import sum_or_zero
from musterbook.model import MEASURES, TEXT_DIMENSIONS, TIME
from musterbook.operators.dimensions import Members
from musterbook.operators.frames import broadcast_if_small, measure
from musterbook.operators.merge import canonical_id_map
from musterbook.runtime import run_concurrently

SERIES_KEY = tuple(dimension.id for dimension in TEXT_DIMENSIONS)


def build_monthly_panel(facts: DataFrame, members: Members) -> DataFrame:
    """Return one row per site, factory, product and month, from each series' first report to its last.

    Spelling variants of a dimension member are merged under its canonical id. Facts with a null total or no match
    in any one of the four dimensions are excluded. Each month uses its latest snapshot, or is forward-filled from
    the most recent earlier one; ``source_date`` and ``months_carried`` identify the snapshot used.
    """
    df = facts.filter("total_workers IS NOT NULL").join(
        members[TIME].select("time_id", "date"), "time_id"
    )
    tasks = [
        partial(measure, canonical_id_map(members[dimension], dimension))
        for dimension in TEXT_DIMENSIONS
    ]
    for key, id_map in zip(SERIES_KEY, run_concurrently(facts.sparkSession, tasks)):
        matched = df.join(
            broadcast_if_small(id_map.frame, id_map.rows), col(key) == col("member_id")
        )
        df = matched.withColumn(key, col("canonical_id")).drop(
            "member_id", "canonical_id"
        )
    snapshots = df.groupBy(*SERIES_KEY, "date").agg(
        *(sum_or_zero(name).alias(name) for name in MEASURES)
    )
    # A snapshot is valid until the month of the next one, so it is dropped if superseded within the same month.
    next_date = lead("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
    months_to_next = months_between(
        trunc(next_date, "month"), trunc("date", "month")
    ).cast("int")
    return (
        snapshots.withColumn("months", coalesce(months_to_next, lit(1)))
        .filter("months > 0")
        .withColumn("months_carried", expr("explode(sequence(0, months - 1))"))
        .selectExpr(
            *SERIES_KEY,
            "add_months(trunc(date, 'month'), months_carried) AS month_start",
            "date AS source_date",
            "months_carried",
            *MEASURES,
        )
    )
