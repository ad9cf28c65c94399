"""One-off initial load of a staged snapshot into the star schema, without normalization or aggregation."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from musterbook.functions.dates import utc_timestamp_literal
from musterbook.functions.numbers import pct_to_headcount, round_headcount
from musterbook.model import (
    FACTORY,
    FACT_TABLE,
    LOCATION,
    PRODUCT,
    STAGING_LOCATION_KEY,
    TIME,
    WIDE_FACT_SCHEMA,
    Dimension,
)
from musterbook.operators.constraints import (
    format_violations,
    check_not_null,
    check_natural_key,
)
from musterbook.operators.dimensions import (
    extract_distinct_members,
    lookup_month_key,
    create_date_df,
)
from musterbook.operators.frames import first_per_key, union_all
from musterbook.operators.keys import assign_surrogate_keys
from musterbook.plans.staged_import import LoadRejectedError, resolve_import_date
from musterbook.quality.staging import find_conflicting_factories
from musterbook.runtime import run_concurrently
from musterbook.sources.warehouse import Warehouse

JOB = "load_snapshot_raw"


def _build_raw_members(
    staged: DataFrame, import_date: date, now: datetime | None
) -> dict[Dimension, DataFrame]:
    factories = staged.filter("factory_name IS NOT NULL").select(
        "staging_id", *FACTORY.key, *FACTORY.attributes
    )
    return {
        TIME: extract_distinct_members(
            create_date_df(staged.sparkSession, import_date), TIME
        ),
        LOCATION: staged.select(*STAGING_LOCATION_KEY).toDF(*LOCATION.key).distinct(),
        FACTORY: first_per_key(factories, FACTORY.key, ["staging_id"]).withColumn(
            "created_at", utc_timestamp_literal(now)
        ),
        PRODUCT: staged.select("product_type").distinct(),
    }


def _build_raw_facts(
    warehouse: Warehouse, staged: DataFrame, import_date: date
) -> DataFrame:
    def compute_headcount(pct_column: str) -> Column:
        return round_headcount(
            pct_to_headcount(col("total_workers"), col(pct_column), null_as_zero=False)
        )

    members = warehouse.members()
    facts = (
        lookup_month_key(staged, members[TIME], import_date.year, import_date.month)
        .join(members[PRODUCT], "product_type")
        .join(members[FACTORY].select("factory_id", "factory_name"), "factory_name")
        .join(
            members[LOCATION].select("location_id", "address", "city"),
            ["address", "city"],
        )
        .withColumns(
            {
                "female_workers_count": compute_headcount("pct_female"),
                "migrant_workers_count": compute_headcount("pct_migrant"),
            }
        )
        .withColumnRenamed("staging_id", "source_id")
    )
    return assign_surrogate_keys(
        facts, "fact_id", ["source_id", "location_id"], above=0
    )


def load_snapshot_raw(
    warehouse: Warehouse,
    staged: DataFrame,
    snapshot_date: str | date,
    now: datetime | None = None,
) -> DataFrame:
    """Load ``staged`` into an empty star schema and return the resulting constraint violations.

    Text is matched exactly and headcounts are rounded per row. Locations are joined on address and city
    only, so one row can fan out into several facts. Each fact's ``source_id`` is its ``staging_id``.
    """
    import_date = resolve_import_date(snapshot_date)
    if warehouse.facts.max_rows():
        raise LoadRejectedError(f"The star at {warehouse.path} already holds facts.")
    write_tasks = [
        partial(
            warehouse.dimensions[dim].overwrite,
            assign_surrogate_keys(members, dim.id, dim.key, above=0),
        )
        for dim, members in _build_raw_members(staged, import_date, now).items()
    ]
    run_concurrently(warehouse.spark, write_tasks)
    warehouse.facts.overwrite(
        _build_raw_facts(warehouse, staged, import_date), WIDE_FACT_SCHEMA
    )

    null_key_locations = check_not_null(
        warehouse.dimensions[LOCATION].read(), LOCATION.key
    )
    violations = [
        format_violations(
            find_conflicting_factories(staged), FACTORY.table, "natural_key", "first_id"
        ),
        format_violations(
            null_key_locations, LOCATION.table, "not_null", "location_id"
        ),
        check_natural_key(warehouse.facts.read(), FACT_TABLE),
    ]
    return warehouse.report_violations(JOB, union_all(violations))
