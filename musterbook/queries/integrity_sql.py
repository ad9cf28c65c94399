"""DuckDB SQL equivalents of the ``integrity`` queries."""

from musterbook.queries.shared_sql import GRAIN, LOCATION_KEY, render_per_column

DIMENSIONS = "time, location, factory, product"

ORPHANS_TEMPLATE = """
SELECT fact_id, '#_id' AS key_column, #_id AS missing_id FROM fact_labor_metrics
WHERE #_id IS NOT NULL AND #_id NOT IN (SELECT #_id FROM dim_#)
"""

CHECK_FOREIGN_KEYS = render_per_column(DIMENSIONS, ORPHANS_TEMPLATE, "UNION ALL")

UNREFERENCED_TEMPLATE = """
SELECT '#' AS dimension, #_id AS member_id FROM dim_# ANTI JOIN fact_labor_metrics USING (#_id)
"""

UNREFERENCED_MEMBERS = render_per_column(DIMENSIONS, UNREFERENCED_TEMPLATE, "UNION ALL")


def _build_audit_sql(
    table: str,
    id_column: str,
    natural_key: str,
    required_columns: str,
    too_long: str = "false",
    orphan: str = "false",
) -> str:
    return f"""
SELECT '{table}' AS table_name, rule, checked_rows, bad_rows FROM (
    SELECT count(*) AS checked_rows, count(*) FILTER (same_id > 1 OR {id_column} IS NULL) AS primary_key,
           count(*) FILTER (same_key > 1 AND {render_per_column(natural_key, "# IS NOT NULL", " AND ")}) AS natural_key,
           count(*) FILTER ({render_per_column(required_columns, "# IS NULL", " OR ") if required_columns else "false"}) AS not_null,
           count(*) FILTER ({too_long}) AS length, count(*) FILTER ({orphan}) AS foreign_key
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {id_column}) AS same_id, count(*) OVER (PARTITION BY {natural_key}) AS same_key
        FROM {table}
    )
) UNPIVOT (bad_rows FOR rule IN (primary_key, natural_key, not_null, length, foreign_key))
"""


IS_LOCATION_TOO_LONG = (
    "length(address) > 255 OR greatest(length(city), length(state), length(country)) > 100"
    " OR greatest(length(postal_code), length(region)) > 50"
)
TIME_COLUMNS = "time_id, date, month, month_name, quarter, year"
IS_ORPHAN = f"fact_id IN (SELECT fact_id FROM ({CHECK_FOREIGN_KEYS}))"

AUDIT_STAR_CONSTRAINTS = "UNION ALL".join(
    [
        _build_audit_sql(
            "dim_time", "time_id", "date", TIME_COLUMNS, "length(month_name) > 20"
        ),
        _build_audit_sql(
            "dim_location",
            "location_id",
            LOCATION_KEY,
            f"location_id, {LOCATION_KEY}",
            IS_LOCATION_TOO_LONG,
        ),
        _build_audit_sql(
            "dim_factory", "factory_id", "factory_name", "factory_name, created_at"
        ),
        _build_audit_sql(
            "dim_product",
            "product_id",
            "product_type",
            "",
            "length(product_type) > 100",
        ),
        _build_audit_sql("fact_labor_metrics", "fact_id", GRAIN, "", orphan=IS_ORPHAN),
    ]
)

IMPLAUSIBLE_FACTS = """
SELECT fact_id, measure, if(workers < 0, 'negative', 'above_total') AS problem, workers, total AS total_workers
FROM (SELECT *, total_workers AS total FROM fact_labor_metrics)
UNPIVOT (workers FOR measure IN (total_workers, line_workers, female_workers_count, migrant_workers_count))
WHERE workers < 0 OR workers > total"""

HEADCOUNT_OUTLIERS = """
SELECT fact_id, total_workers, median(total_workers::DOUBLE) OVER series AS median_workers,
       count(*) OVER series AS series_facts
FROM fact_labor_metrics
WHERE total_workers > 0 AND location_id IS NOT NULL AND factory_id IS NOT NULL AND product_id IS NOT NULL
WINDOW series AS (PARTITION BY location_id, factory_id, product_id)
QUALIFY series_facts >= 6 AND (total_workers >= 5 * median_workers OR 5 * total_workers::DOUBLE <= median_workers)"""

LOOKUP_MONTH_KEY = """
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)) AS start FROM dim_time
),
counted AS (
    SELECT start, count(DISTINCT t.time_id) AS snapshots, min(t.time_id) AS only_id, count(fact_id) AS facts
    FROM months LEFT JOIN dim_time t ON date_trunc('month', t.date) = start
    LEFT JOIN fact_labor_metrics f ON f.time_id = t.time_id GROUP BY start
)
SELECT year(start)::INT AS year, month(start)::INT AS month, snapshots,
       CASE snapshots WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       if(snapshots = 1, only_id, NULL) AS time_id, facts
FROM counted"""
