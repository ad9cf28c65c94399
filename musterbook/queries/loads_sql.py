"""DuckDB SQL equivalents of the ``loads`` queries.

New surrogate keys depend on the load's implementation, so statements whose names end in
``_WITHOUT_NEW_IDS`` return null in their place.
"""

from musterbook.queries.shared_sql import (
    ACCEPTED_FACTS,
    ATTRIBUTES,
    CANONICAL_FACTS,
    VALIDATED_REPORTS,
    DATED_UPLOADS,
    FIELDS,
    GRAIN,
    HAS_LOCATION_KEY,
    KEYED_STAGING,
    NATURAL_KEYS,
    MEASURES,
    CANONICAL_LOCATION_KEY,
    LOCATION_KEY,
    render_per_column,
)

COLUMNS = {
    "staging_rows": f"staging_id, {FIELDS}",
    "dim_time": "time_id, date, month, month_name, quarter, year",
    "dim_location": f"location_id, {LOCATION_KEY}",
    "dim_factory": f"factory_id, factory_name, {ATTRIBUTES}, created_at",
    "dim_product": "product_id, product_type",
    "fact_labor_metrics": f"fact_id, {GRAIN}, {MEASURES}",
}

CREATE_STAR_SCHEMA = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
        count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count FROM {table}"""
    for table, columns in COLUMNS.items()
    for position, column in enumerate(columns.split(", "), start=1)
)

LOAD_DIM_TIME_WITHOUT_NEW_IDS = f"""
WITH {DATED_UPLOADS}
SELECT *, false AS is_new FROM dim_time
UNION ALL SELECT NULL, date, month(date), monthname(date), quarter(date), year(date), true
FROM (SELECT snapshot_date AS date FROM dated WHERE date_error IS NULL EXCEPT SELECT date FROM dim_time)"""

LOAD_DIM_LOCATION_WITHOUT_NEW_IDS = f"""
WITH {KEYED_STAGING}
SELECT *, false AS is_new FROM dim_location
UNION ALL SELECT NULL, *, true FROM (SELECT {LOCATION_KEY} FROM keyed WHERE {HAS_LOCATION_KEY} EXCEPT SELECT {LOCATION_KEY} FROM dim_location)
"""

LOAD_DIM_FACTORY_WITHOUT_NEW_IDS = f"""
WITH {KEYED_STAGING}
SELECT * EXCLUDE (created_at), false AS is_new FROM dim_factory
UNION ALL SELECT NULL, factory_name, {ATTRIBUTES}, true
FROM keyed ANTI JOIN dim_factory USING (factory_name) WHERE factory_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY factory_name ORDER BY staging_id) = 1"""

LOAD_DIM_PRODUCT_WITHOUT_NEW_IDS = f"""
WITH {KEYED_STAGING}
SELECT *, false AS is_new FROM dim_product
UNION ALL SELECT NULL, *, true
FROM (SELECT product_type FROM keyed WHERE product_type IS NOT NULL EXCEPT SELECT product_type FROM dim_product)"""

STAGE_REPORT_ROWS_WITHOUT_NEW_IDS = f"""
WITH {VALIDATED_REPORTS}
SELECT staging_id, NULL::BIGINT AS upload_id, NULL::BIGINT AS row_no, {FIELDS} FROM staging_rows
UNION ALL SELECT NULL, * FROM conformed_rows
WHERE upload_id NOT IN (SELECT upload_id FROM findings WHERE problem = 'out_of_range')"""

INCOMING_STAGED_FACTS = f"""{KEYED_STAGING},
storable AS (
    SELECT NOT EXISTS (
        FROM keyed WHERE length(product_type) > 100 OR {HAS_LOCATION_KEY} AND (
            length(address) > 255 OR greatest(length(city), length(state), length(country)) > 100
            OR greatest(length(postal_code), length(region)) > 50)
    ) AND NOT EXISTS (
        FROM staged_facts WHERE {render_per_column(MEASURES, "# NOT BETWEEN -2147483648 AND 2147483647", " OR ")}
    ) AS accepted
),
offers AS (SELECT DATE '2025-12-01' AS date, {NATURAL_KEYS}, {MEASURES} FROM staged_facts WHERE (FROM storable))"""


def _build_upsert_cte(
    fact_table: str = "fact_labor_metrics", dim_prefix: str = "dim"
) -> str:
    """Build the ``upserted`` CTE: merge ``offers`` into the facts and join natural keys from the ``dim_prefix`` tables."""
    return f"""
located AS (
    SELECT o.*, {render_per_column(GRAIN, "min(#) AS #")}
    FROM offers o LEFT JOIN dim_time USING (date) LEFT JOIN {dim_prefix}_location USING ({LOCATION_KEY})
    LEFT JOIN {dim_prefix}_factory USING (factory_name) LEFT JOIN {dim_prefix}_product USING (product_type) GROUP BY ALL
),
replaced AS (
    SELECT fact_id, {GRAIN}, {render_per_column(MEASURES, "if(n.date IS NULL, o.#, n.#) AS #")}
    FROM {fact_table} o LEFT JOIN located n USING ({GRAIN})
),
upserted AS (
    SELECT fact_id, false AS is_new, date, {NATURAL_KEYS}, {MEASURES}
    FROM replaced LEFT JOIN dim_time USING (time_id) LEFT JOIN {dim_prefix}_location USING (location_id)
    LEFT JOIN {dim_prefix}_factory USING (factory_id) LEFT JOIN {dim_prefix}_product USING (product_id)
    UNION ALL SELECT NULL, true, date, {NATURAL_KEYS}, {MEASURES} FROM located ANTI JOIN {fact_table} USING ({GRAIN})
)"""


PROCESS_IMPORT_WITHOUT_NEW_IDS = (
    f"WITH {INCOMING_STAGED_FACTS}, {_build_upsert_cte()} SELECT * FROM upserted"
)

INGEST_REPORTS_WITHOUT_NEW_IDS = f"""
WITH {ACCEPTED_FACTS}, offers AS (SELECT date, {NATURAL_KEYS}, {MEASURES} FROM latest_facts), {_build_upsert_cte()}
SELECT * FROM upserted"""

PROCESS_IMPORT_RESTART = f"""
WITH {INCOMING_STAGED_FACTS}, {_build_upsert_cte()},
loaded(table_name, rows_before, rows_loaded) AS (VALUES
    ('staging_rows', (SELECT count(*) FROM staging_rows), 0),
    ('dim_time', (SELECT count(*) FROM dim_time),
        (SELECT count(*) + (count(*) FILTER (date = DATE '2025-12-01') = 0)::INT FROM dim_time)),
    ('dim_location', (SELECT count(*) FROM dim_location), (SELECT count(*) FROM ({LOAD_DIM_LOCATION_WITHOUT_NEW_IDS}))),
    ('dim_factory', (SELECT count(*) FROM dim_factory), (SELECT count(*) FROM ({LOAD_DIM_FACTORY_WITHOUT_NEW_IDS}))),
    ('dim_product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM ({LOAD_DIM_PRODUCT_WITHOUT_NEW_IDS})))
)
SELECT 'fact_labor_metrics' AS table_name, count(fact_id) AS rows_before, count(*) AS rows_after,
       {render_per_column(MEASURES, "coalesce(sum(#), 0)::BIGINT AS #")}
FROM upserted
UNION ALL SELECT table_name, rows_before, if((FROM storable), rows_loaded, rows_before), NULL, NULL, NULL, NULL
FROM loaded"""

MIGRATE_THEN_IMPORT = f"""
WITH {CANONICAL_FACTS}, {INCOMING_STAGED_FACTS},
clean_location AS (
    SELECT location_id, {CANONICAL_LOCATION_KEY} FROM dim_location WHERE location_id IN (SELECT canonical_id FROM location_map)
),
clean_factory AS (
    SELECT min(factory_id) AS factory_id, upper(trim(factory_name, ' ')) AS factory_name FROM dim_factory GROUP BY 2
),
clean_product AS (
    SELECT min(product_id) AS product_id, lower(trim(product_type, ' ')) AS product_type FROM dim_product GROUP BY 2
),
{_build_upsert_cte("canonical_facts", "clean")}
SELECT date, count(*) AS facts, {render_per_column(MEASURES, "sum(coalesce(#, 0))::BIGINT AS #")} FROM upserted GROUP BY date"""

LOAD_SNAPSHOT_RAW = """
SELECT staging_id, DATE '2025-12-01' AS date, factory_name, product_type, address, city,
       l.state, l.postal_code, l.country_region AS country, l.region, total_workers, line_workers,
       round(total_workers::DECIMAL(20, 0) * pct_female * 0.01)::BIGINT AS female_workers_count,
       round(total_workers::DECIMAL(20, 0) * pct_migrant * 0.01)::BIGINT AS migrant_workers_count
FROM staging_rows
JOIN (SELECT DISTINCT address, city, state, postal_code, country_region, region FROM staging_rows) l
USING (address, city)
WHERE factory_name IS NOT NULL AND product_type IS NOT NULL"""
