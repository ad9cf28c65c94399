"""DuckDB SQL equivalents of the queries in ``steps``."""

from musterbook.queries.shared_sql import (
    ATTRIBUTES,
    CANONICAL_ATTRIBUTES,
    CONFORMED_ROWS,
    DATED_UPLOADS,
    FIELDS,
    HAS_LOCATION_KEY,
    ID_MAPS,
    IS_COMPLETE,
    KEYED_STAGING,
    NATURAL_KEYS,
    REPORT_CELLS,
    CANONICAL_LOCATION_KEY,
    LOCATION_KEY,
    STAGED_LOCATION_KEY,
    render_per_column,
)

RESOLVE_ALIASES = f"""
WITH {CONFORMED_ROWS}
SELECT upload_id, row_no, {render_per_column(FIELDS, "max(raw_value) FILTER (field_name = '#') AS #")}
FROM report_rows LEFT JOIN winners USING (upload_id, row_no) GROUP BY upload_id, row_no"""

NORMALIZE_HEADER = f"""
WITH {REPORT_CELLS}
SELECT header, count(*) AS cells, normalized FROM report_cells WHERE header IS NOT NULL GROUP BY ALL"""

CLEANED_VALUES_TEMPLATE = """
SELECT field_name, raw_value, count(*) AS cells, # AS value
FROM winners JOIN conformed_rows USING (upload_id, row_no) WHERE field_name = '#' GROUP BY ALL
"""
CASE_FOLDED_FIELDS = "factory_type, product_type, brand, event, supplier_group, address, state, country_region, region"

CLEAN_TEXT = f"WITH {CONFORMED_ROWS} {render_per_column('factory_name, postal_code', CLEANED_VALUES_TEMPLATE, 'UNION ALL')}"

FOLD_CASE = f"WITH {CONFORMED_ROWS} {render_per_column(CASE_FOLDED_FIELDS, CLEANED_VALUES_TEMPLATE, 'UNION ALL')}"

FIRST_SEGMENT = (
    f"WITH {CONFORMED_ROWS} {render_per_column('city', CLEANED_VALUES_TEMPLATE)}"
)

PARSE_INT_LENIENT = f"WITH {CONFORMED_ROWS} {render_per_column('total_workers, line_workers', CLEANED_VALUES_TEMPLATE, 'UNION ALL')}"

PARSE_PERCENT = f"WITH {CONFORMED_ROWS} {render_per_column('pct_female, pct_migrant', CLEANED_VALUES_TEMPLATE, 'UNION ALL')}"

REPORT_DATE_FROM_BANNER = f"""
WITH {DATED_UPLOADS} SELECT banner, count(*) AS uploads, report_date FROM dated GROUP BY ALL"""

VALIDATE_SNAPSHOT_DATE = f"""
WITH {DATED_UPLOADS}
SELECT upload_id, time_date,
       if(request_error IS NULL, coalesce(try_cast(requested AS DATE), received_at::DATE), NULL) AS date,
       request_error AS error
FROM phrases"""

CALENDAR_ATTRIBUTES = f"""
WITH {DATED_UPLOADS}
SELECT upload_id, snapshot_date AS date, month(date)::INT AS month, monthname(date) AS month_name,
       quarter(date)::INT AS quarter, year(date)::INT AS year
FROM dated"""

LOOKUP_TIME_KEY = f"""
WITH {DATED_UPLOADS}
SELECT upload_id, snapshot_date AS date, min(time_id) AS time_id
FROM dated LEFT JOIN dim_time ON snapshot_date = dim_time.date GROUP BY ALL"""

PCT_TO_HEADCOUNT = """
SELECT staging_id, total_workers, coalesce(total_workers::DECIMAL(20, 0) * pct_female * 0.01, 0) AS female_workers,
       coalesce(total_workers::DECIMAL(20, 0) * pct_migrant * 0.01, 0) AS migrant_workers
FROM staging_rows"""

CANONICALIZE_KEYS = f"WITH {KEYED_STAGING} SELECT staging_id, {NATURAL_KEYS} FROM keyed"

REQUIRE_COMPLETE = f"SELECT * FROM staging_rows WHERE {IS_COMPLETE}"

DISTINCT_MEMBERS = f"WITH {KEYED_STAGING} SELECT DISTINCT {LOCATION_KEY} FROM keyed WHERE {HAS_LOCATION_KEY}"

NEW_MEMBERS = f"""
WITH {KEYED_STAGING}
SELECT factory_name, {ATTRIBUTES} FROM keyed ANTI JOIN dim_factory USING (factory_name) WHERE factory_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY factory_name ORDER BY staging_id) = 1"""

REMAP_FACT_KEYS = f"""
WITH {ID_MAPS}
SELECT f.* REPLACE (coalesce(canonical_id, f.factory_id) AS factory_id),
       coalesce(canonical_id <> f.factory_id, false) AS moved
FROM fact_labor_metrics f LEFT JOIN factory_map USING (factory_id)"""

DROP_DUPLICATE_MEMBERS = f"""
WITH {ID_MAPS} SELECT * FROM dim_location WHERE location_id IN (SELECT canonical_id FROM location_map)"""

CANONICALIZE_ATTRIBUTES = f"""
SELECT factory_id, upper(trim(factory_name, ' ')) AS factory_name, {CANONICAL_ATTRIBUTES} FROM dim_factory"""

CHECK_UNIQUE = f"""
SELECT {LOCATION_KEY}, count(*) AS copies, min(location_id) AS first_id
FROM (SELECT location_id, {CANONICAL_LOCATION_KEY} FROM dim_location) GROUP BY ALL HAVING copies > 1"""

CHECK_NOT_NULL = f"SELECT staging_id, {STAGED_LOCATION_KEY} FROM staging_rows WHERE {render_per_column(STAGED_LOCATION_KEY, '# IS NULL', ' OR ')}"

CHECK_DOMAINS = f"""
WITH {KEYED_STAGING}
SELECT staging_id, column_name, length(text)::INT AS length, max_length,
       column_name = 'product_type' OR {HAS_LOCATION_KEY} AS refuses_load
FROM keyed, (VALUES ('product_type', product_type, 100), ('address', address, 255), ('city', city, 100),
    ('state', state, 100), ('postal_code', postal_code, 50), ('country', country, 100), ('region', region, 50)
) v(column_name, text, max_length)
WHERE length(text) > max_length"""
