"""DuckDB SQL equivalents of the queries in ``staging``."""

from musterbook.queries.shared_sql import (
    ATTRIBUTES,
    CANONICAL_ATTRIBUTES,
    FIELDS,
    HAS_KEYS,
    HAS_LOCATION_KEY,
    IS_COMPLETE,
    KEYED_STAGING,
    NATURAL_KEYS,
    MEASURES,
    LOCATION_KEY,
    STAGED_LOCATION_KEY,
    STAR_JOINS,
    render_per_column,
)

AGGREGATE_STAGED_FACTS = f"WITH {KEYED_STAGING} SELECT * FROM staged_facts"

LOOKUP_DIMENSION_KEYS = f"""
WITH {KEYED_STAGING}
SELECT staging_id, (SELECT min(time_id) FROM dim_time WHERE date = DATE '2025-12-01') AS time_id,
       min(location_id) AS location_id, min(factory_id) AS factory_id, min(product_id) AS product_id
FROM keyed LEFT JOIN dim_location USING ({LOCATION_KEY}) LEFT JOIN dim_factory USING (factory_name)
LEFT JOIN dim_product USING (product_type)
WHERE {HAS_KEYS} GROUP BY staging_id"""

LOOKUP_PARTIAL_LOCATION = """
SELECT staging_id, location_id, count(*) OVER (PARTITION BY staging_id) AS matches,
       coalesce(s.state = l.state AND s.postal_code = l.postal_code AND s.country_region = l.country
                AND s.region = l.region, false) AS same_location
FROM staging_rows s JOIN dim_location l USING (address, city)"""

PREVIEW_FACT_UPSERT = f"""
WITH {KEYED_STAGING},
stored AS (
    SELECT * FROM fact_labor_metrics {STAR_JOINS} WHERE date = DATE '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY {NATURAL_KEYS} ORDER BY fact_id) = 1
)
SELECT {NATURAL_KEYS},
       CASE WHEN fact_id IS NULL THEN 'insert'
            WHEN {render_per_column(MEASURES, "(n.# IS DISTINCT FROM o.#)", " OR ")} THEN 'update' ELSE 'unchanged' END AS action,
       fact_id, {render_per_column(MEASURES, "n.#")}, {render_per_column(MEASURES, "o.# AS old_#")}
FROM staged_facts n LEFT JOIN stored o USING ({NATURAL_KEYS})"""

CHECK_REQUIRED_FIELDS = f"""
WITH {KEYED_STAGING}
SELECT staging_id,
       replace(concat_ws(',', {render_per_column(NATURAL_KEYS, "if(# IS NULL, '#', NULL)")}), 'country', 'country_region') AS missing_fields,
       factory_name IS NOT NULL AS gives_factory, product_type IS NOT NULL AS gives_product,
       {HAS_LOCATION_KEY} AS gives_location, total_workers
FROM keyed WHERE NOT ({HAS_KEYS})"""

CHECK_UNIQUE_KEYS = f"""
SELECT 'factory_name' AS unique_key, min(staging_id) AS first_staging_id, factory_name,
       count(DISTINCT [{ATTRIBUTES}]) AS copies
FROM staging_rows WHERE factory_name IS NOT NULL GROUP BY factory_name HAVING copies > 1
UNION ALL
SELECT 'fact_grain', min(staging_id), factory_name, count(*)
FROM staging_rows WHERE {render_per_column(f"factory_name, product_type, {STAGED_LOCATION_KEY}", "# IS NOT NULL", " AND ")}
GROUP BY factory_name, product_type, {STAGED_LOCATION_KEY} HAVING count(*) > 1"""

REPEATED_STAGING_ROWS = f"""
SELECT staging_id, min(staging_id) OVER alike AS first_staging_id, count(*) OVER alike AS copies, total_workers
FROM staging_rows WINDOW alike AS (PARTITION BY {FIELDS}) QUALIFY staging_id <> first_staging_id"""

RECONCILE_STAGED_TOTALS = f"""
SELECT upper(trim(coalesce(country_region, ''), ' ')) AS country,
       count(*) AS staged_rows, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS dropped_rows,
       sum(workers)::BIGINT AS staged_workers, sum(if(kept, workers, 0))::BIGINT AS kept_workers,
       sum(if(kept, 0, workers))::BIGINT AS dropped_workers
FROM (SELECT country_region, coalesce(total_workers, 0) AS workers, {IS_COMPLETE} AS kept FROM staging_rows)
GROUP BY ALL"""

FREQUENT_STAGED_KEYS = """
WITH counts AS (
    SELECT field_name, upper(trim(raw, ' ')) AS value, count(*) AS estimated_rows
    FROM staging_rows UNPIVOT (raw FOR field_name IN (factory_name, supplier_group, product_type, city, country_region))
    WHERE trim(raw, ' ') <> '' GROUP BY ALL
)
SELECT *, (sum(estimated_rows) OVER (PARTITION BY field_name))::BIGINT AS field_rows
FROM counts QUALIFY estimated_rows * 100 >= field_rows"""

FIRST_FACTORY_ATTRIBUTES = f"""
WITH {KEYED_STAGING}
SELECT factory_name, staging_id, {ATTRIBUTES}, attribute_sets
FROM keyed JOIN (
    SELECT min(staging_id) AS staging_id, count(DISTINCT [{ATTRIBUTES}]) AS attribute_sets
    FROM keyed WHERE factory_name IS NOT NULL GROUP BY factory_name
) USING (staging_id)"""

STALE_FACTORY_ATTRIBUTES = f"""
WITH {KEYED_STAGING},
newest AS (SELECT * FROM keyed QUALIFY staging_id = max(staging_id) OVER (PARTITION BY factory_name)),
stored AS (SELECT factory_id, factory_name, {CANONICAL_ATTRIBUTES} FROM dim_factory)
SELECT factory_id, attribute, stored_value, staged_value, staging_id
FROM stored o JOIN newest n USING (factory_name),
     (VALUES {render_per_column(ATTRIBUTES, "('#', o.#, n.#)")}) v(attribute, stored_value, staged_value)
WHERE stored_value IS DISTINCT FROM staged_value"""

RULE_VERSION_IMPACT = f"""
WITH {KEYED_STAGING},
versions AS (
    SELECT version::INT AS rule_version, k.postal_code,
           if(version >= 2, k.factory_name, nullif(trim(s.factory_name, ' '), '')) AS factory_name,
           {render_per_column("address, city, state", "if(version >= 3, k.#, nullif(trim(s.#, ' '), '')) AS #")},
           if(version >= 3, k.country, nullif(trim(s.country_region, ' '), '')) AS country,
           {render_per_column("region, product_type", "if(version >= 4, k.#, nullif(trim(s.#, ' '), '')) AS #")}
    FROM range(1, 5) r(version) LEFT JOIN (staging_rows s JOIN keyed k USING (staging_id)) ON true
)
SELECT rule_version, count(DISTINCT factory_name) AS factories,
       count(DISTINCT [{LOCATION_KEY}]) FILTER ({HAS_LOCATION_KEY}) AS locations, count(DISTINCT product_type) AS products,
       count(DISTINCT [{NATURAL_KEYS}]) FILTER ({HAS_KEYS}) AS facts
FROM versions GROUP BY rule_version"""
