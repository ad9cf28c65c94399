"""DuckDB SQL equivalents of the ``cleanup`` queries."""

from musterbook.queries.shared_sql import (
    CANONICAL_ATTRIBUTES,
    CANONICAL_FACTS,
    GRAIN,
    ID_MAPS,
    MEASURES,
    CANONICAL_LOCATION_KEY,
    render_per_column,
    build_merge_cte,
)

DEDUPE_FACTORIES = f"""
WITH {ID_MAPS}, {build_merge_cte("facts", "fact_labor_metrics", "factory_map", "factory_id")} SELECT * FROM facts"""

DEDUPE_LOCATIONS = f"""
WITH {ID_MAPS}, {build_merge_cte("facts", "fact_labor_metrics", "location_map", "location_id")} SELECT * FROM facts"""

DEDUPE_PRODUCTS = f"""
WITH {ID_MAPS}, {build_merge_cte("facts", "fact_labor_metrics", "product_map", "product_id")} SELECT * FROM facts"""

CANONICALIZE_WAREHOUSE = f"WITH {CANONICAL_FACTS} SELECT * FROM canonical_facts"

CANONICAL_FACTORIES = f"""
WITH {ID_MAPS}
SELECT factory_id, upper(trim(factory_name, ' ')) AS factory_name, {CANONICAL_ATTRIBUTES}, members
FROM dim_factory
JOIN (SELECT canonical_id AS factory_id, count(*) AS members FROM factory_map GROUP BY 1) USING (factory_id)"""

CANONICAL_LOCATIONS = f"""
WITH {ID_MAPS}
SELECT location_id, {CANONICAL_LOCATION_KEY}, members
FROM dim_location
JOIN (SELECT canonical_id AS location_id, count(*) AS members FROM location_map GROUP BY 1) USING (location_id)"""

ID_MAP_TEMPLATE = (
    " SELECT '#' AS dimension, #_id AS member_id, canonical_id FROM #_map "
)

CANONICAL_ID_MAP = f"WITH {ID_MAPS} {render_per_column('factory, location, product', ID_MAP_TEMPLATE, 'UNION ALL')}"

COLLISIONS_TEMPLATE = f"""
SELECT '#' AS dimension, s.fact_id AS source_fact_id, t.fact_id AS target_fact_id,
       {render_per_column(MEASURES, "(s.# IS NOT DISTINCT FROM t.#)", " AND ")} AS same_measures
FROM (
    SELECT f.* REPLACE (canonical_id AS #_id) FROM fact_labor_metrics f JOIN #_map USING (#_id)
    WHERE canonical_id <> f.#_id
) s JOIN fact_labor_metrics t ON {render_per_column(GRAIN, "(s.# IS NOT DISTINCT FROM t.#)", " AND ")}
QUALIFY row_number() OVER (PARTITION BY s.fact_id ORDER BY t.fact_id) = 1
"""

FIND_FACT_COLLISIONS = f"WITH {ID_MAPS} {render_per_column('factory, location, product', COLLISIONS_TEMPLATE, 'UNION ALL')}"
