"""DuckDB SQL equivalents of the ``reporting`` queries."""

from musterbook.queries.shared_sql import (
    ATTRIBUTES,
    ID_MAPS,
    MEASURES,
    LOCATION_KEY,
    STAR_JOINS,
    render_per_column,
)

DENORMALIZED_FACTS = f"""
labelled AS (
    SELECT fact_id, factory_id, location_id, date, {MEASURES}, product_type, brand,
           {render_per_column("country, region, factory_name, supplier_group", "upper(trim(#, ' ')) AS #")}
    FROM fact_labor_metrics {STAR_JOINS} WHERE date IS NOT NULL
)"""

MONTHLY_HEADCOUNTS = f"""{DENORMALIZED_FACTS},
headcounts AS (
    SELECT factory_name, date, sum(total_workers)::BIGINT AS total_workers FROM labelled
    WHERE factory_name IS NOT NULL AND total_workers IS NOT NULL AND day(date) = 1 GROUP BY ALL
)"""

MONTHLY_PRESENCE = f"""{DENORMALIZED_FACTS},
presence AS (
    SELECT *, dense_rank() OVER (ORDER BY month_start) AS turn
    FROM (SELECT DISTINCT factory_name, date_trunc('month', date)::DATE AS month_start FROM labelled)
    WHERE factory_name IS NOT NULL
)"""

EXPORT_LABOR_METRICS = f"""
SELECT fact_id, date, factory_name, {ATTRIBUTES}, product_type, {LOCATION_KEY}, {MEASURES}
FROM fact_labor_metrics {STAR_JOINS}"""

MONTHLY_HEADCOUNT_PANEL = f"""
WITH {ID_MAPS},
readings AS (
    SELECT l.canonical_id AS site, f.canonical_id AS maker, p.canonical_id AS good, date,
           {render_per_column(MEASURES, "sum(coalesce(#, 0))::BIGINT AS #")}
    FROM fact_labor_metrics JOIN dim_time USING (time_id) JOIN location_map l USING (location_id)
    JOIN factory_map f USING (factory_id) JOIN product_map p USING (product_id)
    WHERE total_workers IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT site, maker, good, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT site, maker, good, date_trunc('month', min(date)) AS earliest, max(date) AS latest
          FROM readings GROUP BY ALL)
)
SELECT site AS location_id, maker AS factory_id, good AS product_id, month_start, date AS source_date,
       date_diff('month', date, month_start)::INT AS months_carried, {MEASURES}
FROM months JOIN readings USING (site, maker, good) WHERE date <= last_day(month_start)
QUALIFY date = max(date) OVER (PARTITION BY site, maker, good, month_start)"""

WORKFORCE_BY_GEOGRAPHY = f"""
WITH {DENORMALIZED_FACTS},
sums AS (
    SELECT date, CASE grouping(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END AS level,
           region, country, count(*) AS facts, {render_per_column(MEASURES, "sum(coalesce(#, 0))::BIGINT AS #")}
    FROM labelled WHERE country IS NOT NULL GROUP BY date, ROLLUP (region, country)
)
SELECT *, if(total_workers > 0, female_workers_count / total_workers, NULL) AS female_share,
       if(total_workers > 0, migrant_workers_count / total_workers, NULL) AS migrant_share
FROM sums"""

WORKFORCE_BY_PRODUCT_BRAND = f"""
WITH {DENORMALIZED_FACTS},
products AS (SELECT *, lower(trim(unnest(string_split(product_type, ',')), ' ')) AS product FROM labelled),
pairs AS (
    SELECT DISTINCT fact_id, date, total_workers, line_workers, product,
           upper(trim(unnest(string_split(brand, ',')), ' ')) AS brand
    FROM products
)
SELECT date, product, brand, count(*) AS facts,
       {render_per_column("total_workers, line_workers", "sum(coalesce(#, 0))::BIGINT AS #")}
FROM pairs WHERE product <> '' AND brand <> '' GROUP BY ALL"""

QUARTERLY_HEADCOUNT = f"""
WITH {DENORMALIZED_FACTS},
headcounts AS (
    SELECT country, date, sum(coalesce(total_workers, 0))::BIGINT AS workers
    FROM labelled WHERE country IS NOT NULL AND day(date) = 1 GROUP BY ALL
)
SELECT country, year(date)::INT AS year, quarter(date)::INT AS quarter, count(*) AS snapshots,
       avg(workers) AS average_workers, max(workers) AS peak_workers, max(date) AS closing_date,
       arg_max(workers, date) AS closing_workers
FROM headcounts GROUP BY ALL"""

TOP_FACTORIES_BY_COUNTRY = f"""
WITH {DENORMALIZED_FACTS},
employers AS (
    SELECT date, country, factory_name, sum(total_workers)::BIGINT AS total_workers FROM labelled
    WHERE total_workers > 0 AND country IS NOT NULL AND factory_name IS NOT NULL GROUP BY ALL
)
SELECT date, country,
       (row_number() OVER (PARTITION BY date, country ORDER BY total_workers DESC, factory_name))::INT AS position,
       factory_name, total_workers, total_workers / sum(total_workers) OVER (PARTITION BY date, country) AS share
FROM employers QUALIFY position <= 10"""

SUPPLIER_CONCENTRATION = f"""
WITH {DENORMALIZED_FACTS},
shares AS (
    SELECT date, country, supplier_group, sum(total_workers) AS workers,
           workers / sum(workers) OVER (PARTITION BY date, country) AS share
    FROM labelled WHERE total_workers > 0 AND country IS NOT NULL AND supplier_group <> ''
    GROUP BY date, country, supplier_group
)
SELECT date, country, sum(workers)::BIGINT AS total_workers, count(*) AS supplier_groups,
       first(supplier_group ORDER BY workers DESC, supplier_group) AS top_group, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares GROUP BY ALL"""

FACTORY_HEADCOUNT_CHANGE = f"""
WITH {MONTHLY_HEADCOUNTS}
SELECT h.*, h.total_workers - m.total_workers AS month_change, h.total_workers - y.total_workers AS year_change
FROM headcounts h
LEFT JOIN headcounts m ON m.factory_name = h.factory_name AND m.date = h.date - INTERVAL 1 MONTH
LEFT JOIN headcounts y ON y.factory_name = h.factory_name AND y.date = h.date - INTERVAL 1 YEAR"""

FORECAST_FACTORY_HEADCOUNT = f"""
WITH {MONTHLY_HEADCOUNTS},
points AS (
    SELECT *, (max(date) OVER () + INTERVAL 1 MONTH)::DATE AS forecast_date,
           date_diff('month', forecast_date, date) AS x
    FROM headcounts
)
SELECT factory_name, count(*) AS snapshots, forecast_date, regr_intercept(total_workers, x) AS forecast_workers
FROM points GROUP BY ALL HAVING snapshots >= 6"""

FACTORY_ROSTER_CHURN = f"""
WITH {MONTHLY_PRESENCE},
counts AS (
    SELECT month_start, count(*) AS active, count(*) FILTER (earlier IS NULL) AS joined,
           count(*) FILTER (earlier = turn - 1) AS stayed, count(*) FILTER (earlier < turn - 1) AS returned
    FROM (SELECT *, lag(turn) OVER (PARTITION BY factory_name ORDER BY turn) AS earlier FROM presence) GROUP BY ALL
)
SELECT *, lag(active, 1, 0) OVER (ORDER BY month_start) - stayed AS departed FROM counts"""

FACTORY_REPORTING_SPELLS = f"""
WITH {MONTHLY_PRESENCE}
SELECT factory_name, min(month_start) AS first_month, max(month_start) AS last_month, count(*) AS months,
       max(turn) = (SELECT max(turn) FROM presence) AS is_current
FROM (SELECT *, turn - row_number() OVER (PARTITION BY factory_name ORDER BY turn) AS spell FROM presence)
GROUP BY factory_name, spell"""

# Names are one edit apart if they share the prefix and suffix around one substituted, inserted or deleted character.
SIMILAR_NAME_PAIRS = """
names AS (SELECT upper(trim(factory_name, ' ')) AS name, min(factory_id) AS id FROM dim_factory GROUP BY ALL),
places AS (SELECT *, unnest(range(length(name) + 1)) AS place FROM names),
patterns AS (
    SELECT id, name, left(name, place) AS head, substr(name, place + 1) AS tail FROM places
    UNION ALL SELECT id, name, left(name, place), substr(name, place + 2) FROM places WHERE place < length(name)
),
near AS (
    SELECT DISTINCT a.id AS left_id, b.id AS right_id, a.name AS left_name, b.name AS right_name
    FROM patterns a JOIN patterns b USING (head, tail) WHERE a.id < b.id
)"""

SIMILAR_FACTORY_NAMES = f"WITH {SIMILAR_NAME_PAIRS} SELECT * FROM near"

CONNECTED_COMPONENTS = """
lowest(node, root) USING KEY (node) AS (
    SELECT factory_id, factory_id FROM dim_factory
    UNION ALL
    SELECT b, min(changed.root) FROM lowest changed JOIN links ON changed.node = a
    JOIN recurring.lowest known ON known.node = b WHERE changed.root < known.root GROUP BY b
)"""

FACTORY_NAME_CLUSTERS = f"""
WITH RECURSIVE {SIMILAR_NAME_PAIRS},
links AS (
    SELECT left_id AS a, right_id AS b FROM near UNION ALL SELECT right_id, left_id FROM near
    UNION ALL SELECT id, factory_id FROM dim_factory JOIN names ON name = upper(trim(factory_name, ' '))
), {CONNECTED_COMPONENTS}
SELECT node AS factory_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size FROM lowest"""

SHARED_SITE_NETWORKS = f"""
WITH RECURSIVE tenancies AS (
    SELECT DISTINCT factory_id, location_id
    FROM fact_labor_metrics JOIN dim_factory USING (factory_id) JOIN dim_location USING (location_id)
),
links AS (SELECT DISTINCT x.factory_id AS a, y.factory_id AS b FROM tenancies x JOIN tenancies y USING (location_id)),
{CONNECTED_COMPONENTS},
sizes AS (
    SELECT root, count(DISTINCT node) AS factories, count(DISTINCT location_id) AS sites
    FROM lowest LEFT JOIN tenancies ON node = factory_id GROUP BY root
)
SELECT node AS factory_id, root AS network_id, factories, sites FROM lowest JOIN sizes USING (root)"""

# Exact baselines for the two approximate, sketch-based queries.
EXACT_MEMBER_COUNTS = f"""
WITH {DENORMALIZED_FACTS}
SELECT year, region, count(*) AS facts, count(DISTINCT factory_id) AS factories,
       count(DISTINCT location_id) AS locations
FROM (SELECT *, year(date) AS year FROM labelled WHERE region IS NOT NULL) GROUP BY CUBE (year, region)"""

SORTED_HEADCOUNTS = f"""
WITH {DENORMALIZED_FACTS}
SELECT year(date) AS year, country, list(total_workers ORDER BY total_workers) AS headcounts
FROM labelled WHERE country IS NOT NULL AND total_workers IS NOT NULL GROUP BY ALL"""
