"""Column lists and common table expressions (CTEs) shared by the DuckDB queries."""

WHITESPACE = r"[\x09-\x0D\x{FEFF}\p{Z}]"
OUTER_WHITESPACE = f"^{WHITESPACE}+|{WHITESPACE}+$"

LOCATION_KEY = "address, city, state, postal_code, country, region"
NATURAL_KEYS = f"factory_name, product_type, {LOCATION_KEY}"
STAGED_LOCATION_KEY = "address, city, state, postal_code, country_region, region"
GRAIN = "time_id, location_id, factory_id, product_id"
MEASURES = "total_workers, line_workers, female_workers_count, migrant_workers_count"
ATTRIBUTES = "factory_type, supplier_group, brand, event"
FIELDS = (
    f"factory_name, factory_type, product_type, brand, event, supplier_group, {STAGED_LOCATION_KEY}, "
    "total_workers, line_workers, pct_female, pct_migrant"
)


def render_per_column(columns: str, template: str, separator: str = ", ") -> str:
    """Render ``template`` for each column, replacing ``#`` with its name, and join with ``separator``."""
    return separator.join(
        template.replace("#", column) for column in columns.split(", ")
    )


HAS_LOCATION_KEY = render_per_column(LOCATION_KEY, "# IS NOT NULL", " AND ")
HAS_KEYS = render_per_column(NATURAL_KEYS, "# IS NOT NULL", " AND ")
IS_COMPLETE = render_per_column(
    f"factory_name, product_type, {STAGED_LOCATION_KEY}",
    "trim(coalesce(#, ''), ' ') <> ''",
    " AND ",
)

CANONICAL_ATTRIBUTES = """
    nullif(upper(trim(factory_type, ' ')), '') AS factory_type,
    nullif(upper(trim(supplier_group, ' ')), '') AS supplier_group,
    nullif(upper(trim(brand, ' ')), '') AS brand,
    nullif(lower(trim(event, ' ')), '') AS event"""

CANONICAL_KEYS = """
    nullif(upper(trim(factory_name, ' ')), '') AS factory_name,
    nullif(lower(trim(product_type, ' ')), '') AS product_type,
    nullif(lower(trim(address, ' ')), '') AS address,
    CASE WHEN trim(city, ' ') <> '' THEN upper(trim(split_part(city, '/', 1), ' ')) END AS city,
    nullif(lower(trim(state, ' ')), '') AS state,
    nullif(trim(postal_code, ' '), '') AS postal_code,
    nullif(upper(trim(country_region, ' ')), '') AS country,
    nullif(upper(trim(region, ' ')), '') AS region"""

CANONICAL_LOCATION_KEY = """
    lower(trim(address, ' ')) AS address, upper(trim(split_part(city, '/', 1), ' ')) AS city,
    lower(trim(state, ' ')) AS state, postal_code, upper(trim(country, ' ')) AS country,
    upper(trim(region, ' ')) AS region"""

SUMMED_MEASURES = """
    sum(total_workers)::BIGINT AS total_workers,
    sum(line_workers)::BIGINT AS line_workers,
    round(sum(coalesce(total_workers::DECIMAL(20, 0) * pct_female * 0.01, 0)))::BIGINT AS female_workers_count,
    round(sum(coalesce(total_workers::DECIMAL(20, 0) * pct_migrant * 0.01, 0)))::BIGINT AS migrant_workers_count"""

KEYED_STAGING = f"""
keyed AS (
    SELECT staging_id, {CANONICAL_KEYS}, {CANONICAL_ATTRIBUTES},
           total_workers, line_workers, pct_female, pct_migrant
    FROM staging_rows
),
staged_facts AS (
    SELECT {NATURAL_KEYS}, count(*) AS staged_rows, {SUMMED_MEASURES} FROM keyed WHERE {HAS_KEYS} GROUP BY {NATURAL_KEYS}
)"""

STAR_JOINS = """
    LEFT JOIN dim_time USING (time_id) LEFT JOIN dim_location USING (location_id)
    LEFT JOIN dim_factory USING (factory_id) LEFT JOIN dim_product USING (product_id)"""

DATED_UPLOADS = f"""
phrases AS (
    SELECT *, nullif(regexp_replace(time_date, '{OUTER_WHITESPACE}', '', 'g'), '') AS requested,
           regexp_extract(regexp_replace(banner, '{WHITESPACE}+', ' ', 'g'),
                          '(?i)data as of ([a-z]+) ([0-9]{{4}})', ['word', 'yyyy']) AS phrase,
           list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                         lower(left(phrase['word'], 3))) AS banner_month,
           CASE WHEN NOT regexp_full_match(requested, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'bad_format'
                WHEN requested IS NULL THEN NULL
                WHEN requested LIKE '0000%' OR try_cast(requested AS DATE) IS NULL THEN 'bad_date'
           END AS request_error
    FROM report_uploads
),
dated AS (
    SELECT *,
           CASE WHEN banner_month IS NOT NULL THEN 'report_header'
                WHEN requested IS NOT NULL THEN 'request' ELSE 'fallback_now' END AS date_source,
           CASE WHEN banner_month IS NULL THEN request_error
                WHEN phrase.yyyy = '0000' THEN 'bad_date' END AS date_error,
           make_date(nullif(try_cast(phrase.yyyy AS INT), 0), banner_month, 1) AS report_date,
           CASE WHEN date_error IS NULL
                THEN coalesce(report_date, try_cast(requested AS DATE), received_at::DATE) END AS snapshot_date
    FROM phrases
)"""

REPORT_CELLS = f"""
unfolded AS (
    SELECT upload_id, row_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM report_rows
),
report_cells AS (
    SELECT upload_id, row_no, place, cell.header AS header, cell.value AS raw_value,
           regexp_replace(lower(cell.header), '[^a-z0-9]', '', 'g') AS normalized,
           nullif(regexp_replace(cell.value, '{OUTER_WHITESPACE}', '', 'g'), '') AS text
    FROM unfolded
),
alias_matches AS (
    SELECT h.header, a.field_name, a.alias_id, kind AS match_kind
    FROM (SELECT DISTINCT header, normalized FROM report_cells) h
    JOIN header_aliases a ON h.normalized = regexp_replace(lower(a.header), '[^a-z0-9]', '', 'g')
    JOIN (VALUES ('exact'), ('normalized')) kinds(kind) ON kind = 'normalized' OR h.header = a.header
),
header_fields AS (
    SELECT * FROM alias_matches QUALIFY row_number() OVER (PARTITION BY header ORDER BY match_kind, alias_id) = 1
)"""

INTEGER_TEMPLATE = (
    f"nullif(regexp_extract(replace(#, ',', ''), '^{WHITESPACE}*([+-]?[0-9]+)', 1), '')"
)
DECIMAL_TEMPLATE = (
    "nullif(regexp_extract(translate(#, ',%', ''), "
    f"'^{WHITESPACE}*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), '')"
)

CONFORMED_ROWS = f"""{REPORT_CELLS},
rightmost AS (
    SELECT * FROM report_cells JOIN alias_matches USING (header)
    QUALIFY row_number() OVER (PARTITION BY upload_id, row_no, match_kind, alias_id ORDER BY place DESC) = 1
),
winners AS (
    SELECT * FROM rightmost WHERE text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id, row_no, field_name ORDER BY match_kind, alias_id) = 1
),
texts AS (
    SELECT upload_id, row_no, {render_per_column(FIELDS, "max(text) FILTER (field_name = '#') AS #")}
    FROM report_rows LEFT JOIN winners USING (upload_id, row_no) GROUP BY upload_id, row_no
),
numbers AS (
    SELECT *, {render_per_column("total_workers, line_workers", f"{INTEGER_TEMPLATE} AS #_text")},
           {render_per_column("pct_female, pct_migrant", f"{DECIMAL_TEMPLATE} AS #_text")}
    FROM texts
),
conformed AS (
    SELECT upload_id, row_no, factory_name, upper(factory_type) AS factory_type,
           lower(product_type) AS product_type, upper(brand) AS brand, lower(event) AS event,
           upper(supplier_group) AS supplier_group, lower(address) AS address,
           nullif(upper(regexp_replace(split_part(city, '/', 1), '{OUTER_WHITESPACE}', '', 'g')), '') AS city,
           lower(state) AS state, postal_code, upper(country_region) AS country_region, upper(region) AS region,
           {render_per_column("total_workers, line_workers", "try_cast(#_text AS INT) AS #")},
           {render_per_column("pct_female, pct_migrant", "try_cast(try_cast(#_text AS DECIMAL(38, 20)) AS DECIMAL(9, 2)) AS #")}
    FROM numbers
),
conformed_rows AS (
    SELECT * REPLACE ({render_per_column("pct_female, pct_migrant", "(CASE WHEN abs(#) < 1000 THEN # END)::DECIMAL(5, 2) AS #")})
    FROM conformed
)"""

OUT_OF_RANGE_TEMPLATE = """
    SELECT upload_id, row_no, '#' AS field_name, 'out_of_range' AS problem
    FROM numbers n JOIN conformed_rows c USING (upload_id, row_no) WHERE n.#_text IS NOT NULL AND c.# IS NULL"""
SUM_OVERFLOW_TEMPLATE = """
    SELECT upload_id, row_no, '#', 'sum_overflow' FROM report_facts WHERE # NOT BETWEEN -2147483648 AND 2147483647"""

VALIDATED_REPORTS = f"""{CONFORMED_ROWS},
report_keys AS (
    SELECT upload_id, row_no, {CANONICAL_KEYS}, total_workers, line_workers, pct_female, pct_migrant
    FROM conformed_rows
),
report_facts AS (
    SELECT upload_id, {NATURAL_KEYS}, min(row_no) AS row_no, {SUMMED_MEASURES}
    FROM report_keys WHERE {HAS_KEYS} GROUP BY upload_id, {NATURAL_KEYS}
),
findings AS (
    {render_per_column("total_workers, line_workers, pct_female, pct_migrant", OUT_OF_RANGE_TEMPLATE, " UNION ALL")}
    UNION ALL {render_per_column(MEASURES, SUM_OVERFLOW_TEMPLATE, " UNION ALL")}
    UNION ALL SELECT upload_id, row_no, 'product_type', 'too_long' FROM report_keys WHERE length(product_type) > 100
    UNION ALL SELECT upload_id, row_no, field, 'too_long'
    FROM report_keys, (VALUES ('address', address, 255), ('city', city, 100), ('state', state, 100),
        ('postal_code', postal_code, 50), ('country_region', country, 100), ('region', region, 50)) v(field, text, most)
    WHERE {HAS_LOCATION_KEY} AND length(text) > most
)"""

ACCEPTED_FACTS = f"""{VALIDATED_REPORTS}, {DATED_UPLOADS},
accepted_facts AS (
    SELECT report_facts.*, received_at, snapshot_date AS date FROM report_facts JOIN dated USING (upload_id)
    WHERE date_error IS NULL AND upload_id NOT IN (SELECT upload_id FROM findings)
),
latest_facts AS (
    SELECT * FROM accepted_facts
    QUALIFY row_number() OVER (PARTITION BY date, {NATURAL_KEYS} ORDER BY received_at DESC, upload_id DESC) = 1
)"""

LOCATION_DEDUPE_KEY = """lower(trim(address, ' ')), upper(trim(split_part(city, '/', 1), ' ')), lower(trim(state, ' ')),
    trim(postal_code, ' '), upper(trim(country, ' '))"""

ID_MAPS = f"""
factory_map AS (
    SELECT factory_id, min(factory_id) OVER (PARTITION BY upper(trim(factory_name, ' '))) AS canonical_id
    FROM dim_factory
),
cased_location_map AS (
    SELECT location_id, min(location_id) OVER (PARTITION BY {LOCATION_DEDUPE_KEY}, trim(region, ' ')) AS canonical_id
    FROM dim_location
),
location_map AS (
    SELECT location_id, min(location_id) OVER (PARTITION BY {LOCATION_DEDUPE_KEY}, upper(trim(region, ' '))) AS canonical_id
    FROM dim_location
),
product_map AS (
    SELECT product_id,
           CASE WHEN trim(product_type, ' ') <> ''
                THEN min(product_id) OVER (PARTITION BY lower(trim(product_type, ' ')))
                ELSE product_id END AS canonical_id
    FROM dim_product
)"""


def build_merge_cte(name: str, facts: str, id_map: str, key: str) -> str:
    """Build a CTE ``name`` that remaps ``key`` in ``facts`` to canonical ids and merges the resulting duplicates."""
    return f"""
{name}_moved AS (
    SELECT f.* REPLACE (coalesce(canonical_id, f.{key}) AS {key}), coalesce(canonical_id <> f.{key}, false) AS moved
    FROM {facts} f LEFT JOIN {id_map} USING ({key})
),
{name}_grouped AS (
    SELECT *, count(*) OVER grain > 1 AND bool_or(moved) OVER grain AS merges
    FROM {name}_moved WINDOW grain AS (PARTITION BY {GRAIN})
),
{name} AS (
    SELECT fact_id, {GRAIN}, {render_per_column(MEASURES, "if(merges, sum(coalesce(#, 0)) OVER grain, #)::BIGINT AS #")}
    FROM {name}_grouped WINDOW grain AS (PARTITION BY {GRAIN})
    QUALIFY NOT merges OR row_number() OVER (PARTITION BY {GRAIN} ORDER BY moved, fact_id) = 1
)"""


CANONICAL_FACTS = f"""{ID_MAPS},
{build_merge_cte("by_factory", "fact_labor_metrics", "factory_map", "factory_id")},
{build_merge_cte("by_location", "by_factory", "cased_location_map", "location_id")},
{build_merge_cte("by_product", "by_location", "product_map", "product_id")},
{build_merge_cte("canonical_facts", "by_product", "location_map", "location_id")}"""
