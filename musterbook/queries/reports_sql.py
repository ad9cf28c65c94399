"""DuckDB SQL equivalents of the queries in ``reports``."""

from musterbook.queries.shared_sql import (
    ACCEPTED_FACTS,
    ATTRIBUTES,
    VALIDATED_REPORTS,
    CONFORMED_ROWS,
    DATED_UPLOADS,
    DECIMAL_TEMPLATE,
    FIELDS,
    HAS_KEYS,
    INTEGER_TEMPLATE,
    NATURAL_KEYS,
    MEASURES,
    OUTER_WHITESPACE,
    REPORT_CELLS,
    CANONICAL_LOCATION_KEY,
    render_per_column,
)

RESOLVE_SNAPSHOT_DATES = f"""
WITH {DATED_UPLOADS}
SELECT upload_id, report_date, snapshot_date, date_source, date_error FROM dated"""

CONFORM_REPORT_ROWS = f"WITH {CONFORMED_ROWS} SELECT * FROM conformed_rows"

RESOLVE_HEADER_ALIASES = f"""
WITH {CONFORMED_ROWS}
SELECT upload_id, row_no, field_name, header, raw_value, match_kind FROM winners"""

CHECK_REPORT_LIMITS = f"WITH {VALIDATED_REPORTS} SELECT * FROM findings"

IMPORT_RECEIPTS = f"""
WITH {VALIDATED_REPORTS}, {DATED_UPLOADS},
sizes AS (SELECT upload_id, count(*) AS n, count(*) FILTER (NOT ({HAS_KEYS})) AS gaps FROM report_keys GROUP BY ALL),
errors AS (SELECT upload_id, count(*) AS bad, min(row_no) AS first_error_row FROM findings GROUP BY ALL)
SELECT upload_id, banner, report_date, snapshot_date, date_error, coalesce(n, 0) AS rows_read,
       coalesce(gaps, 0) AS incomplete_rows, coalesce(bad, 0) AS value_errors, first_error_row,
       date_error IS NULL AND bad IS NULL AS processed, if(processed, rows_read, 0) AS rows_inserted
FROM dated LEFT JOIN sizes USING (upload_id) LEFT JOIN errors USING (upload_id)"""

DETECT_HEADERS = f"""
WITH {REPORT_CELLS},
first_seen AS (
    SELECT * FROM report_cells WHERE header IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY upload_id, header ORDER BY row_no, place) = 1
)
SELECT upload_id, header, (row_number() OVER (PARTITION BY upload_id ORDER BY row_no, place))::INT AS position,
       field_name, coalesce(match_kind, 'none') AS match_kind
FROM first_seen LEFT JOIN header_fields USING (header)"""

HEADER_DRIFT = f"""
WITH {REPORT_CELLS},
usage AS (
    SELECT header, date_trunc('month', received_at)::DATE AS received_month,
           count(DISTINCT upload_id) AS uploads, count(text) AS filled_cells
    FROM report_cells JOIN report_uploads USING (upload_id) WHERE header IS NOT NULL GROUP BY ALL
)
SELECT header, received_month, field_name, uploads, filled_cells,
       received_month = min(received_month) OVER (PARTITION BY header) AS is_first_month
FROM usage LEFT JOIN header_fields USING (header)"""

FIELD_OUTCOME_TEMPLATE = """
    SELECT upload_id, '#' AS field_name, count(c.#) AS filled, count(*) FILTER (t.# IS NULL) AS missing,
           count(*) FILTER (t.# IS NOT NULL AND c.# IS NULL) AS lost
    FROM texts t JOIN conformed_rows c USING (upload_id, row_no) GROUP BY upload_id"""

FIELD_FILL_PROFILE = f"WITH {CONFORMED_ROWS} {render_per_column(FIELDS, FIELD_OUTCOME_TEMPLATE, ' UNION ALL')}"

PREVIEW_ROWS = f"""
WITH {CONFORMED_ROWS}
SELECT upload_id, row_no, (row_number() OVER (PARTITION BY upload_id ORDER BY row_no))::INT AS position,
       cells, {FIELDS}
FROM report_rows JOIN conformed_rows USING (upload_id, row_no) QUALIFY position <= 5"""

DUPLICATE_UPLOADS = """
WITH contents AS (
    SELECT upload_id, list(cells ORDER BY row_no) AS content, count(*) AS row_count FROM report_rows GROUP BY ALL
)
SELECT upload_id,
       first(upload_id) OVER (PARTITION BY banner, time_date, content ORDER BY received_at, upload_id)
           AS first_upload_id,
       row_count
FROM contents JOIN report_uploads USING (upload_id) QUALIFY upload_id <> first_upload_id"""

REPORT_RESTATEMENTS = f"""
WITH {ACCEPTED_FACTS},
successive AS (
    SELECT upload_id, row_no, date AS snapshot_date, factory_name, lag(upload_id) OVER fact AS previous_upload_id,
           {render_per_column(MEASURES, "#::INT AS #")}, {render_per_column(MEASURES, "(lag(#) OVER fact)::INT AS old_#")}
    FROM accepted_facts WINDOW fact AS (PARTITION BY date, {NATURAL_KEYS} ORDER BY received_at, upload_id)
)
SELECT * FROM successive
WHERE previous_upload_id IS NOT NULL AND ({render_per_column(MEASURES, "# IS DISTINCT FROM old_#", " OR ")})"""

FACTORY_ATTRIBUTE_HISTORY = f"""
WITH {CONFORMED_ROWS}, {DATED_UPLOADS},
described AS (
    SELECT upper(factory_name) AS name, snapshot_date, {ATTRIBUTES}
    FROM conformed_rows JOIN dated USING (upload_id) WHERE factory_name IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY name, snapshot_date ORDER BY received_at DESC, upload_id DESC, row_no DESC) = 1
),
changes AS (
    SELECT * FROM described WINDOW dates AS (PARTITION BY name ORDER BY snapshot_date)
    QUALIFY row_number() OVER dates = 1 OR {render_per_column(ATTRIBUTES, "(# IS DISTINCT FROM lag(#) OVER dates)", " OR ")}
)
SELECT name AS factory_name, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY name ORDER BY snapshot_date) AS valid_to, {ATTRIBUTES}
FROM changes"""

HEADCOUNT_AS_KNOWN = f"""
WITH {ACCEPTED_FACTS},
days AS (SELECT DISTINCT date, country, received_at::DATE AS known_on FROM accepted_facts),
known AS (
    SELECT *, min(received_at::DATE) OVER fact = known_on AS is_new
    FROM days JOIN accepted_facts USING (date, country) WHERE received_at::DATE <= known_on
    WINDOW fact AS (PARTITION BY known_on, date, {NATURAL_KEYS})
    QUALIFY row_number() OVER (PARTITION BY known_on, date, {NATURAL_KEYS} ORDER BY received_at DESC, upload_id DESC) = 1
)
SELECT date AS snapshot_date, country, known_on, count(*) AS facts, count(*) FILTER (is_new) AS new_facts,
       {render_per_column(MEASURES, "sum(coalesce(#, 0))::BIGINT AS #")}
FROM known GROUP BY date, country, known_on"""

TRACE_REPORT_ROWS = f"""
WITH {ACCEPTED_FACTS}
SELECT r.upload_id, r.row_no,
       CASE WHEN d.upload_id IS NULL THEN 'no_upload'
            WHEN date_error IS NOT NULL OR bad.upload_id IS NOT NULL THEN 'refused'
            WHEN w.upload_id IS NULL THEN 'incomplete'
            WHEN w.upload_id = r.upload_id THEN 'current' ELSE 'superseded' END AS outcome,
       snapshot_date, r.total_workers, if(outcome = 'refused', NULL, w.upload_id) AS winning_upload_id,
       if(outcome = 'refused', NULL, w.row_no) AS winning_row_no,
       if(outcome = 'refused', NULL, w.total_workers) AS fact_workers
FROM report_keys r LEFT JOIN dated d ON d.upload_id = r.upload_id
LEFT JOIN (SELECT DISTINCT upload_id FROM findings) bad ON bad.upload_id = r.upload_id
LEFT JOIN latest_facts w ON w.date = snapshot_date AND {render_per_column(NATURAL_KEYS, "w.# = r.#", " AND ")}"""

PERCENTAGES_TEMPLATE = """
    SELECT upload_id, '#' AS field_name, c.total_workers::DECIMAL(20, 0) AS total, c.# AS given,
           n.#_text::DECIMAL(18, 12) AS unrounded, unrounded BETWEEN 0 AND 1 AND NOT contains(n.#, '%') AS is_bare
    FROM conformed_rows c JOIN numbers n USING (upload_id, row_no) WHERE c.# IS NOT NULL"""

FRACTIONAL_PERCENTAGES = f"""
WITH {CONFORMED_ROWS}
SELECT upload_id, field_name, count(*) AS filled_rows,
       avg(is_bare::INT) FILTER (NOT (is_bare AND unrounded IN (0, 1))) AS fraction_share,
       round(coalesce(sum(total * given * 0.01), 0))::BIGINT AS people_as_read,
       round(coalesce(sum(if(is_bare, total * unrounded, total * given * 0.01)), 0))::BIGINT AS people_if_rescaled
FROM ({render_per_column("pct_female, pct_migrant", PERCENTAGES_TEMPLATE, " UNION ALL")})
GROUP BY upload_id, field_name HAVING fraction_share > 0.5"""

LOST_LEADING_ZEROS = f"""
WITH {CONFORMED_ROWS},
mentions AS (
    SELECT address, city, country_region AS country, postal_code, false AS is_stored FROM conformed_rows
    UNION ALL
    SELECT address, city, country, trim(postal_code, ' '), true FROM (SELECT {CANONICAL_LOCATION_KEY} FROM dim_location)
),
sites AS (
    SELECT address, city, country, postal_code, count(*) FILTER (NOT is_stored) AS report_rows,
           count(*) FILTER (is_stored) AS stored_sites
    FROM mentions WHERE regexp_full_match(postal_code, '[0-9]+') GROUP BY ALL
)
SELECT address, city, country, short.postal_code,
       arg_max(long.postal_code, length(long.postal_code)) AS full_postal_code, short.report_rows, short.stored_sites
FROM sites short JOIN sites long USING (address, city, country)
WHERE regexp_full_match(long.postal_code, '0+' || short.postal_code) GROUP BY ALL"""

RIVAL_COLUMNS = f"""
WITH {REPORT_CELLS},
headers AS (SELECT DISTINCT upload_id, header, field_name FROM report_cells LEFT JOIN header_fields USING (header)),
fed AS (
    SELECT h.upload_id, h.header, coalesce(h.field_name, o.field_name) AS field_name
    FROM headers h LEFT JOIN headers o
    ON o.upload_id = h.upload_id AND o.header = regexp_replace(h.header, '_[1-9][0-9]*$', '')
),
labelled AS (
    SELECT *, CASE WHEN field_name LIKE '%_workers' THEN try_cast({render_per_column("text", INTEGER_TEMPLATE)} AS INT)::VARCHAR
                   WHEN field_name LIKE 'pct_%' THEN try_cast({render_per_column("text", DECIMAL_TEMPLATE)} AS DECIMAL(5, 2))::VARCHAR
                   WHEN field_name = 'city' THEN upper(regexp_replace(split_part(text, '/', 1), '{OUTER_WHITESPACE}', ''))
                   WHEN field_name IN ('factory_name', 'postal_code') THEN text
                   ELSE upper(text) END AS reading
    FROM report_cells JOIN fed USING (upload_id, header) WHERE field_name IS NOT NULL
),
rivals AS (
    SELECT upload_id, field_name, count(DISTINCT header) AS headers FROM labelled GROUP BY ALL HAVING headers > 1
),
per_row AS (
    SELECT upload_id, field_name, row_no, count(text) AS filled,
           count(DISTINCT coalesce(reading, '')) FILTER (text IS NOT NULL) AS versions
    FROM labelled GROUP BY ALL
)
SELECT upload_id, field_name, headers, count(*) FILTER (filled > 1) AS contested_rows,
       count(*) FILTER (versions > 1) AS conflicting_rows
FROM rivals JOIN per_row USING (upload_id, field_name) GROUP BY ALL"""
