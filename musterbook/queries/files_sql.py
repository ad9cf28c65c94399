"""DuckDB SQL equivalents of the file ingestion queries.

The SQL cannot open workbooks, so it expects the decoded sheets as ``report_uploads`` and ``report_rows``.
"""

from musterbook.queries.shared_sql import ACCEPTED_FACTS, NATURAL_KEYS, MEASURES

FACTS_OF_DECODED_FILES = f"""
WITH {ACCEPTED_FACTS} SELECT date, {NATURAL_KEYS}, {MEASURES}, upload_id AS file_id FROM latest_facts"""

RECEIPTS_OF_DECODED_PAYLOADS = f"""
WITH {ACCEPTED_FACTS},
checked AS (
    SELECT *, CASE WHEN date_error IS NOT NULL THEN 'date_error'
                   WHEN upload_id IN (SELECT upload_id FROM findings) THEN 'bad_value' ELSE 'loaded' END AS status
    FROM dated
)
SELECT upload_id AS payload_id, status, if(status = 'loaded', snapshot_date, NULL) AS snapshot_date,
       (SELECT count(*) FROM report_rows WHERE upload_id = u.upload_id AND status = 'loaded') AS rows_inserted,
       (SELECT count(*) FROM accepted_facts WHERE upload_id = u.upload_id) AS facts_written,
       (SELECT count(*) FROM latest_facts WHERE upload_id = u.upload_id) AS facts_current,
       (SELECT coalesce(sum(total_workers), 0) FROM latest_facts WHERE upload_id = u.upload_id) AS current_workers
FROM checked u"""

ERRORS_OF_DECODED_UPLOADS = f"""
WITH {ACCEPTED_FACTS}
SELECT upload_id, row_no, field_name, problem, if(problem = 'sum_overflow', NULL, header) AS header,
       if(problem = 'sum_overflow', NULL, raw_value) AS raw_value
FROM findings LEFT JOIN winners USING (upload_id, row_no, field_name)
UNION ALL SELECT upload_id, NULL, NULL, date_error, NULL, NULL FROM dated WHERE date_error IS NOT NULL"""
