"""DuckDB SQL queries that reproduce the final output of the jobs in ``streams``."""

from musterbook.queries.shared_sql import (
    CONFORMED_ROWS,
    DATED_UPLOADS,
    IS_COMPLETE,
    KEYED_STAGING,
)

STREAM_CONFORM_ROWS = (
    f"WITH {CONFORMED_ROWS} SELECT *, {IS_COMPLETE} AS is_complete FROM conformed_rows"
)

STREAM_STAGED_FACTS = f"WITH {KEYED_STAGING} SELECT * FROM staged_facts"

STREAM_NEW_FACTORIES = f"""
WITH {KEYED_STAGING}
SELECT n.factory_name, min(factory_id) AS variant_of
FROM (SELECT factory_name FROM keyed WHERE factory_name IS NOT NULL EXCEPT SELECT factory_name FROM dim_factory) n
LEFT JOIN dim_factory f ON n.factory_name = upper(trim(f.factory_name, ' ')) GROUP BY ALL"""

STREAM_UPLOAD_MONITOR = f"""
WITH {DATED_UPLOADS}
SELECT received_at::DATE AS received_day, date_source, count(*) AS uploads, count(date_error) AS date_errors,
       max(received_at::DATE - snapshot_date)::INT AS max_lag_days
FROM dated GROUP BY ALL"""
