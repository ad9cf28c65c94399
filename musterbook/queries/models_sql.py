"""DuckDB SQL for the parts of the ``models`` results that do not depend on model training."""

from musterbook.queries.shared_sql import MEASURES, REPORT_CELLS, render_per_column

FILLED_COLUMNS = f"""
WITH {REPORT_CELLS}
SELECT DISTINCT upload_id, header, field_name FROM report_cells LEFT JOIN header_fields USING (header)
WHERE header IS NOT NULL AND text IS NOT NULL"""

COMPONENT_MEASURES = "line_workers, female_workers_count, migrant_workers_count"

WORKFORCE_SHARES = f"""
SELECT upper(trim(factory_name, ' ')), {render_per_column(COMPONENT_MEASURES, "least(greatest(sum(#) / sum(total_workers), 0), 1)")}
FROM fact_labor_metrics JOIN dim_factory USING (factory_id)
WHERE total_workers > 0 AND {render_per_column(MEASURES, "# IS NOT NULL", " AND ")} GROUP BY 1"""
