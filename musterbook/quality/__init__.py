"""Read-only data quality checks for data that a load would drop, double-count or accept despite errors."""
