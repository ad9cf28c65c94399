"""Data sources and sinks: workbooks, JSON uploads, Parquet tables and the warehouse."""
