"""Jobs and reports, each exposed as a function that takes a Spark session and a dataset directory.

The dataset is never modified: jobs that write use a new warehouse in the shared scratch directory
and return the data read back from it. Each module has a ``*_sql`` counterpart that computes the
same results in DuckDB SQL as an independent check.
"""
