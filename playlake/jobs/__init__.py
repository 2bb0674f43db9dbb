"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the raw inputs it needs (``catalog_songs``, ``log_events``,
``csv_events``, ``log_lines`` as Parquet below the folder), builds one result
and returns it as a DataFrame.  Jobs that load tables also write them, into a
new folder below the session's shared checkpoint folder.  SQL constants beside
a job state the same result in plain SQL over the same input tables; the test
suite runs them in DuckDB and compares.
"""
