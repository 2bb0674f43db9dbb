"""Readers for the four raw input tables kept as Parquet (one file or folder per table).

Each reader passes the declared schema, so no inference job runs and only the
columns a query uses are read from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.schemas import CATALOG_SONGS_SCHEMA, CSV_EVENTS_SCHEMA, LOG_EVENTS_SCHEMA, LOG_LINES_SCHEMA

_SCHEMAS = {
    "catalog_songs": CATALOG_SONGS_SCHEMA,
    "log_events": LOG_EVENTS_SCHEMA,
    "csv_events": CSV_EVENTS_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def catalog_songs(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalog JSON record: source_file, record_no and the ten catalog fields."""
    return read_input(spark, root, "catalog_songs")


def log_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per activity-log line: source_file, line_no and the eighteen log fields."""
    return read_input(spark, root, "log_events")


def csv_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per CSV export data line: source_file, line_no and seventeen text fields."""
    return read_input(spark, root, "csv_events")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw JSON log line: source_file, line_no and the unparsed text."""
    return read_input(spark, root, "log_lines")
