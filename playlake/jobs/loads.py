"""Jobs for the end-to-end loads and the table counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs.serving import EXTRACT_CTE
from playlake.jobs.sql_common import PLAYS, UPSERT_FACT_CTES, WAREHOUSE_FACT_CTES, local_second
from playlake.operators.filters import filter_plays
from playlake.operators.keyed import table_counts
from playlake.plans import pipelines, published, serving, star
from playlake.session import work_dir
from playlake.sources import inputs

log = logging.getLogger(__name__)


def _counts_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({q})"
                               for name, q in parts.items())


UPSERT_STAR_LOAD_SQL = f"""
WITH {UPSERT_FACT_CTES}
{_counts_sql({
    "songs": "SELECT DISTINCT song_id FROM catalog_songs",
    "artists": "SELECT DISTINCT artist_id FROM catalog_songs",
    "users": "SELECT DISTINCT userId FROM plays",
    "time": "SELECT DISTINCT ts FROM plays WHERE ts IS NOT NULL",
    "songplays": "SELECT * FROM songplays_upsert",
})}"""


def upsert_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upsert-profile star into new tables and report rows per table."""
    out = work_dir(spark, "upsert_star")
    return pipelines.run_upsert(spark, inputs.catalog_songs(spark, data_dir), inputs.log_events(spark, data_dir), out)


WAREHOUSE_STAR_LOAD_SQL = f"""
WITH {WAREHOUSE_FACT_CTES}
{_counts_sql({
    "staging_songs": "SELECT * FROM catalog_songs",
    "staging_events": "SELECT * FROM log_events",
    "songs": "SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs",
    "artists": "SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude "
               "FROM catalog_songs",
    "users": "SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays",
    "time": "SELECT DISTINCT start_date FROM songplays_warehouse WHERE start_date IS NOT NULL",
    "songplays": "SELECT * FROM songplays_warehouse",
})}"""


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the warehouse-profile star into new tables and report rows per table."""
    out = work_dir(spark, "warehouse_star")
    return pipelines.run_warehouse(spark, inputs.catalog_songs(spark, data_dir), inputs.log_events(spark, data_dir), out)


LAKE_STAR_LOAD_SQL = f"""
WITH {PLAYS},
pairs AS (SELECT p.*, c.song_id, c.artist_id FROM plays p JOIN catalog_songs c
          ON p.song = c.title AND p.artist = c.artist_name WHERE p.ts IS NOT NULL)
{_counts_sql({
    "songs": "SELECT * FROM catalog_songs",
    "artists": "SELECT DISTINCT artist_id FROM catalog_songs",
    "users": "SELECT * FROM plays",
    "time": f"SELECT DISTINCT {local_second('ts')} FROM plays WHERE ts IS NOT NULL",
    "songplays": "SELECT DISTINCT ts // 1000, userId, level, song_id, artist_id, sessionId, location, userAgent "
                 "FROM pairs",
})}"""


def lake_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five lake datasets into a new folder and report rows per dataset."""
    out = work_dir(spark, "lake_star")
    return pipelines.run_lake(spark, inputs.catalog_songs(spark, data_dir), inputs.log_events(spark, data_dir), out)


SERVING_TABLES_LOAD_SQL = f"""
WITH {EXTRACT_CTE}
{_counts_sql({
    "extract": "SELECT * FROM extract",
    "plays_by_session": "SELECT DISTINCT sessionId, itemInSession FROM extract",
    "plays_by_user_session": "SELECT DISTINCT userId, sessionId, itemInSession FROM extract",
    "listeners_by_song": "SELECT DISTINCT song, userId FROM extract",
})}"""


def serving_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quoted play extract and the three keyed serving tables; report rows per output."""
    out = work_dir(spark, "serving")
    return pipelines.run_serving(spark, inputs.csv_events(spark, data_dir), out)


STAR_TABLE_COUNTS_SQL = f"""
WITH {UPSERT_FACT_CTES}, {EXTRACT_CTE}
{_counts_sql({
    "songs": "SELECT DISTINCT song_id FROM catalog_songs",
    "artists": "SELECT DISTINCT artist_id FROM catalog_songs",
    "users": "SELECT DISTINCT userId FROM plays",
    "time": "SELECT DISTINCT ts FROM plays WHERE ts IS NOT NULL",
    "songplays": "SELECT * FROM plays",
    "extract": "SELECT * FROM extract",
})}"""


def star_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the upsert-profile star tables and of the play extract."""
    catalog, events = inputs.catalog_songs(spark, data_dir), inputs.log_events(spark, data_dir)
    return table_counts({
        "songs": star.songs_upsert(catalog),
        "artists": star.artists_upsert(catalog),
        "users": star.users_upsert(events),
        "time": star.time_upsert(events),
        "songplays": filter_plays(events),  # the lookup keeps one fact row per play
        "extract": serving.play_extract(inputs.csv_events(spark, data_dir)),
    })


# The analysts' report: plays of each artist by the listener's level and the weekday.  The highest dense rank is the number
# of distinct values; unlike two count(DISTINCT), ranks need each play only once.
STAR_REPORT = """
WITH heard AS (
  SELECT p.artist_id, u.level, t.weekday, s.duration,
         dense_rank() OVER (PARTITION BY p.artist_id, u.level, t.weekday ORDER BY p.user_id) AS listener,
         dense_rank() OVER (PARTITION BY p.artist_id, u.level, t.weekday ORDER BY p.song_id) AS song
  FROM SongPlays p
  JOIN Time t ON p.start_time = t.start_time
  JOIN Songs s ON p.song_id = s.song_id
  JOIN Users u ON p.user_id = u.user_id),
cells AS (
  SELECT artist_id, level, weekday, count(*) AS plays, CAST(max(listener) AS BIGINT) AS listeners,
         CAST(max(song) AS BIGINT) AS songs, sum(duration) AS seconds
  FROM heard GROUP BY artist_id, level, weekday)
SELECT c.artist_id, c.level, c.weekday, a.name, c.plays, c.listeners, c.songs, c.seconds
FROM cells c JOIN Artists a ON c.artist_id = a.artist_id"""

STAR_TABLES = ["songs", "artists", "users", "time", "songplays"]

STAR_SQL_REPORT_SQL = f"""
WITH {UPSERT_FACT_CTES},
last_level AS (SELECT userId, level AS user_level FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY source_file DESC, line_no DESC) AS rn FROM plays) WHERE rn = 1)
SELECT a.artist_id, u.user_level AS level, CAST(isodow(p.start_time) - 1 AS INTEGER) AS weekday, min(a.name) AS name, count(*) AS plays,
       count(DISTINCT p.user_id) AS listeners, count(DISTINCT p.song_id) AS songs, CAST(sum(s.duration) AS BIGINT) AS seconds
FROM songplays_upsert p JOIN songs_first s ON p.song_id = s.song_id JOIN artists_first a ON p.artist_id = a.artist_id
JOIN last_level u ON p.user_id = u.userId WHERE p.start_time IS NOT NULL GROUP BY ALL"""


def star_sql_report(spark: SparkSession, data_dir: str, query: str = STAR_REPORT) -> DataFrame:
    """Load and publish the upsert star, log a preview of each table, and run a SELECT text over the published names."""
    out = work_dir(spark, "upsert_star")
    database = f"star_{out[-12:]}"
    pipelines.run_upsert(spark, inputs.catalog_songs(spark, data_dir), inputs.log_events(spark, data_dir), out)
    published.publish_version(spark, database, "v1", {name: f"{out}/{name}" for name in STAR_TABLES})
    for name, rows in published.preview_published(spark, database, STAR_TABLES).items():
        log.info("%s: %s", name, rows)
    return published.query_published(spark, database, query)
