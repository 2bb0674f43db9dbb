"""Jobs for raw log lines and for merging a new delivery into tables built from earlier logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.jobs.sql_common import (
    ARTISTS_FIRST,
    BATCH_EVENTS,
    MATCH_KEYS,
    PARSED_LINES,
    SONGS_FIRST,
)
from playlake.plans import incremental, star
from playlake.session import work_dir
from playlake.sources import inputs
from playlake.sources.sinks import write_parquet

log = logging.getLogger(__name__)

LOG_LINES_PARSE_SQL = f"WITH {PARSED_LINES} SELECT * FROM parsed_lines"


def log_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line, flagged valid or not, with the typed log fields."""
    return incremental.parse_log_lines(inputs.log_lines(spark, data_dir))


def log_lines_stage_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid raw lines staged through the ordered path list into all-text columns (length double).

    Invalid lines are written to a rejects folder beside the staging table and
    their number is reported in the log.
    """
    staged, rejected = incremental.stage_log_lines(inputs.log_lines(spark, data_dir))
    out = work_dir(spark, "staging_events")
    write_parquet(staged, f"{out}/staging_events")
    write_parquet(rejected, f"{out}/rejected")
    n_rejected = spark.read.parquet(f"{out}/rejected").count()
    log.warning("staging_events: %d lines rejected", n_rejected)
    return spark.read.parquet(f"{out}/staging_events")


# Users from log_events followed by the batch, in arrival order.
USERS_MERGE_NEW_LOGS_SQL = f"""
WITH {PARSED_LINES}, {BATCH_EVENTS},
allplays AS (
  SELECT 0 AS src, source_file, line_no, userId, firstName, lastName, gender, level FROM log_events
  WHERE page = 'NextSong'
  UNION ALL
  SELECT 1, source_file, line_no, userId, firstName, lastName, gender, level FROM batch WHERE page = 'NextSong'),
o AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY src, source_file, line_no) AS f,
                row_number() OVER (PARTITION BY userId ORDER BY src DESC, source_file DESC, line_no DESC) AS l
      FROM allplays)
SELECT a.userId AS user_id, a.firstName AS first_name, a.lastName AS last_name, a.gender, b.level
FROM o a JOIN o b ON a.userId = b.userId AND a.f = 1 AND b.l = 1"""


def users_merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users built from the loaded log, then the new delivery merged in; returns the merged table."""
    out = work_dir(spark, "users")
    write_parquet(star.users_upsert(inputs.log_events(spark, data_dir)), f"{out}/v0")
    batch = incremental.valid_log_events(inputs.log_lines(spark, data_dir))
    write_parquet(incremental.merge_users(spark.read.parquet(f"{out}/v0"), batch), f"{out}/v1")
    return spark.read.parquet(f"{out}/v1")


TIME_MERGE_NEW_LOGS_SQL = f"""
WITH {PARSED_LINES}, {BATCH_EVENTS},
t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM (
        SELECT ts, page FROM log_events UNION ALL SELECT ts, page FROM batch)
      WHERE page = 'NextSong' AND ts IS NOT NULL)
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, isodow(start_time) - 1 AS weekday
FROM t"""


def time_merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time table from the loaded log with the new delivery's unseen timestamps inserted."""
    out = work_dir(spark, "time")
    write_parquet(star.time_upsert(inputs.log_events(spark, data_dir)), f"{out}/v0")
    batch = incremental.valid_log_events(inputs.log_lines(spark, data_dir))
    write_parquet(incremental.merge_time(spark.read.parquet(f"{out}/v0"), batch), f"{out}/v1")
    return spark.read.parquet(f"{out}/v1")


SONGPLAYS_APPEND_NEW_LOGS_SQL = f"""
WITH {PARSED_LINES}, {BATCH_EVENTS},
n AS (SELECT count(*) AS n FROM log_events WHERE page = 'NextSong'),
plays AS (SELECT * FROM batch WHERE page = 'NextSong'),
{SONGS_FIRST}, {ARTISTS_FIRST}, {MATCH_KEYS},
fm AS (SELECT p.*, k.song_id, k.artist_id FROM plays p LEFT JOIN match_keys k
         ON p.song = k.title AND p.artist = k.name AND CAST(round(p.length) AS BIGINT) = k.duration)
SELECT (SELECT n FROM n) + row_number() OVER (ORDER BY make_timestamp(ts * 1000) NULLS FIRST, source_file, line_no)
         AS songplay_id,
       make_timestamp(ts * 1000) AS start_time, CAST(make_timestamp(ts * 1000) AS DATE) AS start_date,
       userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM fm"""


def songplays_append_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts for the new delivery's plays, appended to the stored fact table with ids continuing.

    Returns the appended rows as read back from the table.
    """
    path = work_dir(spark, "songplays")
    catalog = inputs.catalog_songs(spark, data_dir)
    write_parquet(star.songplays_upsert(inputs.log_events(spark, data_dir), catalog), path)
    stored_max = incremental.max_id(spark.read.parquet(path))
    batch = incremental.valid_log_events(inputs.log_lines(spark, data_dir))
    incremental.append_songplays(stored_max, batch, catalog).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("songplay_id") > F.lit(stored_max))
