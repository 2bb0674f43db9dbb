"""Jobs that store tables and then merge a new delivery into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.jobs.serving import EXTRACT_CTE, SERVING_ROWS_CTE
from playlake.jobs.sql_common import BATCH_EVENTS, PARSED_LINES, local_second
from playlake.plans import incremental, merges, pipelines
from playlake.session import work_dir
from playlake.sources import inputs

_FACT = "make_timestamp((ts // 1000) * 1000000) AS start_time, userId, level, song_id, artist_id, sessionId, location, userAgent"
_ALL_PLAYS = f"""{PARSED_LINES}, {BATCH_EVENTS},
old_plays AS (SELECT * FROM log_events WHERE page = 'NextSong'),
plays AS (SELECT * FROM old_plays UNION ALL BY NAME SELECT * FROM batch WHERE page = 'NextSong'),
old_pairs AS (SELECT p.*, c.song_id, c.artist_id FROM old_plays p JOIN catalog_songs c ON p.song = c.title AND p.artist = c.artist_name),
pairs AS (SELECT p.*, c.song_id, c.artist_id FROM plays p JOIN catalog_songs c ON p.song = c.title AND p.artist = c.artist_name)"""

WAREHOUSE_APPEND_NEW_LOGS_SQL = f"""
WITH {_ALL_PLAYS},
counts AS (
  SELECT 'songplays' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT {_FACT} FROM old_pairs)) AS before,
         (SELECT count(*) FROM (SELECT DISTINCT {_FACT} FROM pairs)) AS after
  UNION ALL SELECT 'users', (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM old_plays)),
         (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM plays))
  UNION ALL SELECT 'time', (SELECT count(DISTINCT ts // 86400000) FROM old_pairs), (SELECT count(DISTINCT ts // 86400000) FROM pairs))
SELECT table_name, before AS rows_before, after - before AS rows_added FROM counts"""


def warehouse_append_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse star, then stage a new log delivery as text and append it; rows before and added per table."""
    store = work_dir(spark, "warehouse_star")
    catalog = inputs.catalog_songs(spark, data_dir)
    pipelines.run_warehouse(spark, catalog, inputs.log_events(spark, data_dir), store)
    staging = f"{work_dir(spark, 'staging_events')}/new"
    incremental.store_valid(incremental.staged_lines(inputs.log_lines(spark, data_dir)), staging)
    return merges.append_warehouse(spark, store, pipelines.typed_events(spark.read.parquet(staging)), catalog)


_SECOND = local_second("ts")
_LAKE_FACT = "ts // 1000, userId, level, song_id, artist_id, sessionId, location, userAgent"
LAKE_MERGE_NEW_LOGS_SQL = f"""
WITH {_ALL_PLAYS},
seconds AS (SELECT start_time, min(age) AS age FROM (
    SELECT {_SECOND} AS start_time, 0 AS age FROM old_plays WHERE ts IS NOT NULL UNION ALL
    SELECT {_SECOND}, 1 FROM plays WHERE ts IS NOT NULL) GROUP BY 1),
facts AS (SELECT any_value({_SECOND}) AS start_time, min(age) AS age FROM (
    SELECT *, 0 AS age FROM old_pairs UNION ALL SELECT *, 1 FROM pairs) WHERE ts IS NOT NULL GROUP BY {_LAKE_FACT})
SELECT table_name, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       count(*) FILTER (WHERE age = 0) AS rows_before, count(*) AS rows_after
FROM (SELECT 'time' AS table_name, * FROM seconds UNION ALL SELECT 'songplays', * FROM facts) GROUP BY ALL
UNION ALL SELECT 'users', NULL, NULL, (SELECT count(*) FROM old_plays), (SELECT count(*) FROM plays)"""


def lake_merge_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lake datasets, then add a new log delivery to the months it belongs to; rows before and after by month."""
    store = work_dir(spark, "lake_star")
    catalog = inputs.catalog_songs(spark, data_dir)
    pipelines.run_lake(spark, catalog, inputs.log_events(spark, data_dir), store)
    landed = f"{work_dir(spark, 'new_logs')}/events"
    incremental.store_valid(incremental.parse_log_lines(inputs.log_lines(spark, data_dir)), landed)
    return merges.merge_lake(spark, store, spark.read.parquet(landed), catalog)


#: Exports from this file on are the new delivery.
NEW_EXPORTS_FROM = "event_data/2024-12-25"


def _written_sql(table: str, key: str) -> str:
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in key.split(", "))
    return f"""SELECT '{table}' AS table_name, artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId,
       song_title, userId, CASE WHEN EXISTS (SELECT 1 FROM stored o WHERE {same}) THEN 'replaced' ELSE 'inserted' END AS action
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC, line_no DESC) AS rn FROM delivery) n WHERE rn = 1"""


SERVING_MERGE_NEW_EXPORTS_SQL = f"""
WITH {EXTRACT_CTE}, {SERVING_ROWS_CTE},
stored AS (SELECT * FROM srows WHERE source_file < '{NEW_EXPORTS_FROM}'),
delivery AS (SELECT * FROM srows WHERE source_file >= '{NEW_EXPORTS_FROM}')
{_written_sql("plays_by_session", "sessionId, itemInSession")}
UNION ALL {_written_sql("plays_by_user_session", "userId, sessionId, itemInSession")}
UNION ALL {_written_sql("listeners_by_song", "song_title, userId")}"""


def serving_merge_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the serving tables from the earlier exports, then merge the later ones; the rows that were written."""
    store = work_dir(spark, "serving")
    database = f"serving_{store[-12:]}"
    exports = inputs.csv_events(spark, data_dir)
    merges.store_serving(spark, database, store, exports.where(F.col("source_file") < NEW_EXPORTS_FROM))
    return merges.merge_serving(spark, database, store, exports.where(F.col("source_file") >= NEW_EXPORTS_FROM))
