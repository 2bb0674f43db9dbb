"""Jobs for weekly charts, returning listeners, concurrent streams and repaired catalog matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs.sql_common import ARTISTS_FIRST, FIRST_MATCH, MATCH_KEYS, PLAYS, SONGS_FIRST
from playlake.plans import repair, trends
from playlake.sources import inputs

WEEKLY_SONG_CHARTS_SQL = """
WITH once AS (SELECT * FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file, line_no) = 1),
counts AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start, song, artist, count(*) AS plays,
                  count(DISTINCT userId) AS listeners FROM once GROUP BY ALL),
chart AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song, artist) AS INTEGER) AS rank
          FROM counts QUALIFY rank <= 100)
SELECT c.week_start, c.rank, c.song, c.artist, c.plays, c.listeners,
       max(e.rank) FILTER (WHERE e.week_start = c.week_start - 7) AS last_rank, min(e.rank) AS best_rank, CAST(count(*) AS INTEGER) AS weeks
FROM chart c JOIN chart e ON e.song = c.song AND e.artist = c.artist AND e.week_start <= c.week_start GROUP BY ALL"""


def weekly_song_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most played songs of every week and how each got there."""
    return trends.weekly_charts(inputs.log_events(spark, data_dir))


WEEKLY_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week FROM log_events
               WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
firsts AS (SELECT userId, min(week) AS cohort_week FROM weeks GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS users FROM firsts GROUP BY cohort_week),
later AS (SELECT s.*, w.week FROM sizes s JOIN (SELECT DISTINCT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM weeks) w
          ON w.week >= s.cohort_week),
active AS (SELECT cohort_week, week, count(*) AS active FROM firsts JOIN weeks USING (userId) GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, users, coalesce(active, 0) AS active, coalesce(active, 0) / users AS retention
FROM later LEFT JOIN active USING (cohort_week, week)"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each week's new listeners who play in every later week."""
    return trends.weekly_retention(inputs.log_events(spark, data_dir))


# The peak is reached as some play begins, so every begin is compared with all plays of its hour.
PEAK_STREAMS_SQL = """
WITH once AS (SELECT * FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND length IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file, line_no) = 1),
ends AS (SELECT ts, least(ts + 1000 * CAST(round(length) AS BIGINT), lead(ts) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession)) AS stop FROM once),
hours AS (SELECT *, unnest(range(ts // 3600000, (stop - 1) // 3600000 + 1)) AS hour FROM ends WHERE stop > ts),
runs AS (SELECT hour, greatest(ts, hour * 3600000) AS ts, stop FROM hours),
begins AS (SELECT DISTINCT hour, ts FROM runs),
moments AS (SELECT b.hour, b.ts, count(*) AS running FROM begins b JOIN runs r ON r.hour = b.hour AND r.ts <= b.ts AND r.stop > b.ts GROUP BY ALL),
peaks AS (SELECT * FROM moments QUALIFY row_number() OVER (PARTITION BY hour ORDER BY running DESC, ts) = 1)
SELECT make_timestamp(hour * 3600000000) AS hour_start, (SELECT count(*) FROM runs r WHERE r.hour = p.hour) AS streams, running AS peak,
       make_timestamp(ts * 1000) AS peak_at
FROM peaks p"""


def peak_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most songs that played at one moment of each hour."""
    return trends.peak_streams(inputs.log_events(spark, data_dir))


def _alike(text: str) -> str:
    return f"trim(regexp_replace(upper(replace({text}, 'ß', 'SS')), ' +', ' ', 'g'), ' ')"


PLAY_MATCH_REPAIR_SQL = f"""
WITH {PLAYS}, {SONGS_FIRST}, {ARTISTS_FIRST}, {MATCH_KEYS}, {FIRST_MATCH},
exact AS (SELECT DISTINCT source_file, line_no, song, artist, length, song_id, artist_id FROM first_match),
near AS (SELECT e.source_file, e.line_no, c.song_id, c.artist_id FROM exact e
         JOIN catalog_songs c ON {_alike("e.song")} = {_alike("c.title")} AND {_alike("e.artist")} = {_alike("c.artist_name")}
         QUALIFY row_number() OVER (PARTITION BY e.source_file, e.line_no ORDER BY coalesce(abs(c.duration - e.length), 0), c.song_id, c.artist_id) = 1)
SELECT source_file, line_no, CASE WHEN e.song_id IS NOT NULL THEN 'exact' WHEN n.song_id IS NOT NULL THEN 'near' ELSE 'none' END AS match,
       coalesce(e.song_id, n.song_id) AS song_id, CASE WHEN e.song_id IS NOT NULL THEN e.artist_id ELSE n.artist_id END AS artist_id
FROM exact e LEFT JOIN near n USING (source_file, line_no)"""


def play_match_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its catalog song, also where the player reported another spelling, spacing or length."""
    return repair.repair_matches(inputs.log_events(spark, data_dir), inputs.catalog_songs(spark, data_dir))
