"""Jobs for listening reports, catalog checks and log data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.jobs.sql_common import (
    ARTISTS_FIRST,
    FIRST_MATCH,
    MATCH_KEYS,
    PLAYS,
    SONGS_FIRST,
    UPSERT_FACT_CTES,
    WAREHOUSE_FACT_CTES,
)
from playlake.plans import listening, quality, recommendations, reports
from playlake.sources import inputs


def _ev(spark, d):
    return inputs.log_events(spark, d)


def _cat(spark, d):
    return inputs.catalog_songs(spark, d)


MATCH_RATE_DAILY_SQL = f"""
WITH {UPSERT_FACT_CTES}
SELECT start_date, count(*) AS plays, count(song_id) AS matched, count(song_id) / count(*) AS match_rate
FROM songplays_upsert WHERE start_time IS NOT NULL GROUP BY start_date"""


def match_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many plays resolved to a catalog song."""
    return reports.match_rate_daily(_ev(spark, data_dir), _cat(spark, data_dir))


UNMATCHED_PLAY_TITLES_SQL = f"""
WITH {PLAYS}, {SONGS_FIRST}, {ARTISTS_FIRST}, {MATCH_KEYS}, {FIRST_MATCH}
SELECT song, artist, count(*) AS plays, count(DISTINCT userId) AS listeners,
       song IN (SELECT title FROM catalog_songs) AND song IS NOT NULL AS title_in_catalog
FROM first_match WHERE song_id IS NULL GROUP BY song, artist"""


def unmatched_play_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and artist pairs of plays that found no catalog song, with play and listener counts."""
    return reports.unmatched_play_titles(_ev(spark, data_dir), _cat(spark, data_dir))


CATALOG_DUPLICATE_SONGS_SQL = """
SELECT title, artist_name, CAST(round(duration) AS BIGINT) AS duration_s,
       list_sort(list_distinct(list(song_id))) AS song_ids, count(*) AS records
FROM catalog_songs GROUP BY title, artist_name, CAST(round(duration) AS BIGINT)
HAVING count(DISTINCT song_id) >= 2"""


def catalog_duplicate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog songs sharing title, artist name and whole seconds under different song ids."""
    return reports.catalog_duplicate_songs(_cat(spark, data_dir))


ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, list_sort(list_distinct(list(artist_name))) AS names, count(*) AS records,
       arg_min(artist_name, source_file || chr(0) || lpad(CAST(record_no AS VARCHAR), 10, '0')) AS first_name
FROM catalog_songs GROUP BY artist_id HAVING count(DISTINCT artist_name) >= 2"""


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids whose catalog records spell the name in more than one way."""
    return reports.artist_name_variants(_cat(spark, data_dir))


TOP_SONGS_SQL = f"""
WITH {UPSERT_FACT_CTES},
c AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
      FROM songplays_upsert WHERE song_id IS NOT NULL GROUP BY song_id ORDER BY plays DESC, song_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY c.plays DESC, c.song_id) AS INTEGER) AS rank, c.song_id, s.title,
       s.artist_id, a.name, c.plays, c.listeners
FROM c LEFT JOIN songs_first s USING (song_id) LEFT JOIN artists_first a ON s.artist_id = a.artist_id"""


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played catalog songs."""
    return reports.top_songs(_ev(spark, data_dir), _cat(spark, data_dir))


TOP_ARTISTS_SQL = f"""
WITH {UPSERT_FACT_CTES},
c AS (SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
      FROM songplays_upsert WHERE artist_id IS NOT NULL GROUP BY artist_id ORDER BY plays DESC, artist_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY c.plays DESC, c.artist_id) AS INTEGER) AS rank, c.artist_id, a.name,
       c.plays, c.listeners, c.songs
FROM c LEFT JOIN artists_first a USING (artist_id)"""


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played catalog artists."""
    return reports.top_artists(_ev(spark, data_dir), _cat(spark, data_dir))


PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
WITH {PLAYS}, t AS (SELECT make_timestamp(ts * 1000) AS t, userId, level FROM plays WHERE ts IS NOT NULL)
SELECT CAST(isodow(t) - 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS plays,
       count(DISTINCT userId) AS listeners, avg(CASE WHEN level = 'paid' THEN 1.0 ELSE 0.0 END) AS paid_share
FROM t GROUP BY 1, 2"""


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by UTC weekday and hour with listeners and paid share."""
    return reports.plays_by_hour_weekday(_ev(spark, data_dir))


DAILY_PLAYS_BY_LEVEL_SQL = f"""
WITH {PLAYS}
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS play_date, level, count(*) AS plays,
       count(DISTINCT userId) AS listeners, count(DISTINCT sessionId) AS sessions, sum(length) / 60.0 AS minutes
FROM plays WHERE ts IS NOT NULL GROUP BY 1, 2"""


def daily_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners, sessions and minutes per day and level."""
    return reports.daily_plays_by_level(_ev(spark, data_dir))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS activity_date, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN userId END) AS listening_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users
FROM log_events WHERE ts IS NOT NULL AND userId <> '' GROUP BY 1"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active, listening and paid users per day."""
    return reports.daily_active_users(_ev(spark, data_dir))


# Log rows with redelivered copies (same source_file and line_no) collapsed to one.
ONE_PER_LINE = """lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM log_events)
  WHERE rn = 1)"""

SESSION_SUMMARY_SQL = f"""
WITH {ONE_PER_LINE}
SELECT sessionId AS session_id, coalesce(max(CASE WHEN userId <> '' THEN userId END), '') AS user_id,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN row(song, artist) END) AS songs,
       make_timestamp(min(ts) * 1000) AS first_ts, make_timestamp(max(ts) * 1000) AS last_ts,
       (max(ts) - min(ts)) / 1000.0 AS duration_s
FROM lines GROUP BY sessionId"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listening session: user, events, plays, distinct songs, first and last event time."""
    return reports.session_summary(_ev(spark, data_dir))


USER_LISTENING_SUMMARY_SQL = f"""
WITH {ONE_PER_LINE}
SELECT userId AS user_id, count(*) FILTER (WHERE page = 'NextSong') AS plays, count(DISTINCT sessionId) AS sessions,
       make_timestamp(min(CASE WHEN page = 'NextSong' THEN ts END) * 1000) AS first_play,
       make_timestamp(max(CASE WHEN page = 'NextSong' THEN ts END) * 1000) AS last_play,
       (SELECT l2.level FROM lines l2 WHERE l2.userId = lines.userId AND l2.ts IS NOT NULL
        ORDER BY l2.ts DESC, l2.source_file DESC, l2.line_no DESC LIMIT 1) AS latest_level
FROM lines WHERE userId <> '' GROUP BY userId"""


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: plays, sessions, first and last play, and current level."""
    return reports.user_listening_summary(_ev(spark, data_dir))


REPEAT_LISTENS_SQL = f"""
WITH {ONE_PER_LINE}
SELECT userId AS user_id, song, artist, count(*) AS plays, make_timestamp(min(ts) * 1000) AS first_ts,
       make_timestamp(max(ts) * 1000) AS last_ts
FROM lines WHERE page = 'NextSong' AND userId <> '' GROUP BY userId, song, artist HAVING count(*) >= 2"""


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and song pairs played more than once."""
    return reports.repeat_listens(_ev(spark, data_dir))


PLAYS_BY_STATE_SQL = f"""
WITH {PLAYS}
SELECT CASE WHEN contains(location, ',') THEN trim(regexp_extract(location, ',([^,]*)$', 1)) END AS state,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM plays WHERE location IS NOT NULL GROUP BY 1"""


def plays_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per state code of the listener's location."""
    return reports.plays_by_state(_ev(spark, data_dir))


ARTIST_LISTENER_COUNTS_SQL = f"""
WITH {PLAYS}
SELECT artist, count(*) AS plays, count(DISTINCT userId) AS listeners, count(DISTINCT song) AS songs
FROM plays WHERE userId <> '' GROUP BY artist"""


def artist_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and titles per artist name as reported by the player."""
    return reports.artist_listener_counts(_ev(spark, data_dir))


SONG_YEAR_PLAYS_SQL = f"""
WITH {UPSERT_FACT_CTES}
SELECT CAST(nullif(s.year, 0) AS INTEGER) AS year, count(*) AS plays, count(DISTINCT f.song_id) AS songs
FROM songplays_upsert f JOIN songs_first s ON f.song_id = s.song_id GROUP BY 1"""


def song_year_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved plays by song release year."""
    return reports.song_year_plays(_ev(spark, data_dir), _cat(spark, data_dir))


DUPLICATE_EVENTS_REPORT_SQL = f"""
WITH {ONE_PER_LINE},
per_file AS (SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS lines FROM log_events GROUP BY 1),
retry AS (
  SELECT a.source_file, count(DISTINCT a.line_no) AS retries
  FROM lines a JOIN lines b ON a.source_file = b.source_file AND b.line_no = a.line_no - 1
  WHERE a.line_no > 1
    AND a.artist IS NOT DISTINCT FROM b.artist AND a.auth IS NOT DISTINCT FROM b.auth
    AND a.firstName IS NOT DISTINCT FROM b.firstName AND a.gender IS NOT DISTINCT FROM b.gender
    AND a.itemInSession IS NOT DISTINCT FROM b.itemInSession AND a.lastName IS NOT DISTINCT FROM b.lastName
    AND a.length IS NOT DISTINCT FROM b.length AND a.level IS NOT DISTINCT FROM b.level
    AND a.location IS NOT DISTINCT FROM b.location AND a.method IS NOT DISTINCT FROM b.method
    AND a.page IS NOT DISTINCT FROM b.page AND a.registration IS NOT DISTINCT FROM b.registration
    AND a.sessionId IS NOT DISTINCT FROM b.sessionId AND a.song IS NOT DISTINCT FROM b.song
    AND a.status IS NOT DISTINCT FROM b.status AND a.ts IS NOT DISTINCT FROM b.ts
    AND a.userAgent IS NOT DISTINCT FROM b.userAgent AND a.userId IS NOT DISTINCT FROM b.userId
  GROUP BY 1)
SELECT p.source_file, p.rows, p.lines, p.rows - p.lines AS redelivered, coalesce(r.retries, 0) AS retries
FROM per_file p LEFT JOIN retry r USING (source_file)"""


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: redelivered rows and events repeated on the next line."""
    return quality.duplicate_events_report(_ev(spark, data_dir))


LATE_EVENTS_REPORT_SQL = f"""
WITH {ONE_PER_LINE},
f AS (SELECT source_file, CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date, ts
      FROM lines)
SELECT source_file, file_date, count(*) AS rows,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(make_timestamp(ts * 1000) AS DATE) < file_date) AS late,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(make_timestamp(ts * 1000) AS DATE) > file_date) AS early,
       max(CASE WHEN ts IS NOT NULL AND CAST(make_timestamp(ts * 1000) AS DATE) < file_date
           THEN CAST(floor((epoch_ms(CAST(file_date AS TIMESTAMP)) - ts) / 1000) AS BIGINT) END) AS max_lag_s
FROM f GROUP BY source_file, file_date"""


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: events of an earlier or later day than the file's date."""
    return quality.late_events_report(_ev(spark, data_dir))


LOG_QUALITY_REPORT_SQL = """
SELECT 'null_ts' AS check_name, count(*) FILTER (WHERE ts IS NULL) AS violations FROM log_events
UNION ALL SELECT 'play_without_song', count(*) FILTER (WHERE page = 'NextSong' AND (song IS NULL OR artist IS NULL
  OR length IS NULL)) FROM log_events
UNION ALL SELECT 'logged_in_without_user', count(*) FILTER (WHERE auth = 'Logged In' AND userId = '') FROM log_events
UNION ALL SELECT 'anonymous_with_user', count(*) FILTER (WHERE auth <> 'Logged In' AND userId <> '') FROM log_events
UNION ALL SELECT 'nonpositive_length', count(*) FILTER (WHERE length <= 0) FROM log_events
UNION ALL SELECT 'repeated_line', count(*) - (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no
  FROM log_events)) FROM log_events
UNION ALL SELECT 'unknown_level', count(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) FROM log_events"""


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity-log rows failing each named check."""
    return quality.log_quality_report(_ev(spark, data_dir))


STAR_CONSTRAINT_REPORT_SQL = f"""
WITH {WAREHOUSE_FACT_CTES},
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM catalog_songs),
users AS (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM plays),
time AS (SELECT DISTINCT CAST(start_date AS TIMESTAMP) AS start_time FROM songplays_warehouse
         WHERE start_date IS NOT NULL)
SELECT 'songs' AS table_name, 'song_id' AS column_name, 'not_null' AS rule,
       count(*) FILTER (WHERE song_id IS NULL) AS violations FROM songs
UNION ALL SELECT 'songs', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM songs
UNION ALL SELECT 'artists', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM artists
UNION ALL SELECT 'users', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM users
UNION ALL SELECT 'time', 'start_time', 'not_null', count(*) FILTER (WHERE start_time IS NULL) FROM time
UNION ALL SELECT 'songplays', 'songplay_id', 'not_null', count(*) FILTER (WHERE songplay_id IS NULL) FROM songplays_warehouse
UNION ALL SELECT 'songplays', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM songplays_warehouse
UNION ALL SELECT 'songplays', 'song_id', 'not_null', count(*) FILTER (WHERE song_id IS NULL) FROM songplays_warehouse
UNION ALL SELECT 'songplays', 'artist_id', 'not_null', count(*) FILTER (WHERE artist_id IS NULL) FROM songplays_warehouse
UNION ALL SELECT 'songs', 'song_id', 'primary_key', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM songs WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1)
UNION ALL SELECT 'artists', 'artist_id', 'primary_key', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM artists WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1)
UNION ALL SELECT 'users', 'user_id', 'primary_key', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
UNION ALL SELECT 'time', 'start_time', 'primary_key', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM time WHERE start_time IS NOT NULL GROUP BY start_time HAVING count(*) > 1)
UNION ALL SELECT 'songplays', 'songplay_id', 'primary_key', coalesce(sum(n), 0) FROM
  (SELECT count(*) AS n FROM songplays_warehouse WHERE songplay_id IS NOT NULL GROUP BY songplay_id
   HAVING count(*) > 1)"""


def star_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and primary-key violations of the warehouse-profile star (keys are not enforced)."""
    return quality.star_constraint_report(_ev(spark, data_dir), _cat(spark, data_dir))


INACTIVITY_SESSIONS_SQL = f"""
WITH {ONE_PER_LINE},
r AS (SELECT userId, ts, sessionId, page,
             CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS brk
      FROM lines WHERE userId <> '' AND ts IS NOT NULL),
s AS (SELECT *, sum(brk) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sess FROM r)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp(max(ts) * 1000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT sessionId) AS app_sessions
FROM s GROUP BY userId, sess"""


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions split where a user is inactive for more than 30 minutes, with the app session ids they contain."""
    return reports.inactivity_sessions(_ev(spark, data_dir))


PAID_CONVERSION_SQL = """
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS first_seen,
       make_timestamp(min(CASE WHEN level = 'paid' THEN ts END) * 1000) AS first_paid,
       (min(CASE WHEN level = 'paid' THEN ts END) - min(ts)) / 86400000.0 AS days_to_paid,
       min(CASE WHEN level = 'paid' THEN ts END) IS NOT NULL AS converted
FROM log_events WHERE userId <> '' AND ts IS NOT NULL GROUP BY userId"""


def paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each user's first event to their first paid-level event."""
    return reports.paid_conversion(_ev(spark, data_dir))


USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT userId, level, ts, source_file, line_no,
                  lag(level) OVER (PARTITION BY userId ORDER BY ts, source_file, line_no) AS prev,
                  row_number() OVER (PARTITION BY userId ORDER BY ts, source_file, line_no) AS rn
           FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
s AS (SELECT * FROM r WHERE rn = 1 OR level IS DISTINCT FROM prev)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts, source_file, line_no) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY userId ORDER BY ts, source_file, line_no) IS NULL AS is_current
FROM s"""


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each user's subscription level."""
    return reports.user_level_history(inputs.log_events(spark, data_dir))


LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM log_events
           WHERE page = 'NextSong' AND userId <> '' AND ts IS NOT NULL),
r AS (SELECT userId, day, day - CAST(row_number() OVER (PARTITION BY userId ORDER BY day) AS INTEGER) AS run FROM d),
g AS (SELECT userId, run, count(*) AS len, max(day) AS last_day FROM r GROUP BY userId, run),
b AS (SELECT userId, len, last_day, row_number() OVER (PARTITION BY userId ORDER BY len DESC, last_day DESC) AS rn,
             sum(len) OVER (PARTITION BY userId) AS active_days FROM g)
SELECT userId AS user_id, active_days, len AS longest_streak_days, last_day AS longest_streak_end FROM b WHERE rn = 1"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the longest run of consecutive days with a play."""
    return reports.listening_streaks(_ev(spark, data_dir))


NEXT_SONG_PREFERENCES_SQL = """
WITH once AS (SELECT * FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY source_file, line_no) = 1),
follows AS (SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist FROM once
            WINDOW w AS (PARTITION BY sessionId ORDER BY itemInSession)),
pairs AS (SELECT song, artist, next_song, next_artist, count(*) AS times FROM follows WHERE next_song IS NOT NULL GROUP BY ALL)
SELECT song, artist, CAST(row_number() OVER (PARTITION BY song, artist ORDER BY times DESC, next_song, next_artist) AS INTEGER) AS rank,
       next_song, next_artist, times, times / sum(times) OVER (PARTITION BY song, artist) AS share
FROM pairs QUALIFY rank <= 5"""


def next_song_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five songs that most often follow each song in a session."""
    return listening.next_songs(_ev(spark, data_dir))


CHURN_AFTER_DOWNGRADE_SQL = """
WITH e AS (SELECT DISTINCT userId, ts, source_file, line_no, level, page FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
marked AS (SELECT *, CASE WHEN level IS DISTINCT FROM lag(level) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS begins FROM e
           WINDOW w AS (PARTITION BY userId ORDER BY ts, source_file, line_no)),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY userId ORDER BY ts, source_file, line_no) AS run FROM marked),
stretches AS (SELECT userId, run, any_value(level) AS level, min(ts) AS ts, count(*) FILTER (WHERE page = 'NextSong') AS plays FROM runs GROUP BY userId, run),
beside AS (SELECT *, lag(level) OVER w AS paid_level, lag(ts) OVER w AS paid_ts, lag(plays) OVER w AS paid_plays,
                  coalesce(lead(ts) OVER w, (SELECT max(ts) FROM log_events)) AS next_ts FROM stretches WINDOW w AS (PARTITION BY userId ORDER BY run))
SELECT userId AS user_id, make_timestamp(ts * 1000) AS downgraded_at, paid_plays, plays AS free_plays,
       (ts - paid_ts) / 86400000 AS paid_days, (next_ts - ts) / 86400000 AS free_days,
       paid_plays / NULLIF((ts - paid_ts) / 86400000, 0) AS paid_daily, plays / NULLIF((next_ts - ts) / 86400000, 0) AS free_daily
FROM beside WHERE level = 'free' AND paid_level = 'paid'"""


def churn_after_downgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' moves from paid to free, with their daily plays before and after."""
    return listening.churn_after_downgrade(_ev(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for each user that they have not played yet."""
    return recommendations.recommend_songs(_ev(spark, data_dir))
