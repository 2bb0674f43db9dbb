"""Jobs for the CSV extract, the three keyed serving tables and their lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.plans import serving
from playlake.session import work_dir
from playlake.sources import inputs
from playlake.sources.csv_files import clean_history, type_csv_events, write_quoted_csv
from playlake.sources.sinks import read_keyed
from playlake.schemas import EXTRACT_COLUMNS

# CSV rows with a non-empty artist, cut to the extract columns.
EXTRACT_CTE = """extract AS (
  SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId,
         source_file, line_no
  FROM csv_events WHERE artist <> '')"""

# Extract rows typed for the serving tables.
SERVING_ROWS_CTE = """srows AS (
  SELECT artist, firstName, gender, TRY_CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
         TRY_CAST(length AS FLOAT) AS length, level, location, TRY_CAST(sessionId AS BIGINT) AS sessionId,
         song AS song_title, TRY_CAST(userId AS BIGINT) AS userId, source_file, line_no
  FROM extract)"""


def _last_per_key_sql(key: str, extra: str = "") -> str:
    return f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song_title, userId{extra}
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY source_file DESC, line_no DESC) AS rn FROM srows)
WHERE rn = 1"""


CSV_EVENTS_TYPED_SQL = """
SELECT source_file, line_no, NULLIF(artist, '') AS artist, NULLIF(auth, '') AS auth,
       NULLIF(firstName, '') AS firstName, NULLIF(gender, '') AS gender,
       TRY_CAST(NULLIF(itemInSession, '') AS INTEGER) AS itemInSession, NULLIF(lastName, '') AS lastName,
       TRY_CAST(NULLIF(length, '') AS DOUBLE) AS length, NULLIF(level, '') AS level,
       NULLIF(location, '') AS location, NULLIF(method, '') AS method, NULLIF(page, '') AS page,
       TRY_CAST(NULLIF(registration, '') AS DOUBLE) AS registration,
       TRY_CAST(NULLIF(sessionId, '') AS BIGINT) AS sessionId, NULLIF(song, '') AS song,
       TRY_CAST(NULLIF(status, '') AS INTEGER) AS status,
       CAST(trunc(TRY_CAST(NULLIF(ts, '') AS DOUBLE)) AS BIGINT) AS ts,
       TRY_CAST(NULLIF(userId, '') AS BIGINT) AS userId
FROM csv_events"""


def csv_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV export rows typed: empty text to NULL, counts to int/long, scientific times to numbers."""
    return type_csv_events(inputs.csv_events(spark, data_dir))


def csv_exports_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history of all events in the overlapping exports, wrongly decoded names repaired."""
    return clean_history(inputs.csv_events(spark, data_dir))


PLAY_EXTRACT_SQL = f"WITH {EXTRACT_CTE} SELECT * FROM extract"


def play_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays with an artist, eleven text columns, written as one fully quoted CSV dataset with a header.

    The returned rows carry source_file and line_no besides the eleven fields,
    to keep arrival order; the CSV file holds the eleven fields.
    """
    extract = serving.play_extract(inputs.csv_events(spark, data_dir))
    write_quoted_csv(extract.select(*EXTRACT_COLUMNS), work_dir(spark, "play_extract"))
    return extract


def _build(spark: SparkSession, data_dir: str, table: str) -> tuple[str, DataFrame]:
    extract = serving.play_extract(inputs.csv_events(spark, data_dir))
    df = getattr(serving, table)(extract)
    path = work_dir(spark, table)
    serving.write_serving_table(df, path, table)
    return path, read_keyed(spark, path).select(*df.columns)


PLAYS_BY_SESSION_SQL = f"WITH {EXTRACT_CTE}, {SERVING_ROWS_CTE} {_last_per_key_sql('sessionId, itemInSession')}"


def plays_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table keyed by (sessionId; itemInSession), last write winning; returns the stored rows."""
    return _build(spark, data_dir, "plays_by_session")[1]


PLAYS_BY_USER_SESSION_SQL = f"""WITH {EXTRACT_CTE}, {SERVING_ROWS_CTE}
{_last_per_key_sql('userId, sessionId, itemInSession',
                   ", coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS name")}"""


def plays_by_user_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table keyed by (userId, sessionId; itemInSession) with the listener's full name."""
    return _build(spark, data_dir, "plays_by_user_session")[1]


LISTENERS_BY_SONG_SQL = f"WITH {EXTRACT_CTE}, {SERVING_ROWS_CTE} {_last_per_key_sql('song_title, userId')}"


def listeners_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table keyed by (song_title; userId)."""
    return _build(spark, data_dir, "listeners_by_song")[1]


# The probe of each lookup job: a key taken from the data, so the lookup has rows to return.
SONG_AT_SQL = f"""WITH {EXTRACT_CTE}, {SERVING_ROWS_CTE}, t AS ({_last_per_key_sql('sessionId, itemInSession')}),
probe AS (SELECT TRY_CAST(sessionId AS BIGINT) AS s, TRY_CAST(itemInSession AS INTEGER) AS i
          FROM extract ORDER BY source_file, line_no LIMIT 1)
SELECT artist, song_title, length FROM t JOIN probe ON t.sessionId = probe.s AND t.itemInSession = probe.i"""


def song_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song at one session position, looked up in the stored plays_by_session table.

    The probe is the session and position of the first extract row in arrival order.
    """
    path, table = _build(spark, data_dir, "plays_by_session")
    extract = serving.serving_rows(serving.play_extract(inputs.csv_events(spark, data_dir)))
    probe = extract.orderBy("source_file", "line_no").select("sessionId", "itemInSession").take(1)
    if not probe:
        return table.select("artist", "song_title", "length").limit(0)
    return serving.song_at(spark, path, probe[0][0], probe[0][1])


SESSION_PLAYLIST_SQL = f"""WITH {EXTRACT_CTE}, {SERVING_ROWS_CTE},
t AS ({_last_per_key_sql('userId, sessionId, itemInSession', ", coalesce(firstName, '') || ' ' || coalesce(lastName, '') AS name")}),
probe AS (SELECT userId, sessionId FROM t GROUP BY userId, sessionId
          ORDER BY count(*) DESC, userId, sessionId LIMIT 1)
SELECT itemInSession, artist, song_title, name FROM t JOIN probe USING (userId, sessionId)
ORDER BY itemInSession"""


def session_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user's session in play order, read from the stored plays_by_user_session table.

    The probe is the (user, session) with the most plays, ties to the smallest ids.
    """
    path, table = _build(spark, data_dir, "plays_by_user_session")
    probe = (table.groupBy("userId", "sessionId").count()
             .orderBy(F.desc("count"), "userId", "sessionId").take(1))
    if not probe:
        return table.select("itemInSession", "artist", "song_title", "name").limit(0)
    return serving.session_playlist(spark, path, probe[0][0], probe[0][1])


SONG_LISTENERS_SQL = f"""WITH {EXTRACT_CTE}, {SERVING_ROWS_CTE}, t AS ({_last_per_key_sql('song_title, userId')}),
probe AS (SELECT song_title FROM t GROUP BY song_title ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT userId, firstName, lastName FROM t JOIN probe USING (song_title) ORDER BY userId"""


def song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of one title, read from the stored listeners_by_song table.

    The probe is the title with the most listeners, ties to the smallest title.
    """
    path, table = _build(spark, data_dir, "listeners_by_song")
    probe = table.groupBy("song_title").count().orderBy(F.desc("count"), "song_title").take(1)
    if not probe:
        return table.select("userId", "firstName", "lastName").limit(0)
    return serving.song_listeners(spark, path, probe[0][0])
