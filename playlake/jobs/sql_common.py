"""Common table expressions shared by the SQL statements of several jobs (DuckDB dialect).

Each fragment defines one named intermediate result over the raw input tables.
"""

# Plays: log rows whose page is exactly 'NextSong'.
PLAYS = "plays AS (SELECT * FROM log_events WHERE page = 'NextSong')"

# First catalog record per song_id in (source_file, record_no) order, duration rounded.
SONGS_FIRST = """songs_first AS (
  SELECT song_id, title, artist_id, year, CAST(round(duration) AS BIGINT) AS duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, record_no) AS rn
        FROM catalog_songs) WHERE rn = 1)"""

# First catalog record per artist_id in (source_file, record_no) order.
ARTISTS_FIRST = """artists_first AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, record_no) AS rn
        FROM catalog_songs) WHERE rn = 1)"""

# One lookup row per (title, name, duration): the smallest song_id and its artist_id.
MATCH_KEYS = """match_keys AS (
  SELECT title, name, duration, song_id, artist_id FROM (
    SELECT s.title, a.name, s.duration, s.song_id, s.artist_id,
           row_number() OVER (PARTITION BY s.title, a.name, s.duration ORDER BY s.song_id) AS rn
    FROM songs_first s JOIN artists_first a ON s.artist_id = a.artist_id) WHERE rn = 1)"""

# Every play with its first-match song_id and artist_id.
FIRST_MATCH = """first_match AS (
  SELECT p.*, k.song_id, k.artist_id
  FROM plays p LEFT JOIN match_keys k
    ON p.song = k.title AND p.artist = k.name AND CAST(round(p.length) AS BIGINT) = k.duration)"""

# Fact rows of the upsert profile, dense ids from 1.
SONGPLAYS_UPSERT = """songplays_upsert AS (
  SELECT row_number() OVER (ORDER BY make_timestamp(ts * 1000) NULLS FIRST, source_file, line_no) AS songplay_id,
         make_timestamp(ts * 1000) AS start_time, CAST(make_timestamp(ts * 1000) AS DATE) AS start_date,
         userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
  FROM first_match)"""

UPSERT_FACT_CTES = ",\n".join([PLAYS, SONGS_FIRST, ARTISTS_FIRST, MATCH_KEYS, FIRST_MATCH, SONGPLAYS_UPSERT])

# Pairs of plays and catalog records with equal title and artist name.
PLAY_RECORD_PAIRS = """pairs AS (
  SELECT p.*, c.song_id, c.artist_id, c.duration
  FROM plays p JOIN catalog_songs c ON p.song = c.title AND p.artist = c.artist_name)"""

# Distinct warehouse facts, ids from 0.
SONGPLAYS_WAREHOUSE = """wh_distinct AS (
  SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time, userId AS user_id, level, song_id,
         artist_id, sessionId AS session_id, location, userAgent AS user_agent FROM pairs),
songplays_warehouse AS (
  SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
           song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
           user_agent NULLS FIRST) - 1 AS songplay_id,
         start_time, CAST(start_time AS DATE) AS start_date, user_id, level, song_id, artist_id, session_id,
         location, user_agent
  FROM wh_distinct)"""

WAREHOUSE_FACT_CTES = ",\n".join([PLAYS, PLAY_RECORD_PAIRS, SONGPLAYS_WAREHOUSE])


def local_second(ts: str) -> str:
    """SQL for epoch-ms ``ts`` cut to the second and shown as Los Angeles wall-clock time."""
    return f"((make_timestamp(({ts} // 1000) * 1000000) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles')"


def _json_field(name: str, sql_type: str | None) -> str:
    text = f"value->>'$.{name}'"
    return f"TRY_CAST({text} AS {sql_type}) AS {name}" if sql_type else f"{text} AS {name}"


# SQL types of the typed log fields (text fields are absent).
_LOG_SQL_TYPES = {
    "itemInSession": "INTEGER", "length": "DOUBLE", "registration": "DOUBLE", "sessionId": "BIGINT",
    "status": "INTEGER", "ts": "BIGINT",
}
_LOG_FIELD_ORDER = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# Validity of a raw log line: one complete JSON object.
LINE_IS_VALID = "(CASE WHEN coalesce(json_valid(value), false) THEN json_type(value) = 'OBJECT' ELSE false END)"

# All raw lines with is_valid and typed fields (NULL on invalid lines).
PARSED_LINES = "parsed_lines AS (SELECT source_file, line_no, " + LINE_IS_VALID + " AS is_valid, " + ", ".join(
    f"CASE WHEN {LINE_IS_VALID} THEN {_json_field(f, _LOG_SQL_TYPES.get(f)).rsplit(' AS ', 1)[0]} END AS {f}"
    for f in _LOG_FIELD_ORDER
) + " FROM log_lines)"

# The valid lines of the new delivery, typed like log_events.
BATCH_EVENTS = "batch AS (SELECT source_file, line_no, " + ", ".join(_LOG_FIELD_ORDER) + \
    " FROM parsed_lines WHERE is_valid)"
