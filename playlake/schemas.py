"""Input schemas, column lists and table specifications.

The raw inputs are the song catalog (one row per catalog JSON record), the
activity log (one row per JSON-lines event), the CSV export of the same events
(every field text) and raw, unparsed JSON log lines.  Every table carries the
file it came from and the record or line position inside that file; together
those two columns are the arrival order used wherever "first" or "last" matters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen fields of one activity-log event, in the order the staging table
# declares them.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

LOG_FIELD_TYPES = {
    "artist": T.StringType(),
    "auth": T.StringType(),
    "firstName": T.StringType(),
    "gender": T.StringType(),
    "itemInSession": T.IntegerType(),
    "lastName": T.StringType(),
    "length": T.DoubleType(),
    "level": T.StringType(),
    "location": T.StringType(),
    "method": T.StringType(),
    "page": T.StringType(),
    "registration": T.DoubleType(),
    "sessionId": T.LongType(),
    "song": T.StringType(),
    "status": T.IntegerType(),
    "ts": T.LongType(),
    "userAgent": T.StringType(),
    "userId": T.StringType(),
}

# Declared schema of one JSON log event (exact, case-sensitive key names).
LOG_EVENT_SCHEMA = T.StructType([T.StructField(f, LOG_FIELD_TYPES[f]) for f in LOG_FIELDS])

# Where a row came from: file path and 1-based line (logs) or 0-based record (catalog).
LOG_POSITION = ["source_file", "line_no"]
CATALOG_POSITION = ["source_file", "record_no"]

LOG_EVENTS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + list(LOG_EVENT_SCHEMA.fields)
)

# The ten fields of a catalog JSON record.
CATALOG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]

CATALOG_RECORD_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

CATALOG_SONGS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("record_no", T.IntegerType())]
    + list(CATALOG_RECORD_SCHEMA.fields)
)

# The seventeen CSV export fields (no userAgent), all text.
CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userId",
]

CSV_EVENTS_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(f, T.StringType()) for f in CSV_FIELDS]
)

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Columns of the play extract, in file order.
EXTRACT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]

# Star-schema output columns.
SONGPLAYS_COLUMNS = [
    "songplay_id", "start_time", "start_date", "user_id", "level", "song_id",
    "artist_id", "session_id", "location", "user_agent",
]
USERS_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONGS_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTISTS_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]

# Declared keys and not-null columns of the star schema.
STAR_PRIMARY_KEYS = {
    "songs": "song_id",
    "artists": "artist_id",
    "users": "user_id",
    "time": "start_time",
    "songplays": "songplay_id",
}
STAR_NOT_NULL = {
    "songs": ["song_id", "artist_id"],
    "artists": ["artist_id"],
    "users": ["user_id"],
    "time": ["start_time"],
    "songplays": ["songplay_id", "user_id", "song_id", "artist_id"],
}

# Time zone of the lake profile's local times.
LAKE_TIME_ZONE = "America/Los_Angeles"
