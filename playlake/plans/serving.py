"""Serving tables built from the daily CSV exports, each keyed for one lookup.

``plays_by_session``       (sessionId; itemInSession): which song played at a session position.
``plays_by_user_session``  (userId, sessionId; itemInSession): a user's session in order, with full name.
``listeners_by_song``      (song_title; userId): who played a given title.

Columns before ``;`` form the partition key, the one after it the clustering
column.  A serving table keeps one row per key: the last row in arrival order
(source_file, line_no) replaces earlier ones wholly, as a keyed store's insert
does.  Tables are written with :func:`playlake.sources.sinks.write_keyed`, so a
lookup by partition key reads one bucket folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.functions import full_name
from playlake.operators.filters import filter_has_artist
from playlake.operators.keyed import last_by_key
from playlake.schemas import EXTRACT_COLUMNS, LOG_POSITION
from playlake.sources.sinks import read_partition, write_keyed

SERVING_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "sessionId", "song_title", "userId",
]

# Partition key and clustering column of each serving table.
LAYOUTS = {
    "plays_by_session": (["sessionId"], ["itemInSession"]),
    "plays_by_user_session": (["userId", "sessionId"], ["itemInSession"]),
    "listeners_by_song": (["song_title"], ["userId"]),
}

# Storage types of the serving columns that are not text.
SERVING_TYPES = {"itemInSession": "int", "length": "float", "sessionId": "long", "userId": "long"}


def play_extract(csv_events: DataFrame) -> DataFrame:
    """Rows with a non-empty artist, cut to the eleven extract columns plus their arrival position."""
    return filter_has_artist(csv_events).select(*EXTRACT_COLUMNS, *LOG_POSITION)


def serving_rows(extract: DataFrame) -> DataFrame:
    """Extract rows typed for the serving tables, song renamed song_title, position kept."""
    cols = []
    for c in EXTRACT_COLUMNS:
        target = "song_title" if c == "song" else c
        col = F.col(c).try_cast(SERVING_TYPES[c]) if c in SERVING_TYPES else F.col(c)
        cols.append(col.alias(target))
    return extract.select(*cols, *LOG_POSITION)


def named_rows(extract: DataFrame) -> DataFrame:
    """:func:`serving_rows` with name, the first and last name with a space between."""
    return serving_rows(extract).withColumn("name", full_name("firstName", "lastName"))


def _keyed(rows: DataFrame, table: str, extra=()) -> DataFrame:
    pk, ck = LAYOUTS[table]
    key = [*pk, *ck]
    value_cols = [c for c in SERVING_COLUMNS if c not in key] + list(extra)
    latest = last_by_key(rows, key, LOG_POSITION, value_cols)
    return latest.select(*SERVING_COLUMNS, *extra)


def plays_by_session(extract: DataFrame) -> DataFrame:
    """One row per (sessionId, itemInSession), the last arriving row winning."""
    return _keyed(serving_rows(extract), "plays_by_session")


def plays_by_user_session(extract: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per (userId, sessionId, itemInSession) with name = first, space, last.

    ``extra`` may name source_file and line_no, to keep where the winning row came from.
    """
    return _keyed(named_rows(extract), "plays_by_user_session", extra=("name", *extra))


def listeners_by_song(extract: DataFrame) -> DataFrame:
    """One row per (song_title, userId): replays and same-titled songs collapse, last row wins."""
    return _keyed(serving_rows(extract), "listeners_by_song")


def write_serving_table(df: DataFrame, path: str, table: str, num_buckets: int | None = None) -> None:
    """Write a serving table laid out by its partition key and clustered by its clustering column."""
    pk, ck = LAYOUTS[table]
    write_keyed(df, path, pk, ck, num_buckets)


def song_at(spark: SparkSession, path: str, session_id: int, item: int) -> DataFrame:
    """Artist, title and length of the song at one position of one session (zero or one row)."""
    rows = read_partition(spark, path, {"sessionId": session_id})
    return rows.where(F.col("itemInSession") == F.lit(item).cast("int")).select("artist", "song_title", "length")


def session_playlist(spark: SparkSession, path: str, user_id: int, session_id: int) -> DataFrame:
    """A user's session in ascending itemInSession order: item, artist, title and the user's name."""
    rows = read_partition(spark, path, {"userId": user_id, "sessionId": session_id})
    return rows.select("itemInSession", "artist", "song_title", "name")


def song_listeners(spark: SparkSession, path: str, title: str) -> DataFrame:
    """First and last name of every user who played ``title``, once per user id, ascending userId."""
    rows = read_partition(spark, path, {"song_title": title})
    return rows.select("userId", "firstName", "lastName")
