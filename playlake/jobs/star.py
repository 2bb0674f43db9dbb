"""Jobs for the star-schema tables, the play-to-catalog matching and catalog lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playlake.jobs.sql_common import (
    ARTISTS_FIRST,
    FIRST_MATCH,
    MATCH_KEYS,
    PLAY_RECORD_PAIRS,
    PLAYS,
    SONGS_FIRST,
    UPSERT_FACT_CTES,
    WAREHOUSE_FACT_CTES,
    local_second,
)
from playlake.operators.filters import matched_plays as keep_matched
from playlake.operators.joins import find_song as find_song_rows
from playlake.operators.joins import join_plays_catalog, join_song_artist
from playlake.operators.keyed import first_by_key
from playlake.plans import star
from playlake.schemas import CATALOG_FIELDS, LAKE_TIME_ZONE
from playlake.session import work_dir
from playlake.sources import inputs
from playlake.sources.sinks import read_small_files, write_parquet, write_partitioned

# ------------------------------------------------------------------ songs

SONGS_UPSERT_SQL = f"WITH {SONGS_FIRST} SELECT song_id, title, artist_id, year, duration FROM songs_first"


def songs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension, one row per song_id, first record wins, whole-second duration."""
    return star.songs_upsert(inputs.catalog_songs(spark, data_dir))


SONGS_WAREHOUSE_SQL = """
SELECT song_id, title, artist_id, year, CAST(round(duration) AS BIGINT) AS duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM catalog_songs)"""


def songs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dimension as distinct catalog tuples, rounded after the DISTINCT."""
    return star.songs_warehouse(inputs.catalog_songs(spark, data_dir))


SONGS_LAKE_SQL = "SELECT song_id, title, artist_id, year, duration FROM catalog_songs"

SONGS_LAKE_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()), T.StructField("year", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
])


def songs_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs dataset written as Parquet partitioned by year and artist_id; returns what reads back."""
    path = work_dir(spark, "songs_lake")
    write_partitioned(star.songs_lake(inputs.catalog_songs(spark, data_dir)), path, ["year", "artist_id"], method="range")
    return read_small_files(spark, path, SONGS_LAKE_SCHEMA, ["year", "artist_id"]).select("song_id", "title", "artist_id", "year", "duration")


# ------------------------------------------------------------------ artists

ARTISTS_UPSERT_SQL = f"WITH {ARTISTS_FIRST} SELECT * FROM artists_first"


def artists_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension, one row per artist_id from its first catalog record."""
    return star.artists_upsert(inputs.catalog_songs(spark, data_dir))


ARTISTS_WAREHOUSE_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM catalog_songs"""


def artists_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dimension as distinct tuples; an artist with two spellings appears twice."""
    return star.artists_warehouse(inputs.catalog_songs(spark, data_dir))


ARTISTS_LAKE_SQL = ARTISTS_UPSERT_SQL


def artists_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists dataset (one row per artist_id, one record's values) written as unpartitioned Parquet."""
    path = work_dir(spark, "artists_lake")
    write_parquet(star.artists_lake(inputs.catalog_songs(spark, data_dir)), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ users

USERS_UPSERT_SQL = f"""
WITH {PLAYS},
ordered AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY source_file, line_no) AS first_rn,
                      row_number() OVER (PARTITION BY userId ORDER BY source_file DESC, line_no DESC) AS last_rn
            FROM plays)
SELECT f.userId AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM ordered f JOIN ordered l ON f.userId = l.userId AND f.first_rn = 1 AND l.last_rn = 1"""


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension: one row per user with a play, first names and gender, last level."""
    return star.users_upsert(inputs.log_events(spark, data_dir))


USERS_WAREHOUSE_SQL = f"""
WITH {PLAYS}
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays"""


def users_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dimension as distinct tuples over plays."""
    return star.users_warehouse(inputs.log_events(spark, data_dir))


USERS_LAKE_SQL = f"""
WITH {PLAYS}
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level FROM plays"""


def users_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users dataset, one row per play, written as unpartitioned Parquet."""
    path = work_dir(spark, "users_lake")
    write_parquet(star.users_lake(inputs.log_events(spark, data_dir)), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ time

TIME_UPSERT_SQL = f"""
WITH {PLAYS},
t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM plays WHERE ts IS NOT NULL)
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, isodow(start_time) - 1 AS weekday
FROM t"""


def time_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension: one row per distinct play millisecond with UTC calendar parts, Monday = 0."""
    return star.time_upsert(inputs.log_events(spark, data_dir))


TIME_WAREHOUSE_SQL = f"""
WITH {WAREHOUSE_FACT_CTES},
d AS (SELECT DISTINCT CAST(start_date AS TIMESTAMP) AS start_time FROM songplays_warehouse WHERE start_date IS NOT NULL)
SELECT start_time, 0 AS hour, day(start_time) AS day, weekofyear(start_time) AS week, month(start_time) AS month,
       year(start_time) AS year, dayofweek(start_time) AS weekday
FROM d"""


def time_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension from the warehouse facts' dates, one row per day, Sunday = 0."""
    dates = star.warehouse_fact_dates(inputs.log_events(spark, data_dir), inputs.catalog_songs(spark, data_dir))
    return star.time_warehouse(dates)


TIME_LAKE_SQL = f"""
WITH {PLAYS},
t AS (SELECT DISTINCT {local_second('ts')} AS start_time FROM plays WHERE ts IS NOT NULL)
SELECT start_time, hour(start_time) AS hour, day(start_time) AS day, weekofyear(start_time) AS week,
       month(start_time) AS month, year(start_time) AS year, strftime(start_time, '%a') AS weekday
FROM t"""

TIME_LAKE_SCHEMA = T.StructType([
    T.StructField("start_time", T.TimestampNTZType()), T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()), T.StructField("week", T.IntegerType()),
    T.StructField("weekday", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


def time_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dataset in Los Angeles local seconds, written partitioned by year and month."""
    path = work_dir(spark, "time_lake")
    write_partitioned(star.time_lake(inputs.log_events(spark, data_dir)), path, ["year", "month"])
    return spark.read.schema(TIME_LAKE_SCHEMA).parquet(path).select(
        "start_time", "hour", "day", "week", "month", "year", "weekday")


# ------------------------------------------------------------------ matching and facts

FIRST_MATCH_LOOKUP_SQL = f"""
WITH {PLAYS}, {SONGS_FIRST}, {ARTISTS_FIRST}, {MATCH_KEYS}, {FIRST_MATCH}
SELECT source_file, line_no, song_id, artist_id FROM first_match"""


def first_match_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play resolved to at most one catalog song and artist (title, stored name, whole seconds)."""
    matched = star.first_match_lookup(inputs.log_events(spark, data_dir), inputs.catalog_songs(spark, data_dir))
    return matched.select("source_file", "line_no", "song_id", "artist_id")


SONGPLAYS_UPSERT_SQL = f"WITH {UPSERT_FACT_CTES} SELECT * FROM songplays_upsert"


def songplays_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table of every play with nullable song and artist ids and dense ids from 1."""
    return star.songplays_upsert(inputs.log_events(spark, data_dir), inputs.catalog_songs(spark, data_dir))


MATCHED_PLAYS_SQL = f"""
WITH {UPSERT_FACT_CTES}
SELECT * FROM songplays_upsert WHERE song_id IS NOT NULL OR artist_id IS NOT NULL"""


def matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose play resolved to a catalog song or artist (ids keep their gaps)."""
    return keep_matched(songplays_upsert(spark, data_dir))


SONGPLAYS_WAREHOUSE_SQL = f"WITH {WAREHOUSE_FACT_CTES} SELECT * FROM songplays_warehouse"


def songplays_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays joined to every same-titled record of the same artist name, ids from 0."""
    return star.songplays_warehouse(inputs.log_events(spark, data_dir), inputs.catalog_songs(spark, data_dir))


SONGPLAYS_LAKE_SCHEMA = T.StructType([
    T.StructField("songplay_id", T.LongType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()), T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.LongType()), T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])


def songplays_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact dataset in Los Angeles local time with sparse unique ids, partitioned by year and month."""
    path = work_dir(spark, "songplays_lake")
    facts = star.songplays_lake(inputs.log_events(spark, data_dir), inputs.catalog_songs(spark, data_dir))
    write_partitioned(facts, path, ["year", "month"])
    return spark.read.schema(SONGPLAYS_LAKE_SCHEMA).parquet(path)


PLAYS_CATALOG_JOIN_SQL = f"""
WITH {PLAYS}, {PLAY_RECORD_PAIRS}
SELECT source_file, line_no, ts, userId, sessionId, level, length, song_id, artist_id, duration FROM pairs"""


def plays_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play paired with every catalog record of the same title and artist name."""
    from playlake.operators.filters import filter_plays

    plays = filter_plays(inputs.log_events(spark, data_dir))
    return join_plays_catalog(plays, inputs.catalog_songs(spark, data_dir)).select(
        "source_file", "line_no", "ts", "userId", "sessionId", "level", "length", "song_id", "artist_id", "duration"
    )


PLAYS_CATALOG_TIME_JOIN_SQL = f"""
WITH {PLAYS}, {PLAY_RECORD_PAIRS}
SELECT source_file, line_no, song_id, artist_id, {local_second('ts')} AS start_time,
       CAST(year({local_second('ts')}) AS INTEGER) AS year, CAST(month({local_second('ts')}) AS INTEGER) AS month
FROM pairs WHERE ts IS NOT NULL"""


def plays_catalog_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched play/record pairs joined to the local-time dimension for year and month."""
    return star.plays_catalog_time(inputs.log_events(spark, data_dir), inputs.catalog_songs(spark, data_dir), LAKE_TIME_ZONE)


# ------------------------------------------------------------------ catalog lookups

SONG_ARTIST_JOIN_SQL = f"""
WITH {SONGS_FIRST}, {ARTISTS_FIRST}
SELECT s.song_id, s.title, s.duration, s.artist_id, a.name, a.location
FROM songs_first s JOIN artists_first a ON s.artist_id = a.artist_id"""


def song_artist_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs joined to artists on artist_id, one row per song."""
    cat = inputs.catalog_songs(spark, data_dir)
    return join_song_artist(star.songs_upsert(cat), star.artists_upsert(cat))


FIND_SONG_SQL = f"""
WITH {SONGS_FIRST}, {ARTISTS_FIRST},
j AS (SELECT s.song_id, s.title, s.duration, s.artist_id, a.name
      FROM songs_first s JOIN artists_first a ON s.artist_id = a.artist_id),
probe AS (SELECT title, name, duration FROM j ORDER BY song_id LIMIT 1)
SELECT j.song_id, j.artist_id, j.name FROM j JOIN probe p
  ON j.title = p.title AND j.name = p.name AND j.duration = p.duration"""


def find_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up song and artist ids by title, artist name and whole seconds.

    The probe is the title, stored artist name and duration of the catalog song
    with the smallest song_id, so the lookup must return at least that song.
    """
    cat = inputs.catalog_songs(spark, data_dir)
    songs, artists = star.songs_upsert(cat), star.artists_upsert(cat)
    probe = join_song_artist(songs, artists).orderBy("song_id").select("title", "name", "duration").take(1)
    if not probe:
        return find_song_rows(songs, artists, "", "", -1).limit(0)
    title, name, seconds = probe[0]
    return find_song_rows(songs, artists, title, name, seconds)


CATALOG_FIRST_RECORD_PER_FILE_SQL = f"""
SELECT source_file, {', '.join(CATALOG_FIELDS)}
FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY record_no) AS rn FROM catalog_songs)
WHERE rn = 1"""


def catalog_first_record_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the first record of each catalog file, as a row-wise loader reading one record per file sees it."""
    cat = inputs.catalog_songs(spark, data_dir)
    return first_by_key(cat, ["source_file"], ["record_no"], CATALOG_FIELDS)

