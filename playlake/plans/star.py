"""The five-table star schema (songplays, users, songs, artists, time) under three profiles.

``upsert``     keyed upserts: one row per key, the first record winning (the
               level of a user: the last play); every play becomes a fact, with
               a first-match catalog lookup and dense ids from 1.
``warehouse``  set-based loads: distinct tuples everywhere; facts join every
               catalog record with the same title and artist; dense ids from 0;
               the time table derives from the facts' dates.
``lake``       Parquet datasets: projections that keep repeats, Los Angeles local
               time to the second, and sparse unique fact ids.

Arrival order is (source_file, record_no) for the catalog and
(source_file, line_no) for the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.functions import (
    calendar_parts,
    epoch_ms_to_local,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    round_seconds,
    timestamp_to_date,
)
from playlake.operators.filters import filter_has_time, filter_plays
from playlake.operators.joins import join_plays_catalog, join_plays_catalog_time, lookup_first_match
from playlake.operators.keyed import content_ids, dense_ids, first_and_last_by_key, first_by_key
from playlake.schemas import (
    CATALOG_POSITION,
    LAKE_TIME_ZONE,
    LOG_POSITION,
    SONGPLAYS_COLUMNS,
    SONGS_COLUMNS,
)

_ARTIST_FIELDS = [
    ("artist_name", "name"),
    ("artist_location", "location"),
    ("artist_latitude", "latitude"),
    ("artist_longitude", "longitude"),
]

# ---------------------------------------------------------------- songs


def songs_upsert(catalog: DataFrame) -> DataFrame:
    """One row per song_id from its first record; duration rounded to whole seconds (ties away from zero)."""
    first = first_by_key(catalog, ["song_id"], CATALOG_POSITION, ["title", "artist_id", "year", "duration"])
    return first.select("song_id", "title", "artist_id", "year", round_seconds("duration").alias("duration"))


def songs_warehouse(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) tuples, rounded after the DISTINCT."""
    return (
        catalog.select(*SONGS_COLUMNS).distinct()
        .select("song_id", "title", "artist_id", "year", round_seconds("duration").alias("duration"))
    )


def songs_lake(catalog: DataFrame) -> DataFrame:
    """Every catalog record projected to the song columns; repeats and fractional durations kept."""
    return catalog.select(*SONGS_COLUMNS)


# ---------------------------------------------------------------- artists


def artists_upsert(catalog: DataFrame) -> DataFrame:
    """One row per artist_id; name, location and coordinates from its first record."""
    first = first_by_key(catalog, ["artist_id"], CATALOG_POSITION, [src for src, _ in _ARTIST_FIELDS])
    return first.select("artist_id", *[F.col(s).alias(d) for s, d in _ARTIST_FIELDS])


def artists_warehouse(catalog: DataFrame) -> DataFrame:
    """Distinct (artist_id, name, location, latitude, longitude) tuples over all records."""
    return catalog.select("artist_id", *[F.col(s).alias(d) for s, d in _ARTIST_FIELDS]).distinct()


def artists_lake(catalog: DataFrame) -> DataFrame:
    """One row per artist_id, all four attributes taken together from one of its records."""
    return artists_upsert(catalog)


# ---------------------------------------------------------------- users


def users_upsert(events: DataFrame) -> DataFrame:
    """One row per user with a play: names and gender of the first play, level of the last.

    Spark has to sort rows to pick one by its position in the log.  So plays of a file that say the same of a user are
    first hashed into one row with its first and last line; only those few rows are sorted.
    """
    said = ["firstName", "lastName", "gender"]
    alike = filter_plays(events).groupBy("userId", *said, "level", "source_file").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    return first_and_last_by_key(
        alike, ["userId"], ["source_file", "first_line"], said, ["level"], last_order=["source_file", "last_line"]
    ).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def _user_columns(plays: DataFrame) -> DataFrame:
    return plays.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def users_warehouse(events: DataFrame) -> DataFrame:
    """Distinct user tuples over plays; a user who changed level or name appears once per tuple."""
    return _user_columns(filter_plays(events)).distinct()


def users_lake(events: DataFrame) -> DataFrame:
    """The user columns of every play, one row per play."""
    return _user_columns(filter_plays(events))


# ---------------------------------------------------------------- time


def time_from_timestamps(start_times: DataFrame, weekday_style: str) -> DataFrame:
    """Calendar parts for a one-column DataFrame of distinct ``start_time`` values."""
    return start_times.select("start_time", *calendar_parts("start_time", weekday_style))


def time_upsert(events: DataFrame) -> DataFrame:
    """One row per distinct play millisecond (UTC), Monday = 0."""
    ts = filter_has_time(filter_plays(events)).select("ts").distinct()
    return time_from_timestamps(ts.select(epoch_ms_to_timestamp("ts").alias("start_time")), "monday0")


def time_warehouse(songplays: DataFrame) -> DataFrame:
    """One row per distinct fact date, at midnight with hour 0, Sunday = 0."""
    days = songplays.where(F.col("start_date").isNotNull()).select("start_date").distinct()
    return time_from_timestamps(days.select(F.col("start_date").cast("timestamp_ntz").alias("start_time")), "sunday0")


def warehouse_fact_dates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """start_date of every warehouse fact, without building the facts.

    Plays shrink to distinct (date, song, artist) before they meet the catalog,
    so a popular song is a row a day however often it is played.
    """
    plays = filter_plays(events).select(
        timestamp_to_date(epoch_ms_to_second("ts")).alias("start_date"), "song", "artist").distinct()
    records = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    return plays.join(records, ["song", "artist"], "left_semi").select("start_date")


def time_lake(events: DataFrame, zone: str = LAKE_TIME_ZONE) -> DataFrame:
    """One row per distinct local wall-clock second in ``zone``, with a weekday name."""
    local = filter_has_time(filter_plays(events)).select(epoch_ms_to_local("ts", zone).alias("start_time")).distinct()
    return time_from_timestamps(local, "name")


# ---------------------------------------------------------------- songplays


def first_match_lookup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play with song_id and artist_id of its first catalog match (NULL without one)."""
    return lookup_first_match(filter_plays(events), songs_upsert(catalog), artists_upsert(catalog))


def songplays_upsert_rows(events: DataFrame, catalog: DataFrame | None = None, songs: DataFrame | None = None,
                          artists: DataFrame | None = None) -> DataFrame:
    """Fact rows of every play before ids are assigned, with source_file and line_no kept for ordering.

    The lookup uses ``songs`` and ``artists`` as stored dimension tables when
    given, else the dimensions built from ``catalog``.
    """
    if songs is None or artists is None:
        songs, artists = songs_upsert(catalog), artists_upsert(catalog)
    matched = lookup_first_match(filter_plays(events), songs, artists)
    start = epoch_ms_to_timestamp("ts")
    return matched.select(
        "source_file",
        "line_no",
        start.alias("start_time"),
        timestamp_to_date(start).alias("start_date"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_upsert(events: DataFrame, catalog: DataFrame | None = None, first_id: int = 1,
                     songs: DataFrame | None = None, artists: DataFrame | None = None) -> DataFrame:
    """Every play as a fact row; dense ids from ``first_id`` in (start_time NULLs first, source_file, line_no).

    The id order uses play columns only and the lookup keeps exactly one row
    per play, so the plays are numbered first and looked up afterwards: the
    numbering materialises only the plays, and the join runs once.  What only
    the order needs does not move on to the lookup.
    """
    if songs is None or artists is None:
        songs, artists = songs_upsert(catalog), artists_upsert(catalog)
    start = epoch_ms_to_timestamp("ts")
    raw = filter_plays(events)
    plays = raw.select(
        "source_file", "line_no", start.alias("start_time"),
        F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), "song", "artist", "length",
    )
    numbered = dense_ids(plays, ["start_time", "source_file", "line_no"], start=first_id, id_col="songplay_id")
    matched = lookup_first_match(numbered.drop(*LOG_POSITION), songs, artists, salt_by=["songplay_id"], hot_from=raw)
    return matched.withColumn("start_date", timestamp_to_date("start_time")).select(*SONGPLAYS_COLUMNS)


WAREHOUSE_FACT = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
LAKE_FACT = WAREHOUSE_FACT[1:]


def songplays_warehouse_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays joined to every catalog record of the same title and artist, before ids are assigned."""
    pairs = join_plays_catalog(filter_plays(events), catalog, ("song_id", "artist_id"))
    distinct = pairs.select(
        epoch_ms_to_second("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).distinct()
    return distinct.select("*", timestamp_to_date("start_time").alias("start_date"))


def songplays_warehouse(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays joined to every catalog record of the same title and artist; ids from 0."""
    rows = songplays_warehouse_rows(events, catalog)
    return dense_ids(rows, WAREHOUSE_FACT, start=0, id_col="songplay_id").select(*SONGPLAYS_COLUMNS)


def songplays_lake_rows(events: DataFrame, catalog: DataFrame, zone: str = LAKE_TIME_ZONE) -> DataFrame:
    """Catalog-matched plays in local time with year and month, repeats included, before ids are assigned."""
    plays = filter_has_time(filter_plays(events))
    pairs = join_plays_catalog(plays, catalog, ("song_id", "artist_id"))
    facts = pairs.select(
        F.floor(F.col("ts") / 1000).cast("long").alias("utc_second"),
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )
    local = epoch_ms_to_local(F.col("utc_second") * 1000, zone)
    return facts.select("utc_second", local.alias("start_time"), *LAKE_FACT, F.year(local).alias("year"),
                           F.month(local).alias("month"))


def merged_files(events: DataFrame) -> DataFrame:
    """The log files that events came from, each with its last line."""
    return events.groupBy("source_file").agg(F.max("line_no").alias("last_line"))


def lake_month() -> Column:
    """Months since year 0 of a lake row."""
    return F.col("year") * 12 + F.col("month")


def songplays_lake(events: DataFrame, catalog: DataFrame, zone: str = LAKE_TIME_ZONE) -> DataFrame:
    """Catalog-matched plays in local time with year and month, duplicates removed on the UTC second.

    Ids follow from the rows' content, so a retried task writes the ids that the lost one did.
    """
    rows = songplays_lake_rows(events, catalog, zone)
    return content_ids(rows, lake_month(), ["utc_second", *LAKE_FACT], "songplay_id").drop("utc_second")


def plays_catalog_time(events: DataFrame, catalog: DataFrame, zone: str = LAKE_TIME_ZONE) -> DataFrame:
    """Matched play/record pairs with the local start_time and its year and month from the time dimension."""
    plays = filter_has_time(filter_plays(events))
    pairs = join_plays_catalog(plays, catalog, ("song_id", "artist_id")).select(
        "source_file", "line_no", "song_id", "artist_id", epoch_ms_to_local("ts", zone).alias("start_time")
    )
    seconds = plays.select(epoch_ms_to_local("ts", zone).alias("start_time"))
    return join_plays_catalog_time(pairs, time_lake(events, zone), hot_from=seconds).select(
        "source_file", "line_no", "song_id", "artist_id", "start_time", "year", "month"
    )



def joined_star(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact of a stored upsert star with what the four dimensions say of it; NULL where they have no row."""
    facts = star["songplays"].select("songplay_id", "start_time", "user_id", "session_id", "song_id", "artist_id")
    users = star["users"].select("user_id", "first_name", "last_name", F.col("level").alias("current_level"))
    return (
        facts.join(star["time"].select("start_time", "hour", "weekday"), "start_time", "left")
        .join(users, "user_id", "left")
        .join(star["songs"].select("song_id", "title"), "song_id", "left")
        .join(star["artists"].select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
        .select(*facts.columns, "hour", "weekday", "first_name", "last_name", "current_level", "title", "artist_name")
    )
