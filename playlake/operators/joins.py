"""Play-to-catalog matching and dimension joins.

All joins are equi-joins on exact text: no trimming, case folding or Unicode
normalisation, and NULL keys never match.  No side is forced to broadcast: the
catalog grows with the data, so the planner (and adaptive execution, from
measured sizes) picks the strategy.  Plays concentrate on a few popular songs,
so the play-to-catalog joins split hot keys explicitly
(:mod:`playlake.operators.skew`): the keys are found from a small sample of
the plays, their plays are spread over several tasks and only their catalog
rows are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.functions import round_seconds
from playlake.operators.skew import hot_keys, salted_join

# Fraction of the plays sampled to find hot join keys.
SKEW_SAMPLE_FRACTION = 0.01


def join_song_artist(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs inner-joined to artists on artist_id: song_id, title, duration, artist_id, name, location."""
    return songs.join(artists, "artist_id").select(
        "song_id", "title", "duration", "artist_id", "name", "location"
    )


def find_song(songs: DataFrame, artists: DataFrame, title: str, name: str, seconds: int) -> DataFrame:
    """song_id, artist_id and artist name of every song with this title, artist name and whole-second duration."""
    return (
        join_song_artist(songs, artists)
        .where((F.col("title") == F.lit(title)) & (F.col("name") == F.lit(name))
               & (F.col("duration") == F.lit(seconds).cast("long")))
        .select("song_id", "artist_id", "name")
    )


def match_keys(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """The lookup side of the first-match join: one row per (title, name, duration).

    ``songs`` has whole-second durations and one row per song_id, ``artists``
    one row per artist_id.  Several songs may share a key; the smallest song_id
    wins, with its own artist_id.
    """
    return (
        songs.join(artists.select("artist_id", "name"), "artist_id")
        .groupBy("title", "name", "duration")
        .agg(F.min_by(F.struct("song_id", "artist_id"), F.col("song_id")).alias("m"))
        .select(
            F.col("title").alias("_m_title"),
            F.col("name").alias("_m_name"),
            F.col("duration").alias("_m_duration"),
            F.col("m.song_id").alias("song_id"),
            F.col("m.artist_id").alias("artist_id"),
        )
    )


def lookup_first_match(plays: DataFrame, songs: DataFrame, artists: DataFrame,
                       sample_fraction: float = SKEW_SAMPLE_FRACTION, salt_by=("source_file", "line_no"),
                       hot_from: DataFrame | None = None) -> DataFrame:
    """Attach song_id and artist_id of the first matching catalog song to every play.

    A play matches when song = title, artist = the stored name of the song's
    artist and round(length) = the song's whole-second duration.  Exactly one
    output row per input play; both ids NULL without a match.  Hot songs are
    looked for in ``hot_from``: the same plays before costly steps, if any.
    Plays are many and wide, songs few: the songs are hashed, no play is sorted.
    """
    keys = match_keys(songs, artists)
    play_keys = [F.col("song"), F.col("artist"), round_seconds("length")]
    lookup_keys = [F.col("_m_title"), F.col("_m_name"), F.col("_m_duration")]
    hot = hot_keys(plays if hot_from is None else hot_from, play_keys, sample_fraction)
    joined = salted_join(plays, keys, play_keys, lookup_keys, "left", list(salt_by), hot, hashed=True)
    return joined.drop("_m_title", "_m_name", "_m_duration")


def join_plays_catalog(plays: DataFrame, catalog: DataFrame, catalog_cols=("song_id", "artist_id", "duration"),
                       sample_fraction: float = SKEW_SAMPLE_FRACTION, salt_by=("source_file", "line_no")) -> DataFrame:
    """Pair each play with every catalog record of the same title and artist name (may multiply rows)."""
    cat = catalog.select(
        F.col("title").alias("_c_title"), F.col("artist_name").alias("_c_artist"), *catalog_cols
    )
    play_keys = [F.col("song"), F.col("artist")]
    cat_keys = [F.col("_c_title"), F.col("_c_artist")]
    hot = hot_keys(plays, play_keys, sample_fraction)
    return salted_join(plays, cat, play_keys, cat_keys, "inner", list(salt_by), hot).drop("_c_title", "_c_artist")


def join_plays_catalog_time(pairs: DataFrame, time: DataFrame, sample_fraction: float = SKEW_SAMPLE_FRACTION,
                            salt_by=("source_file", "line_no"), hot_from: DataFrame | None = None) -> DataFrame:
    """Attach year and month of the local-time dimension row of each pair's start_time.

    ``time`` must hold one row per start_time, so this join never multiplies
    rows; a second holding a large share of the pairs is split like a hot song.
    ``hot_from`` holds the start_time of the plays behind the pairs, so that
    finding hot seconds does not run the join that made the pairs.
    """
    dim = time.select(F.col("start_time").alias("_t_start"), "year", "month")
    hot = hot_keys(pairs if hot_from is None else hot_from, [F.col("start_time")], sample_fraction)
    joined = salted_join(pairs, dim, [F.col("start_time")], [F.col("_t_start")], "inner", list(salt_by), hot)
    return joined.drop("_t_start")
