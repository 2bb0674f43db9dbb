"""Plays that miss their catalog song by another spelling, spacing or length, matched to the nearest record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.operators.filters import filter_plays
from playlake.operators.joins import SKEW_SAMPLE_FRACTION, lookup_first_match
from playlake.operators.skew import hot_keys, salted_join
from playlake.plans.star import artists_upsert, songs_upsert
from playlake.schemas import LOG_POSITION


def alike_key(text: str) -> Column:
    """Equal for texts that differ only in case and in the number of spaces between and around words; accents count."""
    return F.trim(F.regexp_replace(F.upper(text), " +", " "))


def repair_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play with its song and how it was found: 'exact', 'near' or 'none'.

    Plays without an exact match take the record with a like title and artist name whose duration is nearest; ties and plays
    without a length take the smallest ids.  Each different title, artist and length is looked up once, and
    the plays of a popular song are then spread over several tasks.
    """
    length = F.coalesce(F.col("length").cast("string"), F.lit(""))
    plays = filter_plays(events).select(*LOG_POSITION, "song", "artist", "length", length.alias("length_text")).distinct()
    asked = plays.where("song IS NOT NULL AND artist IS NOT NULL").select("song", "artist", "length", "length_text").distinct()
    exact = lookup_first_match(asked, songs_upsert(catalog), artists_upsert(catalog), salt_by=("song", "artist", "length_text"))
    records = catalog.select(
        alike_key("title").alias("like_title"), alike_key("artist_name").alias("like_name"), "duration",
        F.col("song_id").alias("near_song"), F.col("artist_id").alias("near_artist")).distinct()
    like = (alike_key("song") == F.col("like_title")) & (alike_key("artist") == F.col("like_name")) & F.col("song_id").isNull()
    apart = F.coalesce(F.abs(F.col("duration") - F.col("length")), F.lit(0.0))
    nearest = F.min(F.when(F.col("near_song").isNotNull(), F.struct(apart.alias("apart"), "near_song", "near_artist")))
    found = exact.join(records, like, "left").groupBy("song", "artist", "length_text", "song_id", "artist_id").agg(nearest.alias("near")).select(
        F.col("song").alias("for_song"), F.col("artist").alias("for_artist"), F.col("length_text").alias("for_length"),
        F.when(F.col("song_id").isNotNull(), "exact").when(F.col("near").isNotNull(), "near").otherwise("none").alias("match"),
        F.coalesce("song_id", "near.near_song").alias("song_id"), F.coalesce("artist_id", "near.near_artist").alias("artist_id"))
    keys = [F.col("song"), F.col("artist"), F.col("length_text")]
    joined = salted_join(plays, found, keys, [F.col("for_song"), F.col("for_artist"), F.col("for_length")], "left", LOG_POSITION,
                         hot_keys(plays, keys, SKEW_SAMPLE_FRACTION))
    return joined.select(*LOG_POSITION, F.coalesce("match", F.lit("none")).alias("match"), "song_id", "artist_id")
