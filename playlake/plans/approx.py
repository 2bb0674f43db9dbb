"""Approximate listening statistics with bounded error and memory.

* distinct listeners per song use HyperLogLog++ sketches (``approx_count_distinct``),
  merged across partitions, so memory per group is fixed whatever the audience;
* play-length percentiles use Greenwald-Khanna summaries (``percentile_approx``)
  with a rank error of 1/accuracy;
* frequent (song, artist) pairs are counted exactly with map-side partial
  aggregation and kept above a share threshold between the two bounds a caller
  allows, so the answer has no count error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.filters import filter_logged_in_user, filter_plays


def approx_listeners_per_song(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per reported (song, artist): exact plays and estimated distinct listeners (relative sd ``rsd``)."""
    plays = filter_logged_in_user(filter_plays(events))
    return plays.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.greatest(F.approx_count_distinct("userId", rsd), F.lit(1)).cast("long").alias("listeners_est"),
    )


def approx_play_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per level: exact play count and approximate 50th, 90th and 99th percentiles of play length."""
    plays = filter_plays(events).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return plays.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("_q")).select(
        "level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def frequent_songs(events: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """(song, artist) pairs holding at least ``min_share`` of all plays, with counts and shares.

    The total number of plays is one scalar computed first; counts per pair are
    exact.
    """
    plays = filter_plays(events).select("song", "artist")
    total = plays.count()
    if total == 0:
        return plays.select("song", "artist", F.lit(0).cast("long").alias("plays_est"),
                            F.lit(0.0).alias("share")).limit(0)
    counts = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays_est"))
    return counts.where(F.col("plays_est") >= F.lit(min_share * total)).select(
        "song", "artist", "plays_est", (F.col("plays_est") / F.lit(float(total))).alias("share"))
