"""Jobs for approximate listening statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlake.plans import approx
from playlake.sources import inputs


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per reported song and artist, from fixed-size sketches."""
    return approx.approx_listeners_per_song(inputs.log_events(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile play length per level."""
    return approx.approx_play_length_quantiles(inputs.log_events(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song and artist pairs with at least 0.075% of all plays (every pair above 0.1% is included)."""
    return approx.frequent_songs(inputs.log_events(spark, data_dir))
