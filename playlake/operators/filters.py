"""Row filters and projections over activity-log events and star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def filter_plays(events: DataFrame) -> DataFrame:
    """Keep plays: rows whose page is exactly 'NextSong' (case-sensitive)."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def filter_has_artist(events: DataFrame) -> DataFrame:
    """Keep rows with a non-empty artist (the CSV export's notion of a play); NULL is dropped too."""
    return events.where(F.col("artist") != F.lit(""))


def filter_has_time(events: DataFrame) -> DataFrame:
    """Keep rows with a non-NULL event time."""
    return events.where(F.col("ts").isNotNull())


def filter_logged_in_user(events: DataFrame) -> DataFrame:
    """Keep rows that carry a user id (logged-out events have userId '')."""
    return events.where(F.col("userId") != F.lit(""))


def matched_plays(songplays: DataFrame) -> DataFrame:
    """Keep fact rows that resolved to a catalog song or artist."""
    return songplays.where(F.col("song_id").isNotNull() | F.col("artist_id").isNotNull())


def project_rename(df: DataFrame, mapping) -> DataFrame:
    """Select, reorder and rename columns.

    ``mapping`` is a list of ``(source, target)`` pairs or a dict; a source may be
    a column name, a 0-based position or a Column expression.
    """
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    cols = []
    for src, dst in pairs:
        if isinstance(src, int):
            src = df.columns[src]
        c = F.col(src) if isinstance(src, str) else src
        cols.append(c.alias(dst))
    return df.select(cols)


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    """Whole-row DISTINCT over ``cols`` (all columns by default); NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def drop_copies(df: DataFrame) -> DataFrame:
    """Drop redelivered copies (identical rows at the same file and line) with a hash-based DISTINCT."""
    return df.distinct()


def preview(df: DataFrame, n: int = 5, order=None) -> DataFrame:
    """The first ``n`` rows; ordered by ``order`` when given, so the preview repeats from run to run."""
    return (df.orderBy(*order) if order else df).limit(n)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate daily batches by column name, keeping duplicates."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
