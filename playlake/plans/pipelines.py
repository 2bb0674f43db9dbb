"""End-to-end loads: the star schema under each profile, and the serving tables.

Each load reads its inputs once, writes every table into a new folder below
``out`` and returns one row per table with the number of rows written, counted
from what was stored.  Because the folders are new, a rerun starts from empty
tables and writes identical ones.  Stored tables are read back where a later
step depends on them (the fact lookup reads the stored songs and artists, the
warehouse time table reads the stored facts), as the loads they model do.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.keyed import check_constraints, table_counts
from playlake.plans import serving, star
from playlake.plans.incremental import parse_log_lines, store_valid
from playlake.schemas import EXTRACT_COLUMNS, LOG_POSITION, STAR_NOT_NULL, STAR_PRIMARY_KEYS
from playlake.sources.csv_files import read_event_csv, read_quoted_csv, write_quoted_csv
from playlake.sources.sinks import read_keyed, read_small_files, write_parquet, write_partitioned
from playlake.sources.text_files import numbered_lines, read_catalog_json

log = logging.getLogger(__name__)

# Not-null columns declared by the upsert profile's tables.
UPSERT_NOT_NULL = {
    "songplays": ["songplay_id", "user_id"],
    "users": ["user_id"],
    "songs": ["song_id", "artist_id"],
    "artists": ["artist_id"],
    "time": ["start_time"],
}


class ConstraintViolation(Exception):
    """A load produced rows that break a declared key or not-null constraint."""


def _violations(report: DataFrame) -> list:
    return [r.asDict() for r in report.where(F.col("violations") > 0).collect()]


def _publish(spark: SparkSession, database: str | None, out: str, names) -> None:
    """Point ``database.<name>`` at each table just written (see :func:`playlake.plans.tables.publish`)."""
    if database is None:
        return
    from playlake.plans.tables import publish

    for name in names:
        publish(spark, database, name, f"{out}/{name}")


def _at_once(*steps: Callable[[], object]) -> None:
    """Run steps that don't need each other at the same time: while one has few tasks left, the others use the free cores.

    All have ended when this returns or raises what the first failed step raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


def run_upsert(spark: SparkSession, catalog: DataFrame, events: DataFrame, out: str,
               database: str | None = None) -> DataFrame:
    """Load the star with keyed upserts: songs, artists and users first, then time and every play.

    Fails with :class:`ConstraintViolation` when a stored table breaks its key or
    not-null constraints; otherwise, with ``database``, publishes the tables there.
    """
    _at_once(
        lambda: write_parquet(star.songs_upsert(catalog), f"{out}/songs"),
        lambda: write_parquet(star.artists_upsert(catalog), f"{out}/artists"),
        lambda: write_parquet(star.users_upsert(events), f"{out}/users"),
    )
    songs, artists = spark.read.parquet(f"{out}/songs"), spark.read.parquet(f"{out}/artists")
    _at_once(
        lambda: write_parquet(star.songplays_upsert(events, songs=songs, artists=artists), f"{out}/songplays"),
        lambda: write_parquet(star.time_upsert(events), f"{out}/time"),
    )
    stored = {t: spark.read.parquet(f"{out}/{t}") for t in ("songs", "artists", "users", "time", "songplays")}
    bad = _violations(check_constraints(stored, STAR_PRIMARY_KEYS, UPSERT_NOT_NULL))
    if bad:
        raise ConstraintViolation(f"upsert load at {out} breaks constraints: {bad}")
    _publish(spark, database, out, stored)
    return table_counts(stored)


def stage(spark: SparkSession, catalog: DataFrame, events: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Copy both inputs unchanged into staging tables; log fields as text except length."""
    text_events = events.select(*[
        F.col(c) if c in ("source_file", "line_no", "length") else F.col(c).cast("string").alias(c)
        for c in events.columns
    ])
    write_parquet(catalog, f"{out}/staging_songs")
    write_parquet(text_events, f"{out}/staging_events")
    return spark.read.parquet(f"{out}/staging_songs"), spark.read.parquet(f"{out}/staging_events")


def typed_events(staged: DataFrame) -> DataFrame:
    """Staged text converted to the types of log events; text that is no number of its type becomes NULL."""
    types = {"itemInSession": "int", "registration": "double", "sessionId": "long", "status": "int", "ts": "long"}
    return staged.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in staged.columns])


def run_warehouse(spark: SparkSession, catalog: DataFrame, events: DataFrame, out: str,
                  database: str | None = None) -> DataFrame:
    """Stage, then build the star with distinct-row inserts; the facts come before time.

    Key and not-null violations are reported in the log, never fail the load.
    With ``database``, the seven tables are published there.
    """
    staging_songs, staging_events = stage(spark, catalog, events, out)
    ev = typed_events(staging_events)
    write_parquet(star.songplays_warehouse(ev, staging_songs), f"{out}/songplays")
    write_parquet(star.users_warehouse(ev), f"{out}/users")
    write_parquet(star.songs_warehouse(staging_songs), f"{out}/songs")
    write_parquet(star.artists_warehouse(staging_songs), f"{out}/artists")
    write_parquet(star.time_warehouse(spark.read.parquet(f"{out}/songplays")), f"{out}/time")
    names = ["staging_songs", "staging_events", "songs", "artists", "users", "time", "songplays"]
    stored = {t: spark.read.parquet(f"{out}/{t}") for t in names}
    star_tables = {t: stored[t] for t in names[2:]}
    bad = _violations(check_constraints(star_tables, STAR_PRIMARY_KEYS, STAR_NOT_NULL))
    if bad:
        log.warning("warehouse load at %s: constraint violations %s", out, bad)
    _publish(spark, database, out, stored)
    return table_counts(stored)


def run_lake(spark: SparkSession, catalog: DataFrame, events: DataFrame, out: str,
             database: str | None = None) -> DataFrame:
    """Write the five lake datasets; songs by (year, artist_id), time and songplays by (year, month).

    The dataset ``merged_files`` beside them tells later merges which log lines are in.  With ``database``, the
    datasets are published there.
    """
    songs = star.songs_lake(catalog)
    write_partitioned(songs, f"{out}/songs", ["year", "artist_id"], method="range")
    write_parquet(star.artists_lake(catalog), f"{out}/artists")
    write_parquet(star.users_lake(events), f"{out}/users")
    write_partitioned(star.time_lake(events), f"{out}/time", ["year", "month"])
    write_partitioned(star.songplays_lake(events, catalog), f"{out}/songplays", ["year", "month"])
    write_parquet(star.merged_files(events), f"{out}/merged_files")
    stored = {t: spark.read.parquet(f"{out}/{t}") for t in ("artists", "users", "time", "songplays")}
    stored = {"songs": read_small_files(spark, f"{out}/songs", songs.schema, ["year", "artist_id"])} | stored
    _publish(spark, database, out, stored)
    return table_counts(stored)


def run_serving(spark: SparkSession, csv_events: DataFrame, out: str, num_buckets: int | None = None,
                positions: bool = False) -> DataFrame:
    """Write the quoted play extract and the three keyed serving tables; return data row counts.

    With ``positions``, plays_by_user_session also has source_file and line_no of the row that won each key.
    """
    extract = serving.play_extract(csv_events)
    write_quoted_csv(extract.select(*EXTRACT_COLUMNS), f"{out}/extract")
    tables = {
        "plays_by_session": serving.plays_by_session(extract),
        "plays_by_user_session": serving.plays_by_user_session(extract, LOG_POSITION if positions else ()),
        "listeners_by_song": serving.listeners_by_song(extract),
    }
    for table, rows in tables.items():
        serving.write_serving_table(rows, f"{out}/{table}", table, num_buckets)
    stored = {"extract": read_quoted_csv(spark, f"{out}/extract", EXTRACT_COLUMNS)}
    for table in tables:
        stored[table] = read_keyed(spark, f"{out}/{table}")
    return table_counts(stored)


def read_files(spark: SparkSession, song_root: str, log_root: str, out: str, glob: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """Catalog records and log events from trees of raw files, for one load into ``out``.

    Log lines that are not one complete JSON object are rejected and counted (see :func:`store_valid`).  A malformed
    catalog record fails the load.  Files are read and parsed once; ``out`` keeps the records as catalog_songs and log_events.
    """
    store_valid(parse_log_lines(numbered_lines(spark, log_root, glob)), f"{out}/log_events")
    write_parquet(read_catalog_json(spark, song_root, glob), f"{out}/catalog_songs")
    return spark.read.parquet(f"{out}/catalog_songs"), spark.read.parquet(f"{out}/log_events")


def run_upsert_from_files(spark: SparkSession, song_root: str, log_root: str, out: str, glob: str = "*.json") -> DataFrame:
    """:func:`run_upsert` over a catalog JSON tree and a tree of daily JSON-lines log files."""
    return run_upsert(spark, *read_files(spark, song_root, log_root, out, glob), out)


def run_warehouse_from_files(spark: SparkSession, song_root: str, log_root: str, out: str, glob: str = "*.json") -> DataFrame:
    """:func:`run_warehouse` over a catalog JSON tree and a tree of daily JSON-lines log files."""
    return run_warehouse(spark, *read_files(spark, song_root, log_root, out, glob), out)


def run_lake_from_files(spark: SparkSession, song_root: str, log_root: str, out: str, glob: str = "*.json") -> DataFrame:
    """:func:`run_lake` over a catalog JSON tree and a tree of daily JSON-lines log files."""
    return run_lake(spark, *read_files(spark, song_root, log_root, out, glob), out)


def run_serving_from_files(spark: SparkSession, csv_root: str, out: str, num_buckets: int | None = None) -> DataFrame:
    """:func:`run_serving` over a folder of daily CSV exports; plays_by_user_session keeps file and line of each row."""
    return run_serving(spark, read_event_csv(spark, csv_root), out, num_buckets, positions=True)
