"""Streaming aggregates: hourly plays and listeners, and the users table with latest level.

Spark's state holds the totals.  After each micro-batch the whole result is written to a new folder below ``out_dir``, and the
table's name is pointed at it in one step.  Readers therefore always find the result of a finished batch, and a batch that is
repeated after a failure gives the same result again.  No watermark is set: late events still count in their hour.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.functions import epoch_ms_to_timestamp
from playlake.operators.filters import filter_has_time, filter_plays
from playlake.plans.tables import publish
from playlake.schemas import LOG_EVENTS_SCHEMA, LOG_POSITION
from playlake.sources.sinks import write_parquet

HOUR_MS = 3_600_000


def read_log_stream(spark: SparkSession, source_dir: str, file_format: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Activity-log rows (source_file, line_no and the eighteen fields) from files arriving in ``source_dir``."""
    reader = spark.readStream.schema(LOG_EVENTS_SCHEMA).format(file_format).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def hourly_play_groups(events: DataFrame) -> DataFrame:
    """Plays per (UTC hour, user): the state each hourly count is derived from."""
    plays = filter_has_time(filter_plays(events))
    hour = epoch_ms_to_timestamp(F.floor(F.col("ts") / HOUR_MS) * HOUR_MS)
    return plays.groupBy(hour.alias("window_start"), "userId").agg(F.count(F.lit(1)).alias("plays"))


def latest_user_groups(events: DataFrame) -> DataFrame:
    """Per user with a play: names and gender of the first play, level of the last (by arrival position)."""
    plays = filter_plays(events)
    pos = F.struct(*LOG_POSITION)
    return plays.groupBy(F.col("userId").alias("user_id")).agg(
        F.min_by(F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender"),
                 pos).alias("_first"),
        F.max_by("level", pos).alias("level"),
    ).select("user_id", "_first.first_name", "_first.last_name", "_first.gender", "level")


def _run(groups: DataFrame, result: Callable[[DataFrame], DataFrame], name: str, out_dir: str, wait: bool) -> StreamingQuery:
    database, table = name.split(".")

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        write_parquet(result(batch), path)
        publish(batch.sparkSession, database, table, path)

    query = (
        groups.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def _by_hour(per_user: DataFrame) -> DataFrame:
    return per_user.groupBy("window_start").agg(F.sum("plays").alias("plays"), F.count("*").alias("listeners"))


def run_hourly_plays(spark: SparkSession, source_dir: str, name: str, out_dir: str, file_format: str = "parquet",
                     max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Process the log files in ``source_dir`` not yet seen; ``name`` (database.table) has window_start, plays and distinct listeners per UTC hour."""
    stream = read_log_stream(spark, source_dir, file_format, max_files_per_trigger)
    return _run(hourly_play_groups(stream), _by_hour, name, out_dir, wait)


def run_users_latest_level(spark: SparkSession, source_dir: str, name: str, out_dir: str, file_format: str = "parquet",
                           max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Process the log files in ``source_dir`` not yet seen; ``name`` (database.table) has each user's first names and latest level."""
    stream = read_log_stream(spark, source_dir, file_format, max_files_per_trigger)
    return _run(latest_user_groups(stream), lambda users: users, name, out_dir, wait)
