"""Raw log lines and incremental loads: parse, stage, and merge a new batch into stored tables.

A new delivery arrives as raw JSON lines (source_file, line_no, value).  Valid
lines (one complete JSON object each) are typed like the activity log; the
rest are set aside with their file and line.  A parsed batch then merges into
the tables already built from earlier logs:

* users: stored names stay, new users take their first play's names, and every
  user's level becomes that of their last play;
* time: only timestamps not stored yet are inserted;
* songplays: new plays are appended, their dense ids continuing after the
  stored maximum.

Arrival order is every stored row first, then the batch in (source_file, line_no).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.operators.filters import filter_plays
from playlake.operators.keyed import insert_ignore, upsert_columns
from playlake.plans import star
from playlake.schemas import LOG_EVENT_SCHEMA, LOG_FIELDS, LOG_POSITION
from playlake.sources.json_files import LOG_JSON_PATHS, parse_json_lines, stage_json_paths
from playlake.sources.sinks import write_parquet

log = logging.getLogger(__name__)


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with ``is_valid`` and the eighteen typed log fields (NULL for invalid lines)."""
    return parse_json_lines(lines, LOG_EVENT_SCHEMA)


def valid_log_events(lines: DataFrame) -> DataFrame:
    """The valid lines of a raw delivery as log events: source_file, line_no and the typed fields."""
    return parse_log_lines(lines).where("is_valid").select(*LOG_POSITION, *LOG_FIELDS)


def invalid_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one complete JSON object (empty or cut off), with file, line and raw text."""
    parsed = parse_json_lines(lines.select(*LOG_POSITION, F.col("value").alias("_raw"), "value"), LOG_EVENT_SCHEMA)
    return parsed.where(~F.col("is_valid")).select(*LOG_POSITION, F.col("_raw").alias("value"))


def staged_lines(lines: DataFrame) -> DataFrame:
    """Every raw line in the all-text staging layout (length as double), with ``is_valid``."""
    return stage_json_paths(lines, LOG_JSON_PATHS, {"length": T.DoubleType()})


def stage_log_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage raw lines into the all-text staging layout (length as double).

    Returns ``(staged, rejected)``: valid lines through the ordered path list,
    and the invalid lines with their file and line number.
    """
    staged = staged_lines(lines)
    return (
        staged.where("is_valid").drop("is_valid"),
        staged.where(~F.col("is_valid")).select(*LOG_POSITION),
    )


def store_valid(parsed: DataFrame, path: str) -> int:
    """Write the valid rows of parsed or staged lines to ``path``; return how many lines were rejected.

    Both happen in one pass.  The number also goes to the log, as a warning.
    """
    seen = Observation("lines")
    counted = parsed.observe(seen, F.count_if(~F.col("is_valid")).alias("rejected"))
    write_parquet(counted.where("is_valid").drop("is_valid"), path)
    rejected = seen.get["rejected"]
    if rejected:
        log.warning("%d log lines were rejected, as they are not one complete JSON object", rejected)
    return rejected


def merge_users(stored_users: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Merge the batch's plays into a users table: stored names kept, latest level taken."""
    plays = filter_plays(batch_events).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        *LOG_POSITION,
    )
    return upsert_columns(stored_users, plays, ["user_id"], ["level"], LOG_POSITION)


def merge_time(stored_time: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Insert the batch's play timestamps that the time table does not hold yet."""
    new = star.time_upsert(batch_events)
    return insert_ignore(stored_time, new, ["start_time"], ["start_time"])


def append_songplays(stored_max_id: int, batch_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows for the batch's plays, numbered from ``stored_max_id + 1`` without gaps."""
    return star.songplays_upsert(batch_events, catalog, first_id=stored_max_id + 1)


def max_id(table: DataFrame, id_col: str = "songplay_id") -> int:
    """The largest id stored in ``table`` (0 when empty)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)
