"""Data-quality reports over the activity log and the warehouse-profile star.

Redelivered copies (rows sharing source_file and line_no) are collapsed by an
aggregation on that position, which reduces a large group of copies on the map
side.  Neighbouring lines are compared within blocks of a file's lines, never
through a window over a whole file, so one very large file is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch_ms_to_timestamp
from playlake.operators.keyed import check_constraints
from playlake.plans import star
from playlake.schemas import LOG_FIELDS, STAR_NOT_NULL, STAR_PRIMARY_KEYS


def _fingerprint(events: DataFrame) -> Column:
    """SHA-256 of a row's log fields, NULLs included; -0.0 counts as 0.0, as where numbers are compared."""
    types = dict(events.dtypes)
    fields = [(F.col(f) + F.lit(0.0)).alias(f) if types[f] == "double" else F.col(f) for f in LOG_FIELDS]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


#: Lines of a file that are compared together.
BLOCK_LINES = 4096


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """Per log file: rows, distinct lines, redelivered rows, and lines repeating the previous line.

    Rows are compared by their SHA-256, so whole rows are read once and never
    shuffled.  A block of a file's lines, with the last line of the block before,
    collapses copies, counts them and finds lines equal to the line before.
    """
    block = F.expr(f"line_no div {BLOCK_LINES}")
    blocks_of_line = F.when((F.col("line_no") + 1) % BLOCK_LINES == 0, F.array(block, block + 1)).otherwise(F.array(block))
    lines = events.select("source_file", "line_no", _fingerprint(events).alias("_row"), F.explode(blocks_of_line).alias("_block")).repartition(
        "source_file", "_block").groupBy("source_file", "_block", "line_no", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    same = Window.partitionBy("source_file", "_block", "_row").orderBy("line_no")
    own = lines.withColumn("_repeats", F.lag("line_no").over(same) == F.col("line_no") - 1).where(block.eqNullSafe(F.col("_block")))
    return own.groupBy("source_file", "_block").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_repeats") & (F.col("line_no") > 1)).alias("retries"),
    ).groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.sum("lines").alias("lines"), F.sum("retries").alias("retries"),
    ).select("source_file", "rows", "lines", (F.col("rows") - F.col("lines")).alias("redelivered"), "retries")


def file_date(source_file) -> F.Column:
    """The yyyy-mm-dd date in a daily log file name, NULL for a name without one."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def late_events_report(events: DataFrame) -> DataFrame:
    """Per log file: distinct lines, events of an earlier or later UTC day, and the largest lateness."""
    lines = events.groupBy("source_file", "line_no").agg(F.first("ts").alias("ts"))
    day = F.to_date(epoch_ms_to_timestamp("ts"))
    fd = file_date("source_file")
    midnight_ms = F.unix_date(fd).cast("long") * F.lit(86_400_000)
    late = F.col("ts").isNotNull() & (day < fd)
    early = F.col("ts").isNotNull() & (day > fd)
    return lines.groupBy("source_file").agg(
        F.first(fd).alias("file_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.count_if(early).alias("early"),
        F.max(F.when(late, F.floor((midnight_ms - F.col("ts")) / 1000))).cast("long").alias("max_lag_s"),
    )


# Named log checks: a row violates a check when its condition is true.
LOG_CHECKS = {
    "null_ts": "ts IS NULL",
    "play_without_song": "page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL)",
    "logged_in_without_user": "auth = 'Logged In' AND userId = ''",
    "anonymous_with_user": "auth <> 'Logged In' AND userId <> ''",
    "nonpositive_length": "length <= 0",
    "unknown_level": "level IS NULL OR level NOT IN ('free', 'paid')",
}


def log_quality_report(events: DataFrame) -> DataFrame:
    """One row per named check with the number of log rows that fail it.

    Check flags are summed per (source_file, line_no) and then overall, so the
    repeated-line count (rows beyond the first per position) comes from the
    same single aggregation.
    """
    flags = {name: F.coalesce(F.expr(cond), F.lit(False)).cast("long") for name, cond in LOG_CHECKS.items()}
    per_line = events.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(n) for n, v in flags.items()]
    )
    totals = per_line.agg(
        *[F.sum(n).alias(n) for n in flags], F.sum(F.col("_n") - 1).alias("repeated_line")
    )
    names = ["null_ts", "play_without_song", "logged_in_without_user", "anonymous_with_user",
             "nonpositive_length", "repeated_line", "unknown_level"]
    return totals.select(
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias("violations"))
            for n in names
        ])).alias("c")
    ).select("c.*")


def star_constraint_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Not-null and primary-key violations of the warehouse-profile star, one row per declared check."""
    songplays = star.songplays_warehouse(events, catalog)
    tables = {
        "songs": star.songs_warehouse(catalog),
        "artists": star.artists_warehouse(catalog),
        "users": star.users_warehouse(events),
        "time": star.time_warehouse(songplays),
        "songplays": songplays,
    }
    return check_constraints(tables, STAR_PRIMARY_KEYS, STAR_NOT_NULL)
