"""How listening changes over time: weekly charts, returning listeners, and songs playing at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import epoch_ms_to_timestamp, round_seconds, timestamp_to_date
from playlake.operators.filters import filter_has_time, filter_logged_in_user, filter_plays
from playlake.operators.keyed import first_by_key
from playlake.schemas import LOG_POSITION

HOUR_MS = 3_600_000


def week_start(ts: str) -> Column:
    """The Monday of the UTC week that epoch milliseconds fall into."""
    return F.trunc(timestamp_to_date(epoch_ms_to_timestamp(ts)), "week")


def _played_once(plays: DataFrame, cols: list[str]) -> DataFrame:
    """One play for each position of a session: the first to arrive.  Redelivered files and retried events add none."""
    position = ["sessionId", "itemInSession"]
    return first_by_key(plays.select(*position, *cols, *LOG_POSITION), position, LOG_POSITION, cols)


def weekly_charts(events: DataFrame, places: int = 100) -> DataFrame:
    """The ``places`` most played songs of every week, each with its place last week, best place so far and weeks in the chart.

    A song is its exact title and artist; equal counts are ordered by both.  Songs are counted before they are ranked, and
    each task passes on only the best of a week; the history of a song is taken from the charts alone.
    """
    plays = filter_has_time(filter_plays(events)).where("song IS NOT NULL AND artist IS NOT NULL")
    once = _played_once(plays, ["ts", "song", "artist", "userId"])
    counts = once.groupBy(week_start("ts").alias("week_start"), "song", "artist").agg(
        F.count("*").alias("plays"), F.count_distinct("userId").alias("listeners"))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("plays"), "song", "artist"))
    chart = counts.withColumn("rank", place).where(F.col("rank") <= places)
    song = Window.partitionBy("song", "artist").orderBy("week_start")
    so_far = song.rowsBetween(Window.unboundedPreceding, 0)
    week_before = F.lag("week_start").over(song) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "rank", "song", "artist", "plays", "listeners", F.when(week_before, F.lag("rank").over(song)).alias("last_rank"),
        F.min("rank").over(so_far).alias("best_rank"), F.count("*").over(so_far).cast("int").alias("weeks"))


def weekly_retention(events: DataFrame) -> DataFrame:
    """For users grouped by the week of their first play, how many play in each later week, up to the last week with a play.

    Weeks in which none of a group play have a row too.  A user's plays shrink to one row a week before they are joined.
    """
    weeks = filter_has_time(filter_logged_in_user(filter_plays(events))).select("userId", week_start("ts").alias("week")).distinct()
    seen = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("userId")))
    week_no = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = seen.groupBy("cohort_week", week_no.alias("week_no")).agg(F.count("*").alias("active"))  # one row a pair of weeks
    sizes = active.where("week_no = 0").select("cohort_week", F.col("active").alias("users"))
    last = active.agg(F.max(F.expr("date_add(cohort_week, 7 * week_no)")).alias("last"))  # one row
    to_last = (F.date_diff("last", "cohort_week") / 7).cast("int")
    grid = sizes.join(F.broadcast(last)).select("cohort_week", F.explode(F.sequence(F.lit(0), to_last)).alias("week_no"), "users")
    kept = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort_week", "week_no"], "left").select(
        "cohort_week", "week_no", "users", kept.alias("active"), (kept / F.col("users")).alias("retention"))


def peak_streams(events: DataFrame) -> DataFrame:
    """For each UTC hour, how many plays ran in it, the most that ran at one moment, and the first such moment.

    A play runs for its length in whole seconds, or until the session's next play starts.  Plays are cut at the hours they
    span, so hours are worked on apart.  Starts and ends add up by millisecond first: however many plays an
    hour has, the running total goes over 3.6 million rows at most.
    """
    plays = _played_once(filter_has_time(filter_plays(events)).where("length IS NOT NULL"), ["ts", "length"])
    following = F.lead("ts").over(Window.partitionBy("sessionId").orderBy("ts", "itemInSession"))
    runs = plays.select("ts", F.least(F.col("ts") + 1000 * round_seconds("length"), following).alias("stop")).where("stop > ts")
    hour_of = lambda ms: F.floor(ms / HOUR_MS)
    cut = runs.select("ts", "stop", F.explode(F.sequence(hour_of(F.col("ts")), hour_of(F.col("stop") - 1))).alias("hour"))
    begins = F.struct(F.greatest("ts", F.col("hour") * HOUR_MS).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least("stop", (F.col("hour") + 1) * HOUR_MS).alias("at"), F.lit(-1).alias("change"))
    changes = cut.select("hour", F.inline(F.array(begins, ends))).groupBy("hour", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"))
    running = changes.withColumn("running", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    peak = F.max(F.struct("running", (-F.col("at")).alias("before")))
    return running.groupBy("hour").agg(F.sum("begun").alias("streams"), peak.alias("peak")).select(
        epoch_ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"), "streams", F.col("peak.running").alias("peak"),
        epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_at"))
