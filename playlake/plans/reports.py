"""Listening reports over the activity log and the upsert-profile facts.

Every report is a grouping whose aggregates run partially before the shuffle,
so a user, day or song that holds a large share of the rows is reduced on the
map side.  Distinct counts over several columns are computed in two grouping
steps (first per group and member, then per group) rather than by one
multi-distinct aggregate that would copy every row once per distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlake.functions import day_of_week, epoch_ms_to_timestamp, round_seconds, state_code, timestamp_to_date
from playlake.operators.filters import filter_has_time, filter_logged_in_user, filter_plays
from playlake.operators.joins import match_keys
from playlake.plans import star
from playlake.schemas import LOG_POSITION

DAY_MS = 86_400_000

#: Tasks that drop redelivered rows, for each shuffle partition of the session.
DEDUPLICATION_TASKS = 4


def _one_per_position(events: DataFrame, cols) -> DataFrame:
    """Rows that repeat a (source_file, line_no) are redelivered copies; keep one.

    Copies are identical, so a DISTINCT over the position and the needed
    columns keeps one of each; it groups on the columns themselves and so runs
    as a hash aggregation.  Rows are dealt by blocks of a file's lines into more
    tasks than usual, since each task holds all its rows.
    """
    n = DEDUPLICATION_TASKS * int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = events.select(*LOG_POSITION, *[c for c in cols if c not in LOG_POSITION], F.shiftright("line_no", 12).alias("_block"))
    return rows.repartition(n, "source_file", "_block").distinct().drop("_block")


def _is_play():
    return F.col("page") == F.lit("NextSong")


def _matched_counts(events: DataFrame, catalog: DataFrame, *by) -> DataFrame:
    """Plays per (song, artist, length in seconds) and the ``by`` columns, with the first matching song_id and artist_id.

    Plays are counted before they meet the catalog, so a popular song does not
    bring all its plays into the join.  ``n`` is the number of plays.
    """
    groups = filter_plays(events).groupBy("song", "artist", round_seconds("length").alias("_seconds"), *by).agg(
        F.count(F.lit(1)).alias("n"))
    keys = match_keys(star.songs_upsert(catalog), star.artists_upsert(catalog))
    same = ((F.col("song") == F.col("_m_title")) & (F.col("artist") == F.col("_m_name"))
            & (F.col("_seconds") == F.col("_m_duration")))
    return groups.join(keys, same, "left").drop("_seconds", "_m_title", "_m_name", "_m_duration")


def match_rate_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per fact date: plays, plays with a matched song, and their ratio."""
    day = timestamp_to_date(epoch_ms_to_timestamp("ts")).alias("start_date")
    rows = _matched_counts(filter_has_time(events), catalog, day)
    return (
        rows.groupBy("start_date")
        .agg(F.sum("n").alias("plays"), F.sum(F.when(F.col("song_id").isNotNull(), F.col("n")).otherwise(0)).alias("matched"))
        .select("start_date", "plays", "matched", (F.col("matched") / F.col("plays")).cast("double").alias("match_rate"))
    )


def unmatched_play_titles(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist) pairs of plays without a song match: plays, listeners, and whether the title exists."""
    unmatched = _matched_counts(events, catalog, "userId").where(F.col("song_id").isNull())
    per_user = unmatched.groupBy("song", "artist", "userId").agg(F.sum("n").alias("n"))
    pairs = per_user.groupBy("song", "artist").agg(
        F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners")
    )
    titles = catalog.select(F.col("title").alias("_title")).distinct()
    return (
        pairs.join(titles, pairs.song == titles._title, "left")
        .select("song", "artist", "plays", "listeners", F.col("_title").isNotNull().alias("title_in_catalog"))
    )


def catalog_duplicate_songs(catalog: DataFrame) -> DataFrame:
    """Songs sharing title, artist name and whole-second duration under two or more song ids."""
    keyed = catalog.select("title", "artist_name", F.round("duration", 0).cast("long").alias("duration_s"), "song_id")
    per_song = keyed.groupBy("title", "artist_name", "duration_s", "song_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_song.groupBy("title", "artist_name", "duration_s")
        .agg(F.array_sort(F.collect_list("song_id")).alias("song_ids"), F.sum("n").cast("long").alias("records"),
             F.count(F.lit(1)).alias("_ids"))
        .where(F.col("_ids") >= 2)
        .drop("_ids")
    )


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids whose records spell the name in more than one way, with the first spelling."""
    per_name = catalog.groupBy("artist_id", "artist_name").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("source_file", "record_no")).alias("_first_pos")
    )
    return (
        per_name.groupBy("artist_id")
        .agg(
            F.array_sort(F.collect_list("artist_name")).alias("names"),
            F.sum("n").cast("long").alias("records"),
            F.min_by("artist_name", "_first_pos").alias("first_name"),
            F.count(F.lit(1)).alias("_names"),
        )
        .where(F.col("_names") >= 2)
        .select("artist_id", "names", "records", "first_name")
    )


def top_songs(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs among resolved plays, ties to the smaller song_id."""
    rows = _matched_counts(events, catalog, "userId").where(F.col("song_id").isNotNull())
    per_user = rows.groupBy("song_id", "userId").agg(F.sum("n").alias("n"))
    counts = per_user.groupBy("song_id").agg(F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    top = counts.orderBy(F.desc("plays"), "song_id").limit(k)
    songs = star.songs_upsert(catalog).select("song_id", "title", "artist_id")
    artists = star.artists_upsert(catalog).select("artist_id", "name")
    ranked = top.join(songs, "song_id", "left").join(artists, "artist_id", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("plays"), "song_id")).alias("rank"),
        "song_id", "title", "artist_id", "name", "plays", "listeners",
    )


def top_artists(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artists among resolved plays, ties to the smaller artist_id."""
    rows = _matched_counts(events, catalog, "userId").where(F.col("artist_id").isNotNull())
    # One pass over the plays: counts per (artist, user, song), then per artist.
    triples = rows.groupBy("artist_id", "userId", "song_id").agg(F.sum("n").alias("n"))
    per_artist = triples.groupBy("artist_id").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count_distinct("userId").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
    )
    top = per_artist.orderBy(F.desc("plays"), "artist_id").limit(k)
    names = star.artists_upsert(catalog).select("artist_id", "name")
    ranked = top.join(names, "artist_id", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("plays"), "artist_id")).alias("rank"),
        "artist_id", "name", "plays", "listeners", "songs",
    )


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    """Plays per (UTC weekday Monday = 0, hour): plays, listeners and the share of paid plays."""
    t = epoch_ms_to_timestamp("ts")
    plays = filter_has_time(filter_plays(events)).select(
        day_of_week(t, "monday0").alias("weekday"), F.hour(t).alias("hour"), "userId",
        (F.col("level") == F.lit("paid")).cast("int").alias("_paid"),
    )
    return _count_with_listeners(plays, ["weekday", "hour"], {"_paid": F.col("_paid")}).select(
        "weekday", "hour", "plays", "listeners", (F.col("_paid") / F.col("plays")).cast("double").alias("paid_share")
    )


def _count_with_listeners(rows: DataFrame, group, sums: dict | None = None) -> DataFrame:
    """plays (rows) and listeners (distinct userId) per group, plus sums of the given columns.

    Two grouping steps: per (group, userId) first, then per group, so no
    multi-distinct expansion is needed and both steps aggregate partially.
    """
    sums = sums or {}
    first = rows.groupBy(*group, "userId").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(n) for n, c in sums.items()])
    return first.groupBy(*group).agg(
        F.sum("_n").cast("long").alias("plays"), F.count(F.lit(1)).alias("listeners"),
        *[F.sum(n).alias(n) for n in sums],
    )


def _merge_groups(parts: list[DataFrame], key: list[str]) -> DataFrame:
    """Join per-group results on their group columns, NULL group values matching each other."""
    out = parts[0]
    for i, p in enumerate(parts[1:]):
        alias = f"_p{i}"
        p = p.select(*[F.col(c).alias(f"{alias}_{c}") for c in key], *[c for c in p.columns if c not in key])
        cond = [out[c].eqNullSafe(p[f"{alias}_{c}"]) for c in key]
        out = out.join(p, cond).drop(*[f"{alias}_{c}" for c in key])
    return out


def daily_plays_by_level(events: DataFrame) -> DataFrame:
    """Per (UTC date, level): plays, listeners, sessions and minutes listened."""
    plays = filter_has_time(filter_plays(events)).select(
        F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date"), "level", "userId", "sessionId", "length"
    )
    key = ["play_date", "level"]
    base = plays.groupBy(*key).agg(F.count(F.lit(1)).alias("plays"), (F.sum("length") / 60.0).alias("minutes"))
    listeners = plays.select(*key, "userId").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("listeners"))
    sessions = plays.select(*key, "sessionId").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("sessions"))
    return _merge_groups([base, listeners, sessions], key).select(*key, "plays", "listeners", "sessions", "minutes")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct active, listening and paid users."""
    rows = filter_logged_in_user(filter_has_time(events)).select(
        F.to_date(epoch_ms_to_timestamp("ts")).alias("activity_date"), "userId",
        _is_play().cast("int").alias("_play"), (F.col("level") == F.lit("paid")).cast("int").alias("_paid"),
    )
    per_user = rows.groupBy("activity_date", "userId").agg(
        F.max("_play").alias("_play"), F.max(F.coalesce("_paid", F.lit(0))).alias("_paid")
    )
    return per_user.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("_play").cast("long").alias("listening_users"),
        F.sum("_paid").cast("long").alias("paid_users"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per session: user, events, plays, distinct (song, artist) pairs, first and last event time."""
    rows = _one_per_position(events, ["sessionId", "userId", "page", "ts", "song", "artist"])
    base = rows.groupBy("sessionId").agg(
        F.max(F.when(F.col("userId") != F.lit(""), F.col("userId"))).alias("_user"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).alias("plays"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    songs = (
        rows.where(_is_play()).select("sessionId", "song", "artist").distinct()
        .groupBy("sessionId").agg(F.count(F.lit(1)).alias("songs"))
    )
    first_ts = epoch_ms_to_timestamp("_first")
    last_ts = epoch_ms_to_timestamp("_last")
    return base.join(songs, "sessionId", "left").select(
        F.col("sessionId").alias("session_id"),
        F.coalesce("_user", F.lit("")).alias("user_id"),
        "events",
        "plays",
        F.coalesce("songs", F.lit(0)).cast("long").alias("songs"),
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        ((F.col("_last") - F.col("_first")) / 1000.0).alias("duration_s"),
    )


def user_listening_summary(events: DataFrame) -> DataFrame:
    """Per user: plays, sessions, first and last play time, and the level of the latest event."""
    plays = events.select("*", _is_play().alias("play"))
    rows = filter_logged_in_user(_one_per_position(plays, ["userId", "play", "ts", "level", "sessionId"]))
    play_ts = F.when(F.col("play"), F.col("ts"))
    # Whole numbers are aggregated without sorting the rows: time of day and line make up one.
    in_day = F.shiftleft(F.pmod("ts", F.lit(DAY_MS)), 31) + F.col("line_no")
    parts = rows.groupBy("userId", "sessionId", "source_file", "level", F.floor(F.col("ts") / DAY_MS).alias("day")).agg(
        F.count_if("play").alias("plays"), F.min(play_ts).alias("first"), F.max(play_ts).alias("last"), F.max(in_day).alias("latest"))
    latest = F.when(F.col("day").isNotNull(), F.struct("day", F.shiftright("latest", 31).alias("time"), "source_file", "latest", "level"))
    sessions = parts.groupBy("userId", "sessionId").agg(
        F.sum("plays").alias("plays"), F.min("first").alias("first"), F.max("last").alias("last"), F.max(latest).alias("latest"))
    return sessions.groupBy(F.col("userId").alias("user_id")).agg(
        F.sum("plays").alias("plays"),
        F.count(F.lit(1)).alias("sessions"),
        epoch_ms_to_timestamp(F.min("first")).alias("first_play"),
        epoch_ms_to_timestamp(F.max("last")).alias("last_play"),
        F.max("latest")["level"].alias("latest_level"),
    )


def repeat_listens(events: DataFrame) -> DataFrame:
    """(user, song, artist) played at least twice: count and first and last time."""
    plays = filter_logged_in_user(filter_plays(events)).select(*LOG_POSITION, "userId", "song", "artist", "ts").distinct()
    return (
        plays.groupBy("userId", "song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
        .where(F.col("plays") >= 2)
        .select(F.col("userId").alias("user_id"), "song", "artist", "plays",
                epoch_ms_to_timestamp("_first").alias("first_ts"), epoch_ms_to_timestamp("_last").alias("last_ts"))
    )


def plays_by_state(events: DataFrame) -> DataFrame:
    """Plays and listeners per state code (text after the last comma of the location)."""
    plays = filter_plays(events).where(F.col("location").isNotNull()).select(
        state_code("location").alias("state"), "userId")
    return _count_with_listeners(plays, ["state"]).select("state", "plays", "listeners")


def artist_listener_counts(events: DataFrame) -> DataFrame:
    """Per reported artist text: plays, distinct listeners and distinct titles."""
    plays = filter_logged_in_user(filter_plays(events)).select("artist", "userId", "song")
    base = _count_with_listeners(plays, ["artist"])
    songs = plays.select("artist", "song").distinct().groupBy("artist").agg(F.count("song").alias("songs"))
    return _merge_groups([base, songs], ["artist"]).select("artist", "plays", "listeners", "songs")


def song_year_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved plays per song release year (0 reported as NULL): plays and distinct songs."""
    rows = _matched_counts(events, catalog).where(F.col("song_id").isNotNull())
    songs = star.songs_upsert(catalog).select("song_id", "year")
    per_song = rows.groupBy("song_id").agg(F.sum("n").alias("n"))
    joined = per_song.join(songs, "song_id")
    return joined.groupBy(F.when(F.col("year") != 0, F.col("year")).alias("year")).agg(
        F.sum("n").cast("long").alias("plays"), F.count(F.lit(1)).alias("songs"))


def user_level_history(events: DataFrame, chunk_ms: int = 3_600_000) -> DataFrame:
    """Slowly changing history of each user's level: one row per maximal run of equal levels.

    Rows are ordered per user by (ts, source_file, line_no); NULL level is a
    level of its own.  A window over all of one user's rows would put a very
    active user into one task, so the runs are found in two steps: first within
    (user, time chunk) groups, keeping only each chunk's first row and the rows
    where the level changes; then over those few candidate rows per user, which
    number at most the user's chunks plus level changes.
    """
    order = ["ts", *LOG_POSITION]
    rows = filter_logged_in_user(filter_has_time(events)).select(
        "userId", "level", *order, F.floor(F.col("ts") / chunk_ms).alias("_chunk"))
    w_chunk = Window.partitionBy("userId", "_chunk").orderBy(*order)
    candidates = rows.select(
        "userId", "level", *order,
        F.lag("level").over(w_chunk).alias("_prev"), F.row_number().over(w_chunk).alias("_rn"),
    ).where((F.col("_rn") == 1) | ~F.col("level").eqNullSafe(F.col("_prev")))
    w_user = Window.partitionBy("userId").orderBy(*order)
    starts = candidates.select(
        "userId", "level", *order,
        F.lag("level").over(w_user).alias("_prev"), F.row_number().over(w_user).alias("_rn"),
    ).where((F.col("_rn") == 1) | ~F.col("level").eqNullSafe(F.col("_prev")))
    valid_from = epoch_ms_to_timestamp("ts")
    next_from = F.lead(valid_from).over(w_user)
    return starts.select(
        F.col("userId").alias("user_id"), "level", valid_from.alias("valid_from"), next_from.alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )


def inactivity_sessions(events: DataFrame, gap_minutes: int = 30, chunk_ms: int = 86_400_000) -> DataFrame:
    """Split each user's activity into sessions; a gap longer than ``gap_minutes`` starts a new one.

    Returns one row per (user, session): user_id, session_start, session_end
    (first and last event time), events, plays, and app_sessions, the number
    of distinct app session ids inside, which shows where the app's own
    session ids and inactivity disagree.  Events with NULL ts or no user id
    are skipped; redelivered copies of a line count once.

    Sessions are found per (user, day) first with Spark's session windows,
    then sessions that touch across day boundaries are merged over those few
    summaries per user, so one very active user is not one task.
    """
    gap_ms = gap_minutes * 60_000
    rows = filter_logged_in_user(filter_has_time(
        _one_per_position(events, ["userId", "ts", "sessionId", "page"]))).select(
        "userId", "ts", "sessionId", _is_play().cast("int").alias("_play"),
        epoch_ms_to_timestamp("ts").alias("_t"), F.floor(F.col("ts") / chunk_ms).alias("_chunk"))
    pieces = rows.groupBy("userId", "_chunk", F.session_window("_t", f"{gap_minutes} minutes").alias("_w")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("events"),
        F.sum("_play").alias("plays"), F.collect_set("sessionId").alias("_sids"))
    w = Window.partitionBy("userId").orderBy("_first", "_last")
    starts = pieces.select(
        "*", (F.col("_first") - F.lag("_last").over(w) > gap_ms).alias("_gap"), F.row_number().over(w).alias("_rn"))
    numbered = starts.select(
        "*", F.sum(F.when((F.col("_rn") == 1) | F.col("_gap"), 1).otherwise(0)).over(w).alias("_session"))
    merged = numbered.groupBy("userId", "_session").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("events").alias("events"),
        F.sum("plays").alias("plays"), F.array_distinct(F.flatten(F.collect_list("_sids"))).alias("_sids"))
    return merged.select(
        F.col("userId").alias("user_id"), epoch_ms_to_timestamp("_first").alias("session_start"),
        epoch_ms_to_timestamp("_last").alias("session_end"), F.col("events").cast("long").alias("events"),
        F.col("plays").cast("long").alias("plays"), F.size("_sids").cast("long").alias("app_sessions"))


def paid_conversion(events: DataFrame) -> DataFrame:
    """Per user: first event, first paid-level event, days between them, and whether the user ever paid.

    Users whose first event is already paid have zero days; users never seen
    on the paid level have NULL first_paid and days_to_paid.
    """
    rows = filter_logged_in_user(filter_has_time(events))
    paid_ts = F.when(F.col("level") == F.lit("paid"), F.col("ts"))
    per_user = rows.groupBy("userId").agg(F.min("ts").alias("_first"), F.min(paid_ts).alias("_paid"))
    return per_user.select(
        F.col("userId").alias("user_id"),
        epoch_ms_to_timestamp("_first").alias("first_seen"),
        epoch_ms_to_timestamp("_paid").alias("first_paid"),
        ((F.col("_paid") - F.col("_first")) / 86_400_000.0).alias("days_to_paid"),
        F.col("_paid").isNotNull().alias("converted"),
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Per user: active days, the longest run of consecutive UTC days with a play, and when it ended.

    Plays are first reduced to one row per (user, day), so the window that
    finds runs of consecutive days sees at most one row per calendar day per
    user, however many plays a day holds.  Ties for the longest run go to the
    latest one.
    """
    days = (filter_logged_in_user(filter_has_time(filter_plays(events)))
            .select("userId", F.to_date(epoch_ms_to_timestamp("ts")).alias("day")).distinct())
    w = Window.partitionBy("userId").orderBy("day")
    runs = days.select("userId", "day", F.date_sub("day", F.row_number().over(w)).alias("_run"))
    per_run = runs.groupBy("userId", "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.max("day").alias("_end"))
    return per_run.groupBy("userId").agg(
        F.sum("_len").cast("long").alias("active_days"),
        F.max(F.struct("_len", "_end")).alias("_best"),
    ).select(F.col("userId").alias("user_id"), "active_days",
             F.col("_best._len").cast("long").alias("longest_streak_days"),
             F.col("_best._end").alias("longest_streak_end"))
