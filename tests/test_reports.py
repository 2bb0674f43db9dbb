"""Listening, catalog and data-quality reports compared with SQL statements of the same results."""

from __future__ import annotations

import pytest

from playlake.jobs import reports as jobs
from playlake.plans import reports as plans
from tests.oracle import assert_same

NAMES = [
    "match_rate_daily", "unmatched_play_titles", "catalog_duplicate_songs", "artist_name_variants",
    "top_songs", "top_artists", "plays_by_hour_weekday", "daily_plays_by_level", "daily_active_users",
    "session_summary", "user_listening_summary", "repeat_listens", "plays_by_state",
    "artist_listener_counts", "song_year_plays", "duplicate_events_report", "late_events_report",
    "log_quality_report", "star_constraint_report", "inactivity_sessions", "paid_conversion",
    "listening_streaks", "next_song_preferences", "churn_after_downgrade",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_report_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job = getattr(jobs, name)
    sql = getattr(jobs, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), data_dir, sql)


def test_listening_summary_takes_the_level_of_the_last_line_in_bounded_tasks(spark):
    day = 86_400_000
    rows = [("a", 9, "u", 1, "NextSong", 2 * day - 1, "free"), ("a", 2, "u", 1, "NextSong", 2 * day, "free"), ("b", 1, "u", 2, "Home", 2 * day, "free"),
            ("b", 3, "u", 2, "Home", 2 * day, "paid"), ("b", 3, "u", 2, "Home", 2 * day, "paid"), ("c", 1, "u", 2, "NextSong", None, "free"),
            ("a", 5, "v", 3, "Home", None, "paid"), ("a", 6, "w", 4, "NextSong", -1, "paid"), ("a", 7, "w", 4, "Home", -2, "free")]
    events = spark.createDataFrame(rows, "source_file string, line_no int, userId string, sessionId long, page string, ts long, level string")
    found = {r.user_id: (r.plays, r.sessions, r.latest_level) for r in plans.user_listening_summary(events).collect()}
    assert found == {"u": (3, 2, "paid"), "v": (0, 1, None), "w": (1, 1, "paid")}
    once = plans._one_per_position(events, ["userId"])
    assert once.count() == 8
    assert once.rdd.getNumPartitions() == plans.DEDUPLICATION_TASKS * int(spark.conf.get("spark.sql.shuffle.partitions"))
