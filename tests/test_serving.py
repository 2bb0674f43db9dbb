"""Serving tables, the CSV extract and the keyed lookups."""

from __future__ import annotations

import pytest

from playlake.jobs import serving as jobs
from tests.oracle import assert_same

CASES = [
    ("csv_events_typed", jobs.csv_events_typed, jobs.CSV_EVENTS_TYPED_SQL, False),
    ("play_extract", jobs.play_extract, jobs.PLAY_EXTRACT_SQL, False),
    ("plays_by_session", jobs.plays_by_session, jobs.PLAYS_BY_SESSION_SQL, False),
    ("plays_by_user_session", jobs.plays_by_user_session, jobs.PLAYS_BY_USER_SESSION_SQL, False),
    ("listeners_by_song", jobs.listeners_by_song, jobs.LISTENERS_BY_SONG_SQL, False),
    ("song_at", jobs.song_at, jobs.SONG_AT_SQL, False),
    ("session_playlist", jobs.session_playlist, jobs.SESSION_PLAYLIST_SQL, True),
    ("song_listeners", jobs.song_listeners, jobs.SONG_LISTENERS_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_serving_matches_sql(spark, request, which, name, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)
