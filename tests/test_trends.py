"""Charts, retention, concurrent streams and repaired matches compared with SQL, and on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from playlake.jobs import trends as jobs
from playlake.plans import repair, trends
from playlake.schemas import CATALOG_SONGS_SCHEMA, LOG_EVENTS_SCHEMA
from tests.oracle import assert_same

HOUR = 3_600_000


@pytest.mark.parametrize("name", ["weekly_song_charts", "weekly_retention", "peak_streams", "play_match_repair"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, getattr(jobs, name.upper() + "_SQL"))


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def play(line, session, item, ts, length=60.0, **other):
    return {"source_file": "f", "line_no": line, "page": "NextSong", "sessionId": session, "itemInSession": item, "ts": ts, "length": length,
            "userId": str(session), "song": "s", "artist": "a", **other}


def test_streams_across_an_hour_and_back_to_back(spark):
    rows = [
        play(1, 1, 0, HOUR - 30_000),  # runs 30 s into the next hour
        play(2, 2, 0, HOUR + 30_000),  # starts as the first one ends
        play(3, 2, 1, HOUR + 40_000, 0.4),  # ends the play before it and never runs itself
        play(4, 3, 0, HOUR + 35_000),
        play(4, 3, 0, HOUR + 35_000),  # delivered twice
    ]
    got = [tuple(r) for r in trends.peak_streams(frame(spark, LOG_EVENTS_SCHEMA, rows)).orderBy("hour_start").collect()]
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    assert got == [(at(0), 1, 1, at(HOUR - 30_000)), (at(HOUR), 3, 2, at(HOUR + 35_000))]


def test_empty_log(spark):
    none = frame(spark, LOG_EVENTS_SCHEMA, [])
    for report in (trends.weekly_charts, trends.weekly_retention, trends.peak_streams):
        assert report(none).collect() == []


def test_near_matches(spark):
    record = {"source_file": "c", "record_no": 1, "artist_id": "A", "artist_name": "Die  Straße", "title": "Größe", "duration": 100.0, "num_songs": 1, "year": 0}
    catalog = frame(spark, CATALOG_SONGS_SCHEMA, [{**record, "song_id": "S2"}, {**record, "record_no": 2, "song_id": "S1", "duration": 200.0}])
    rows = [
        play(1, 1, 0, 0, 100.0, song="Größe", artist="Die  Straße"),
        play(2, 1, 1, 0, 190.0, song=" GRÖSSE", artist="die strasse "),
        play(3, 1, 2, 0, None, song="größe", artist="Die Straße"),
        play(4, 1, 3, 0, 100.0, song="Grosse", artist="Die Straße"),
        play(5, 1, 4, 0, 100.0, song=None),
    ]
    got = repair.repair_matches(frame(spark, LOG_EVENTS_SCHEMA, rows), catalog).orderBy("line_no").collect()
    assert [(r.match, r.song_id) for r in got] == [("exact", "S2"), ("near", "S1"), ("near", "S1"), ("none", None), ("none", None)]
