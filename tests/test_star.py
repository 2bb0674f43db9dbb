"""Star-schema tables under the three profiles, each compared with a SQL statement of the same result."""

from __future__ import annotations

import pytest

from playlake.jobs import star as jobs
from tests.oracle import assert_same

CASES = [
    ("songs_upsert", jobs.songs_upsert, jobs.SONGS_UPSERT_SQL),
    ("songs_warehouse", jobs.songs_warehouse, jobs.SONGS_WAREHOUSE_SQL),
    ("songs_lake", jobs.songs_lake, jobs.SONGS_LAKE_SQL),
    ("artists_upsert", jobs.artists_upsert, jobs.ARTISTS_UPSERT_SQL),
    ("artists_warehouse", jobs.artists_warehouse, jobs.ARTISTS_WAREHOUSE_SQL),
    ("artists_lake", jobs.artists_lake, jobs.ARTISTS_LAKE_SQL),
    ("users_upsert", jobs.users_upsert, jobs.USERS_UPSERT_SQL),
    ("users_warehouse", jobs.users_warehouse, jobs.USERS_WAREHOUSE_SQL),
    ("users_lake", jobs.users_lake, jobs.USERS_LAKE_SQL),
    ("time_upsert", jobs.time_upsert, jobs.TIME_UPSERT_SQL),
    ("time_warehouse", jobs.time_warehouse, jobs.TIME_WAREHOUSE_SQL),
    ("time_lake", jobs.time_lake, jobs.TIME_LAKE_SQL),
    ("first_match_lookup", jobs.first_match_lookup, jobs.FIRST_MATCH_LOOKUP_SQL),
    ("songplays_upsert", jobs.songplays_upsert, jobs.SONGPLAYS_UPSERT_SQL),
    ("matched_plays", jobs.matched_plays, jobs.MATCHED_PLAYS_SQL),
    ("songplays_warehouse", jobs.songplays_warehouse, jobs.SONGPLAYS_WAREHOUSE_SQL),
    ("plays_catalog_join", jobs.plays_catalog_join, jobs.PLAYS_CATALOG_JOIN_SQL),
    ("plays_catalog_time_join", jobs.plays_catalog_time_join, jobs.PLAYS_CATALOG_TIME_JOIN_SQL),
    ("song_artist_join", jobs.song_artist_join, jobs.SONG_ARTIST_JOIN_SQL),
    ("find_song", jobs.find_song, jobs.FIND_SONG_SQL),
    ("catalog_first_record_per_file", jobs.catalog_first_record_per_file, jobs.CATALOG_FIRST_RECORD_PER_FILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_star_tables_match_sql(spark, mid_dir, name, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_star_tables_match_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_songplays_lake_ids_unique_and_rows_match(spark, mid_dir):
    from tests.oracle import duck

    df = jobs.songplays_lake(spark, mid_dir)
    ids = df.select("songplay_id")
    assert ids.count() == ids.distinct().count()
    sql = """
    WITH plays AS (SELECT * FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL),
    pairs AS (SELECT p.*, c.song_id, c.artist_id FROM plays p JOIN catalog_songs c
              ON p.song = c.title AND p.artist = c.artist_name),
    d AS (SELECT DISTINCT ts // 1000 AS s, userId, level, song_id, artist_id, sessionId, location, userAgent FROM pairs)
    SELECT 0 AS songplay_id,
           (make_timestamp(s * 1000000) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles' AS start_time,
           userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent,
           year((make_timestamp(s * 1000000) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles') AS year,
           month((make_timestamp(s * 1000000) AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles') AS month
    FROM d"""
    assert duck(mid_dir) is not None
    assert_same(df, mid_dir, sql, drop=("songplay_id",))
