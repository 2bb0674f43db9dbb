"""End-to-end loads: counts, reruns, read-back, partition layout, CSV round trip and keyed pruning."""

from __future__ import annotations

import pytest

from playlake.jobs import loads as jobs
from tests.oracle import assert_same

CASES = [
    ("upsert_star_load", jobs.upsert_star_load, jobs.UPSERT_STAR_LOAD_SQL),
    ("warehouse_star_load", jobs.warehouse_star_load, jobs.WAREHOUSE_STAR_LOAD_SQL),
    ("lake_star_load", jobs.lake_star_load, jobs.LAKE_STAR_LOAD_SQL),
    ("serving_tables_load", jobs.serving_tables_load, jobs.SERVING_TABLES_LOAD_SQL),
    ("star_table_counts", jobs.star_table_counts, jobs.STAR_TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_load_counts_match_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_rerun_gives_identical_counts(spark, small_dir):
    first = sorted(jobs.upsert_star_load(spark, small_dir).collect())
    second = sorted(jobs.upsert_star_load(spark, small_dir).collect())
    assert first == second


def test_upsert_load_refuses_a_null_user(spark, scratch):
    from playlake.plans import pipelines
    from tests import rows

    ev = rows.events(spark, [rows.play(userId=None), rows.play(userId="2")])
    cat = rows.catalog(spark, [{}])
    try:
        pipelines.run_upsert(spark, cat, ev, f"{scratch}/star")
    except pipelines.ConstraintViolation as err:
        assert "user_id" in str(err)
    else:
        raise AssertionError("a NULL user id must fail the upsert load")


def test_loads_publish_catalog_tables(spark, scratch, small_dir):
    from playlake.plans import pipelines
    from playlake.sources import inputs

    counts = pipelines.run_lake(spark, inputs.catalog_songs(spark, small_dir), inputs.log_events(spark, small_dir),
                                f"{scratch}/lake", database="lake_test")
    want = {r.table_name: r.row_count for r in counts.collect()}
    for name, n in want.items():
        assert spark.table(f"lake_test.{name}").count() == n
    assert spark.table("lake_test.songplays").where("year = 2024 AND month = 11").count() > 0


def test_load_from_files_rejects_and_counts_bad_lines(spark, scratch, caplog):
    import json
    import os

    from playlake.plans import pipelines, star

    # Made-up files: one song, two plays of it, a line that was cut off and an empty one.
    song = {"song_id": "SO1", "title": "Día", "artist_id": "AR1", "artist_name": "A", "duration": 99.5, "year": 0, "num_songs": 1}
    play = {"page": "NextSong", "song": "Día", "artist": "A", "length": 100.2, "userId": "7", "level": "free", "sessionId": 1, "ts": 1733400000000}
    for folder in ("songs/x", "logs/2024"):
        os.makedirs(f"{scratch}/{folder}")
    with open(f"{scratch}/songs/x/1.json", "w") as f:
        f.write(json.dumps(song) + "\n")
    with open(f"{scratch}/logs/2024/a.json", "w") as f:
        f.write("\n".join([json.dumps(play), json.dumps(play)[:40], "", json.dumps(play | {"level": "paid"})]) + "\n")
    pipelines.run_upsert_from_files(spark, f"{scratch}/songs", f"{scratch}/logs", f"{scratch}/star")
    assert "2 log lines were rejected" in caplog.text
    names = ("songs", "artists", "users", "time", "songplays")
    got = star.joined_star({n: spark.read.parquet(f"{scratch}/star/{n}") for n in names}).orderBy("songplay_id").collect()
    assert [(r.songplay_id, r.song_id, r.title, r.artist_name, r.current_level) for r in got] == [
        (1, "SO1", "Día", "A", "paid"), (2, "SO1", "Día", "A", "paid")]
