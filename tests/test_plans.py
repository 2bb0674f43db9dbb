"""Physical plan checks: no Python evaluation or Cartesian products, pushdown, and skew splitting."""

from __future__ import annotations

import pytest

from playlake.jobs import reports, serving, star
from playlake.plans import star as star_plans
from tests import rows

JOBS = [
    star.songs_upsert, star.artists_upsert, star.users_upsert, star.time_upsert, star.first_match_lookup,
    star.songplays_upsert, star.songplays_warehouse, star.plays_catalog_join, star.plays_catalog_time_join,
    serving.csv_events_typed, reports.session_summary, reports.duplicate_events_report,
    reports.user_listening_summary, reports.daily_plays_by_level, reports.top_songs, reports.log_quality_report,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan of {job.__name__}"


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = star.users_upsert(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<source_file:string,line_no:int,firstName:string,gender:string,lastName:string," \
           "level:string,page:string,userId:string>" in plan


def test_hot_play_key_is_split_and_results_stay_exact(spark):
    from playlake.operators.joins import join_plays_catalog, lookup_first_match

    # Made-up plays: one song takes a third of all plays.
    hot = [rows.play(song="Hit", artist="Band", length=200.0, userId=str(i % 50)) for i in range(3000)]
    cold = [rows.play(song=f"S{i}", artist="Band", length=200.0, userId=str(i % 50)) for i in range(6000)]
    ev = rows.events(spark, hot + cold).where("page = 'NextSong'")
    cat = rows.catalog(spark, [{"song_id": "SOHIT", "title": "Hit"}, {"song_id": "SOHIT2", "title": "Hit"}]
                       + [{"song_id": f"SO{i:05d}", "title": f"S{i}"} for i in range(0, 6000, 3)])
    songs, artists = star_plans.songs_upsert(cat), star_plans.artists_upsert(cat)
    matched = lookup_first_match(ev, songs, artists, sample_fraction=0.2).select("song_id")
    got = matched.collect()
    plan = matched._jdf.queryExecution().executedPlan().toString()
    counts = {}
    for r in got:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert counts["SOHIT"] == 3000
    assert counts[None] == 4000
    assert sum(counts.values()) == 9000
    assert "xxhash64(source_file" in plan and "explode(sequence(0" in plan
    pairs = join_plays_catalog(ev, cat, sample_fraction=0.2)
    assert pairs.where("song_id LIKE 'SOHIT%'").count() == 6000
    assert pairs.count() == 6000 + 2000


def test_hot_key_detection_is_bounded(spark):
    from playlake.operators.skew import hot_keys

    df = spark.range(100000).selectExpr("CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS k")
    found = hot_keys(df, [df.k], fraction=0.1, min_share=0.001)
    assert hot_keys(df, [df.k], fraction=0.1)[0][0] == (0,)
    assert [k for k, _ in found] == [(0,)]
    assert 0.28 < found[0][1] < 0.39


def test_catalog_lookup_sorts_no_plays(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cat = rows.catalog(spark, [{}])
        found = star_plans.first_match_lookup(rows.events(spark, [rows.play(), rows.play(song="Other")]), cat)
        plan = found._jdf.queryExecution().executedPlan().toString()
        ids = {r.song: r.song_id for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert ids == {"Song": "SO1", "Other": None}
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "ShuffledHashJoin" in last_join and "LeftOuter" in last_join


def test_users_are_hashed_before_they_are_sorted(spark):
    said = [("free", "f1", 1), ("paid", "f1", 2), ("free", "f1", 3), ("paid", "f2", 1), ("free", "f2", 2), ("paid", "f2", 3)]
    events = rows.events(spark, [rows.play(level=level, source_file=file, line_no=line, firstName=f"{file}-{line}")
                                 for level, file, line in said])
    users = star_plans.users_upsert(events)
    plan = users._jdf.queryExecution().executedPlan().toString()
    assert [(r.first_name, r.level) for r in users.collect()] == [("f1-1", "paid")]
    first_step = [line for line in plan.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate" in first_step
