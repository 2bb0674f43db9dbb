"""Edge cases on small made-up rows: ties, rounding, time zones, NULLs, spellings and text quirks."""

from __future__ import annotations

import datetime as dt

from playlake.functions import calendar_parts, day_of_week, epoch_ms_to_local, round_seconds
from playlake.operators.joins import join_plays_catalog
from playlake.operators.keyed import check_constraints, upsert_columns, upsert_rows
from playlake.plans import serving, star
from playlake.schemas import LOG_EVENTS_SCHEMA
from tests import rows


def test_logged_out_event_is_not_a_user(spark):
    ev = rows.events(spark, [
        rows.play(userId="7"),
        {"page": "Home", "auth": "Logged Out", "userId": "", "firstName": None, "lastName": None, "gender": None},
    ])
    assert [r.user_id for r in star.users_upsert(ev).collect()] == ["7"]


def test_level_change_and_new_surname(spark):
    ev = rows.events(spark, [
        rows.play(userId="5", lastName="Old", level="free"),
        rows.play(userId="5", lastName="New", level="paid"),
    ])
    up = star.users_upsert(ev).collect()
    assert [(r.last_name, r.level) for r in up] == [("Old", "paid")]
    assert star.users_warehouse(ev).count() == 2
    assert star.users_lake(ev).count() == 2


def test_null_level_on_last_play_wins(spark):
    ev = rows.events(spark, [rows.play(userId="5", level="free"), rows.play(userId="5", level=None)])
    assert star.users_upsert(ev).first().level is None
    target = spark.createDataFrame([("5", "A", "B", "F", "paid")], "user_id string, first_name string, "
                                   "last_name string, gender string, level string")
    batch = spark.createDataFrame([("5", "X", "Y", "M", None, "f", 1)], "user_id string, first_name string, "
                                  "last_name string, gender string, level string, source_file string, line_no int")
    merged = upsert_columns(target, batch, ["user_id"], ["level"], ["source_file", "line_no"]).first()
    assert (merged.first_name, merged.level) == ("A", None)
    replaced = upsert_rows(target, batch, ["user_id"], ["source_file", "line_no"]).first()
    assert (replaced.first_name, replaced.level) == ("X", None)


def test_two_plays_same_ts_give_one_time_row_two_facts(spark):
    ev = rows.events(spark, [rows.play(ts=1541105830796),
                             rows.play(ts=1541105830796, itemInSession=1, song="Other", artist="Band", length=200.0)])
    cat = rows.catalog(spark, [{}, {"song_id": "SO2", "title": "Other"}])
    assert star.time_upsert(ev).count() == 1
    assert star.time_lake(ev).count() == 1
    assert star.songplays_upsert(ev, cat).count() == 2
    assert star.songplays_lake(ev, cat).count() == 2


def test_same_title_artist_duration_two_songs(spark):
    cat = rows.catalog(spark, [{"song_id": "SO2"}, {"song_id": "SO1"}])
    ev = rows.events(spark, [rows.play()])
    matched = star.first_match_lookup(ev, cat).collect()
    assert [(r.song_id, r.artist_id) for r in matched] == [("SO1", "AR1")]
    assert join_plays_catalog(ev.where("page = 'NextSong'"), cat).count() == 2


def test_artist_with_two_spellings(spark):
    cat = rows.catalog(spark, [
        {"song_id": "SO1", "artist_name": "The Band", "title": "A"},
        {"song_id": "SO2", "artist_name": "Band, The", "title": "B"},
    ])
    ev = rows.events(spark, [rows.play(song="B", artist="Band, The", length=200.0),
                             rows.play(song="A", artist="The Band", length=200.0)])
    got = {r.line_no: r.song_id for r in star.first_match_lookup(ev, cat).collect()}
    assert got == {1: None, 2: "SO1"}
    plays = ev.where("page = 'NextSong'")
    assert join_plays_catalog(plays, cat).count() == 2
    assert star.artists_warehouse(cat).count() == 2
    assert star.artists_upsert(cat).first().name == "The Band"


def test_rounding_ties_go_away_from_zero(spark):
    cat = rows.catalog(spark, [{"duration": 200.5}])
    ev = rows.events(spark, [rows.play(length=200.6), rows.play(length=200.4)])
    got = {r.line_no: r.song_id for r in star.first_match_lookup(ev, cat).collect()}
    assert got == {1: "SO1", 2: None}
    vals = spark.createDataFrame([(200.5,), (200.49,), (-0.5,)], "x double").select(round_seconds("x")).collect()
    assert [v[0] for v in vals] == [201, 200, -1]
    assert star.songs_upsert(cat).first().duration == 201


def test_weekday_styles_and_iso_week(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 25, 10),), (dt.datetime(2018, 12, 31, 0),)], "t timestamp_ntz")
    out = df.select(day_of_week("t", "monday0").alias("m"), day_of_week("t", "sunday0").alias("s"),
                    day_of_week("t", "name").alias("n"), *calendar_parts("t", "monday0")).collect()
    assert (out[0].m, out[0].s, out[0].n) == (6, 0, "Sun")
    assert (out[1].week, out[1].year) == (1, 2018)


def test_daylight_saving_fold_gives_one_local_second(spark):
    ev = rows.events(spark, [rows.play(ts=1541320200000), rows.play(ts=1541323800000, itemInSession=1)])
    cat = rows.catalog(spark, [{}])
    local = spark.createDataFrame([(1541320200000,), (1541323800000,)], "ts long").select(
        epoch_ms_to_local("ts", "America/Los_Angeles").alias("t")).collect()
    assert {r.t for r in local} == {dt.datetime(2018, 11, 4, 1, 30)}
    assert star.time_lake(ev).count() == 1
    assert star.songplays_lake(ev, cat).count() == 2


def test_results_do_not_depend_on_session_time_zone(spark):
    ev = rows.events(spark, [rows.play(ts=1541320200123)])
    before = star.time_upsert(ev).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = star.time_upsert(ev).collect()
        lake = star.time_lake(ev).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after
    assert before[0].start_time == dt.datetime(2018, 11, 4, 8, 30, 0, 123000)
    assert lake[0].start_time == dt.datetime(2018, 11, 4, 1, 30)


def test_null_ts_dropped_from_time_and_null_key_reported(spark):
    ev = rows.events(spark, [rows.play(ts=None), rows.play(userId="2")])
    assert star.time_upsert(ev).count() == 1
    facts = star.songplays_upsert(ev, rows.catalog(spark, [{}])).orderBy("songplay_id").collect()
    assert facts[0].start_time is None and facts[0].songplay_id == 1
    users = spark.createDataFrame([(None, "a"), ("1", "b"), ("1", "c")], "user_id string, level string")
    rep = {(r.column_name, r.rule): r.violations for r in
           check_constraints({"users": users}, {"users": "user_id"}, {"users": ["user_id"]}).collect()}
    assert rep == {("user_id", "not_null"): 1, ("user_id", "primary_key"): 2}


def test_empty_input_gives_empty_typed_output(spark):
    ev = spark.createDataFrame([], LOG_EVENTS_SCHEMA)
    cat = rows.catalog(spark, [{}]).limit(0)
    out = star.songplays_upsert(ev, cat)
    assert out.count() == 0
    assert dict(out.dtypes)["songplay_id"] == "bigint"
    assert star.users_upsert(ev).count() == 0


def test_same_named_users_and_replays_in_listeners(spark):
    csv = rows.csv_events(spark, [
        {"userId": "1", "firstName": "Sam", "lastName": "Roe"},
        {"userId": "2", "firstName": "Sam", "lastName": "Roe"},
        {"userId": "2", "firstName": "Sam", "lastName": "Roe", "itemInSession": "1"},
        {"artist": "", "page": "Home", "song": "", "length": ""},
    ])
    table = serving.listeners_by_song(serving.play_extract(csv))
    assert sorted(r.userId for r in table.collect()) == [1, 2]
    assert serving.plays_by_session(serving.play_extract(csv)).count() == 2


def test_full_name_keeps_the_space(spark):
    csv = rows.csv_events(spark, [{"firstName": "", "lastName": "Roe"}])
    table = serving.plays_by_user_session(serving.play_extract(csv)).first()
    assert table.name == " Roe"


def test_wrongly_decoded_text_passes_through(spark):
    # Made-up text in the form of UTF-8 read as Latin-1.
    mangled = "BeyoncÃ©"
    cat = rows.catalog(spark, [{"artist_name": mangled}])
    ev = rows.events(spark, [rows.play(artist=mangled), rows.play(artist="Beyoncé")])
    assert join_plays_catalog(ev, cat).select("line_no").collect()[0].line_no == 1
    csv = rows.csv_events(spark, [{"artist": mangled}])
    assert serving.play_extract(csv).first().artist == mangled


def test_partitioning_does_not_change_results(spark, small_dir):
    from playlake.sources import inputs

    ev, cat = inputs.log_events(spark, small_dir), inputs.catalog_songs(spark, small_dir)
    a = sorted(star.songplays_upsert(ev, cat).collect())
    b = sorted(star.songplays_upsert(ev.repartition(3), cat.repartition(5)).collect())
    assert a == b
    ids = [r.songplay_id for r in a]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert len(ids) == ev.where("page = 'NextSong'").count()


def test_two_batches_equal_their_union(spark):
    schema = "user_id string, first_name string, last_name string, gender string, level string"
    empty = spark.createDataFrame([], schema)
    pos = ", source_file string, line_no int"
    b1 = spark.createDataFrame([("1", "A", "B", "F", "free", "f1", 1), ("2", "C", "D", "M", "free", "f1", 2)],
                               schema + pos)
    b2 = spark.createDataFrame([("1", "X", "Y", "F", "paid", "f2", 1)], schema + pos)
    step = upsert_columns(upsert_columns(empty, b1, ["user_id"], ["level"], ["source_file", "line_no"]),
                          b2, ["user_id"], ["level"], ["source_file", "line_no"])
    once = upsert_columns(empty, b1.unionByName(b2), ["user_id"], ["level"], ["source_file", "line_no"])
    assert sorted(step.collect()) == sorted(once.collect())


def test_inactivity_gap_longer_than_thirty_minutes_starts_a_new_session(spark):
    from playlake.plans import reports

    t0 = 1541000000000
    ev = rows.events(spark, [
        {"ts": t0, "sessionId": 1}, rows.play(ts=t0 + 29 * 60_000, sessionId=1),
        {"ts": t0 + 59 * 60_000, "sessionId": 2},
        {"ts": t0 + 200 * 60_000, "sessionId": 2},
    ])
    got = sorted((r.events, r.plays, r.app_sessions) for r in reports.inactivity_sessions(ev).collect())
    assert got == [(1, 0, 1), (3, 1, 2)]
    ev2 = rows.events(spark, [{"ts": t0}, {"ts": t0 + 30 * 60_000}, {"ts": t0 + 60 * 60_000 + 1}])
    assert sorted(r.events for r in reports.inactivity_sessions(ev2).collect()) == [1, 2]


def test_listening_streak_ties_go_to_the_latest_run(spark):
    import datetime as dt_

    from playlake.plans import reports

    day = 86_400_000
    t0 = 1541030400000  # 2018-11-01 00:00 UTC
    ev = rows.events(spark, [rows.play(ts=t0 + d * day + 3_600_000) for d in (0, 1, 2, 4, 5, 6)]
                     + [rows.play(ts=t0 + 1 * day + 7_200_000)])
    r = reports.listening_streaks(ev).first()
    assert (r.active_days, r.longest_streak_days, r.longest_streak_end) == (6, 3, dt_.date(2018, 11, 7))
