"""Approximate statistics checked against brute-force exact answers within their stated error."""

from __future__ import annotations

import pytest

from playlake.jobs import approx as jobs
from tests.oracle import duck


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_listener_estimates_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.song, r.artist): (r.plays, r.listeners_est) for r in jobs.approx_listeners_per_song(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        "SELECT song, artist, count(*), count(DISTINCT userId) FROM log_events "
        "WHERE page = 'NextSong' AND userId <> '' GROUP BY song, artist").fetchall()
    assert len(got) == len(exact)
    close = 0
    for song, artist, plays, listeners in exact:
        g_plays, est = got[(song, artist)]
        assert g_plays == plays and est >= 1
        close += abs(est - listeners) <= 0.05 * listeners
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_length_quantiles_within_one_percent_rank(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    rows = jobs.approx_play_length_quantiles(spark, data_dir).collect()
    assert rows
    for r in rows:
        cond = "level IS NULL" if r.level is None else f"level = '{r.level}'"
        lengths = sorted(x[0] for x in con.execute(
            f"SELECT length FROM log_events WHERE page = 'NextSong' AND length IS NOT NULL AND {cond}").fetchall())
        assert r.plays == len(lengths)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert positions, f"{v} is not a length of level {r.level}"
            target = q * len(lengths)
            assert min(abs(p - target) for p in positions) <= 0.01 * len(lengths) + 1


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_top_songs_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    total = con.execute("SELECT count(*) FROM log_events WHERE page = 'NextSong'").fetchall()[0][0]
    exact = {(s, a): n for s, a, n in con.execute(
        "SELECT song, artist, count(*) FROM log_events WHERE page = 'NextSong' GROUP BY 1, 2").fetchall()}
    got = {(r.song, r.artist): (r.plays_est, r.share) for r in jobs.approx_top_songs(spark, data_dir).collect()}
    for pair, n in exact.items():
        if n >= 0.001 * total:
            assert pair in got
        if n < 0.0005 * total:
            assert pair not in got
    for pair, (est, share) in got.items():
        assert abs(est - exact[pair]) <= 0.0005 * total
        assert share == pytest.approx(est / total)
