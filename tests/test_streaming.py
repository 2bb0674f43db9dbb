"""Streaming jobs: results after files arrive in two deliveries, after a stop, and after a rerun."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from playlake.sources import inputs
from playlake.streaming import aggregates, landing
from tests.oracle import assert_same, duck

HOURLY_SQL = """
SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start, count(*) AS plays,
       count(DISTINCT userId) AS listeners
FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1"""

USERS_SQL = """
WITH plays AS (SELECT * FROM log_events WHERE page = 'NextSong'),
o AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY source_file, line_no) AS f,
                row_number() OVER (PARTITION BY userId ORDER BY source_file DESC, line_no DESC) AS l FROM plays)
SELECT a.userId AS user_id, a.firstName AS first_name, a.lastName AS last_name, a.gender, b.level
FROM o a JOIN o b ON a.userId = b.userId AND a.f = 1 AND b.l = 1"""


def _deliver(df, folder, files=6):
    df.repartition(files, "source_file").write.parquet(folder)


def _split(df):
    names = sorted(r[0] for r in df.select("source_file").distinct().collect())
    cut = names[len(names) // 2]
    return df.where(F.col("source_file") < cut), df.where(F.col("source_file") >= cut)


def test_hourly_plays_over_two_deliveries_and_rerun(spark, small_dir, scratch):
    early, late = _split(inputs.log_events(spark, small_dir))
    _deliver(early, f"{scratch}/in/d1")
    name, where = "live_test.hourly_plays", (f"{scratch}/in", "live_test.hourly_plays", f"{scratch}/out")
    aggregates.run_hourly_plays(spark, *where, max_files_per_trigger=3)
    reader = spark.table(name)
    before = sorted(reader.collect())
    _deliver(late, f"{scratch}/in/d2")
    aggregates.run_hourly_plays(spark, *where)
    assert_same(spark.table(name), small_dir, HOURLY_SQL)
    assert sorted(reader.collect()) == before  # began before the second delivery
    aggregates.run_hourly_plays(spark, *where)
    assert_same(spark.table(name), small_dir, HOURLY_SQL)


def test_users_resume_after_stop(spark, small_dir, scratch):
    _deliver(inputs.log_events(spark, small_dir), f"{scratch}/in", files=8)
    query = aggregates.run_users_latest_level(spark, f"{scratch}/in", "live_test.users", f"{scratch}/out",
                                              max_files_per_trigger=1, wait=False)
    deadline = time.time() + 120
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    aggregates.run_users_latest_level(spark, f"{scratch}/in", "live_test.users", f"{scratch}/out", max_files_per_trigger=3)
    assert_same(spark.table("live_test.users"), small_dir, USERS_SQL)


def test_landing_exactly_once_with_quarantine(spark, small_dir, scratch):
    early, late = _split(inputs.log_lines(spark, small_dir))
    _deliver(early, f"{scratch}/in/d1")
    landing.run_landing(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=2)
    landing.run_landing(spark, f"{scratch}/in", f"{scratch}/out")
    _deliver(late, f"{scratch}/in/d2")
    landing.run_landing(spark, f"{scratch}/in", f"{scratch}/out")
    con = duck(small_dir)
    valid, invalid = con.execute(
        "SELECT count(*) FILTER (WHERE json_valid(value) AND value <> ''), "
        "count(*) FILTER (WHERE value = '' OR NOT json_valid(value)) FROM log_lines").fetchall()[0]
    landed = landing.landed_rows(spark, f"{scratch}/out")
    assert landed.count() == valid
    assert landed.select("source_file", "line_no").distinct().count() == valid
    quarantined = landing.quarantined_lines(spark, f"{scratch}/out")
    assert quarantined.count() == invalid
    files = landing.landed_files(spark, f"{scratch}/out")
    assert files.count() == con.execute("SELECT count(DISTINCT source_file) FROM log_lines").fetchall()[0][0]
