"""Raw log lines, staging and merging a new delivery into stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playlake.jobs import reports as report_jobs
from playlake.jobs import incremental as jobs
from playlake.jobs.sql_common import PARSED_LINES
from playlake.plans import incremental
from playlake.plans import star
from tests.oracle import assert_same, duck

CASES = [
    ("log_lines_parse", jobs.log_lines_parse, jobs.LOG_LINES_PARSE_SQL),
    ("users_merge_new_logs", jobs.users_merge_new_logs, jobs.USERS_MERGE_NEW_LOGS_SQL),
    ("time_merge_new_logs", jobs.time_merge_new_logs, jobs.TIME_MERGE_NEW_LOGS_SQL),
    ("songplays_append_new_logs", jobs.songplays_append_new_logs, jobs.SONGPLAYS_APPEND_NEW_LOGS_SQL),
    ("user_level_history", report_jobs.user_level_history, report_jobs.USER_LEVEL_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_incremental_matches_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_staging_keeps_text_and_rejects_invalid(spark, mid_dir):
    staged = jobs.log_lines_stage_jsonpaths(spark, mid_dir)
    con = duck(mid_dir)
    want = con.execute(f"WITH {PARSED_LINES} SELECT count(*) FILTER (WHERE is_valid), "
                       "count(*) FILTER (WHERE NOT is_valid) FROM parsed_lines").fetchall()[0]
    assert staged.count() == want[0]
    assert [f.dataType.simpleString() for f in staged.schema.fields if f.name == "length"] == ["double"]
    text_cols = [f.name for f in staged.schema.fields if f.name not in ("line_no", "length")]
    assert all(dict(staged.dtypes)[c] == "string" for c in text_cols)
    # Registration text must read back as the same double as the raw JSON number.
    raw = con.execute(f"WITH {PARSED_LINES} SELECT source_file, line_no, registration, itemInSession, userId "
                      "FROM parsed_lines WHERE is_valid").fetchall()
    got = {(r.source_file, r.line_no): (None if r.registration is None else float(r.registration),
                                        r.itemInSession, r.userId)
           for r in staged.select("source_file", "line_no", "registration", "itemInSession", "userId").collect()}
    for sf, ln, reg, item, uid in raw:
        g = got[(sf, ln)]
        assert g[0] == reg
        assert g[1] == (None if item is None else str(item))
        assert g[2] == uid


def test_merging_the_same_batch_twice_changes_nothing(spark, small_dir):
    from playlake.sources import inputs

    users = star.users_upsert(inputs.log_events(spark, small_dir))
    batch = incremental.valid_log_events(inputs.log_lines(spark, small_dir))
    once = incremental.merge_users(users, batch)
    twice = incremental.merge_users(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())
    t_once = incremental.merge_time(star.time_upsert(inputs.log_events(spark, small_dir)), batch)
    t_twice = incremental.merge_time(t_once, batch)
    assert t_once.count() == t_twice.count() == t_once.select("start_time").distinct().count()


def test_appended_ids_continue_without_gaps(spark, small_dir):
    new = jobs.songplays_append_new_logs(spark, small_dir)
    con = duck(small_dir)
    n = con.execute("SELECT count(*) FROM log_events WHERE page = 'NextSong'").fetchall()[0][0]
    ids = sorted(r[0] for r in new.select("songplay_id").collect())
    assert ids == list(range(n + 1, n + 1 + len(ids)))
    assert new.where(F.col("songplay_id") <= n).count() == 0
