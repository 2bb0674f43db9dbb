"""Tables that change together, and SQL over their names."""

from __future__ import annotations

import pytest

from playlake.jobs import loads
from playlake.plans import published, tables
from tests.oracle import assert_same


def _write(spark, scratch, version, n):
    folders = {name: f"{scratch}/{version}/{name}" for name in ("songs", "users")}
    for path in folders.values():
        spark.range(n).write.parquet(path)
    return folders


def test_all_names_change_in_one_step(spark, scratch):
    query = "SELECT (SELECT count(*) FROM Songs) AS songs, (SELECT count(*) FROM USERS) AS users"
    published.publish_version(spark, "published_test", "v1", _write(spark, scratch, "v1", 3))
    reader = published.query_published(spark, "published_test", query)
    new = _write(spark, scratch, "v2", 5)
    assert tuple(published.query_published(spark, "published_test", query).first()) == (3, 3)
    published.publish_version(spark, "published_test", "v2", new)
    assert tuple(published.query_published(spark, "published_test", query).first()) == (5, 5)
    assert tuple(reader.first()) == (3, 3)  # began before the switch
    assert len(published.preview_published(spark, "published_test", ["songs"])["songs"]) == 5


def test_a_single_name_is_replaced_without_a_gap(spark, scratch):
    for n in (2, 4):
        tables.publish(spark, "published_test", "one", _write(spark, scratch, f"one{n}", n)["songs"])
        assert spark.table("published_test.one").count() == n


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_over_the_published_star(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(loads.star_sql_report(spark, data_dir), data_dir, loads.STAR_SQL_REPORT_SQL)


def test_report_moves_each_play_once_for_its_distinct_counts(spark, small_dir):
    plan = loads.star_sql_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
