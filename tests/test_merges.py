"""New deliveries merged into stored tables: counts against SQL, whole tables against a rebuild, and merging twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from playlake.jobs import merges as jobs
from playlake.operators.keyed import content_ids
from playlake.plans import merges, pipelines, serving, star
from tests import rows
from tests.oracle import assert_same

CASES = [
    (jobs.warehouse_append_new_logs, jobs.WAREHOUSE_APPEND_NEW_LOGS_SQL),
    (jobs.lake_merge_new_logs, jobs.LAKE_MERGE_NEW_LOGS_SQL),
    (jobs.serving_merge_new_exports, jobs.SERVING_MERGE_NEW_EXPORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_merge_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return not a.exceptAll(b).count() and not b.exceptAll(a).count()


def _files(path: str) -> dict[str, float]:
    return {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.fixture()
def music(spark):
    """A catalog record, a play of it in December and one in January, with a NULL in the fact."""
    catalog = rows.catalog(spark, [{}])
    title, artist = catalog.select("title", "artist_name").first()
    play = {"song": title, "artist": artist, "location": None}
    december = rows.events(spark, [rows.play(ts=1733400000000, source_file="log_data/2024/12/a.json", **play)])
    january = rows.events(spark, [rows.play(ts=1736500000000, source_file="log_data/2025/01/b.json", **play)] * 2)
    return catalog, december, january


def test_warehouse_append_adds_each_row_once(spark, scratch, music):
    catalog, old, new = music
    pipelines.run_warehouse(spark, catalog, old, scratch + "/star")
    stored = spark.read.parquet(f"{scratch}/star/songplays").collect()
    for added in ([1, 0, 1], [0, 0, 0]):
        counts = {r.table_name: r.rows_added for r in merges.append_warehouse(spark, f"{scratch}/star", new, catalog).collect()}
        assert [counts[t] for t in ("songplays", "users", "time")] == added
    facts = spark.read.parquet(f"{scratch}/star/songplays")
    assert sorted(r.songplay_id for r in facts.collect()) == [0, 1]
    assert facts.where("songplay_id = 0").collect() == stored


def test_lake_merge_leaves_other_months_alone(spark, scratch, music):
    catalog, old, new = music
    store = f"{scratch}/lake"
    pipelines.run_lake(spark, catalog, old, store)
    before = _files(store)
    merges.merge_lake(spark, store, new, catalog)
    merges.merge_lake(spark, store, new, catalog)
    assert before.items() <= _files(store).items()
    both = old.unionByName(new)
    assert _same(spark.read.parquet(f"{store}/songplays"), star.songplays_lake(both, catalog))
    assert _same(spark.read.parquet(f"{store}/users"), star.users_lake(both))
    assert _same(spark.read.parquet(f"{store}/time"), star.time_lake(both))


def test_serving_merge_equals_a_rebuild(spark, scratch, small_dir):
    from playlake.sources import inputs

    exports = inputs.csv_events(spark, small_dir)
    new = exports.where(F.col("source_file") >= jobs.NEW_EXPORTS_FROM)
    merges.store_serving(spark, "serving_merge_test", scratch, exports.where(F.col("source_file") < jobs.NEW_EXPORTS_FROM))
    merges.merge_serving(spark, "serving_merge_test", scratch, new)
    again = merges.merge_serving(spark, "serving_merge_test", scratch, new)
    assert again.where("action != 'replaced'").count() == 0
    for table in serving.LAYOUTS:
        assert _same(spark.table(f"serving_merge_test.{table}").drop("bucket"), getattr(serving, table)(serving.play_extract(exports)))


def test_content_ids_survive_another_partitioning(spark):
    df = spark.range(5000).selectExpr("CAST(id AS STRING) AS name", "id % 7 AS part")
    first = content_ids(df, F.col("part"), ["name"], "n")
    second = content_ids(df.repartition(13), F.col("part"), ["name"], "n")
    assert _same(first, second)
    assert first.select("n").distinct().count() == 5000


def test_repeated_rows_share_a_content_id_and_move_once(spark):
    df = spark.range(3000).selectExpr("CAST(id % 1000 AS STRING) AS name", "IF(id % 2 = 0, NULL, 'x') AS place")
    ids = content_ids(df, F.lit(1), ["name", "place"], "n")
    assert _same(ids.drop("n"), df.distinct())
    assert ids.select("n").distinct().count() == 1000
    assert ids._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_content_ids_keep_clear_of_stored_ones(spark):
    df = spark.createDataFrame([("a",)], "name string")
    taken = content_ids(df, F.lit(1), ["name"], "n")
    new = content_ids(df, F.lit(1), ["name"], "n", taken.select("n"))
    assert new.first().n == taken.first().n + 1
