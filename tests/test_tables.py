"""Table lifecycle, SQL over named tables, projections, casts and small relational helpers."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions import cast_columns
from playlake.operators.filters import distinct_rows, preview, project_rename, union_batches
from playlake.operators.keyed import dense_ids, insert_ignore, sparse_ids, table_counts
from playlake.plans import tables
from playlake.sources import json_files, sinks


def test_reset_then_replace_table(spark, scratch):
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("level", T.StringType())])
    paths = tables.reset_tables(spark, "music_test", {"users": schema}, scratch)
    assert spark.table("music_test.users").count() == 0
    df = spark.createDataFrame([("1", "free"), ("2", "paid")], schema)
    tables.replace_table(spark, "music_test", "users", df, scratch)
    tables.replace_table(spark, "music_test", "users", df, scratch)
    assert sorted(spark.table("music_test.users").collect()) == sorted(df.collect())
    assert os.path.isdir(paths["users"])
    out = sinks.sql_over_tables(spark, {"Plays": df}, "SELECT level, count(*) AS n FROM plays GROUP BY level")
    assert sorted((r.level, r.n) for r in out.collect()) == [("free", 1), ("paid", 1)]


def test_insert_select_rounds_into_whole_numbers(spark):
    target = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("duration", T.LongType()),
                           T.StructField("year", T.IntegerType())])
    df = spark.createDataFrame([("SO1", 200.5), ("SO2", 199.49)], "song_id string, duration double")
    got = tables.insert_select(df, target, ["song_id", "duration"]).collect()
    assert [(r.song_id, r.duration, r.year) for r in got] == [("SO1", 201, None), ("SO2", 199, None)]


def test_stage_json_auto_matches_keys_to_columns(spark, scratch):
    os.makedirs(f"{scratch}/a/b", exist_ok=True)
    with open(f"{scratch}/a/b/x.json", "w") as f:
        f.write(json.dumps({"year": 2001, "song_id": "SO1", "Extra": 1}) + "\n")
    schema = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("year", T.IntegerType())])
    assert [tuple(r) for r in json_files.stage_json_auto(spark, scratch, schema).collect()] == [("SO1", 2001)]


def test_projection_casts_and_helpers(spark):
    df = spark.createDataFrame([("1", "x", "2.5"), ("", "y", "bad"), ("1", "x", "2.5")], "a string, b string, c string")
    renamed = project_rename(df, [(1, "B"), ("a", "A")])
    assert renamed.columns == ["B", "A"]
    typed = cast_columns(df, {"a": "int", "c": "double"}).collect()
    assert [(r.a, r.c) for r in typed] == [(1, 2.5), (None, None), (1, 2.5)]
    assert distinct_rows(df).count() == 2
    assert union_batches(df, df).count() == 6
    assert [r.b for r in preview(df, 2, ["b", "a"]).collect()] == ["x", "x"]
    ids = sparse_ids(df, "id").select("id").collect()
    assert len({r.id for r in ids}) == 3
    numbered = dense_ids(spark.range(1000).select(F.col("id").alias("v")), [F.col("v").desc()], start=0, id_col="n")
    assert all(r.n == 999 - r.v for r in numbered.collect())
    counts = table_counts({"t": df, "u": df.limit(1)}).collect()
    assert sorted((r.table_name, r.row_count) for r in counts) == [("t", 3), ("u", 1)]
    target = spark.createDataFrame([("k1", "stored")], "k string, v string")
    batch = spark.createDataFrame([("k1", "new", 1), ("k2", "first", 1), ("k2", "second", 2)],
                                  "k string, v string, seq int")
    merged = insert_ignore(target, batch, ["k"], ["seq"]).collect()
    assert sorted((r.k, r.v) for r in merged) == [("k1", "stored"), ("k2", "first")]


def test_stage_json_paths_top_level_and_nested(spark):
    # Made-up JSON lines: valid, nested, number-as-text, cut off, empty.
    lines = spark.createDataFrame([
        ("f", 1, '{"a": "x", "b": {"c": 5}, "n": 12}'),
        ("f", 2, '{"n": 1.5E3, "a": null}'),
        ("f", 3, '{"a": "cut'),
        ("f", 4, ""),
    ], "source_file string, line_no int, value string")
    paths = [("a", "$.a"), ("b_c", "$.b.c"), ("n", "$.n")]
    staged = json_files.stage_json_paths(lines, paths, {"n": T.DoubleType()}).orderBy("line_no").collect()
    assert [r.is_valid for r in staged] == [True, True, False, False]
    assert (staged[0].a, staged[0].b_c, staged[0].n) == ("x", "5", 12.0)
    assert (staged[1].a, staged[1].b_c, staged[1].n) == (None, None, 1500.0)
    assert staged[2].a is None and staged[3].n is None
