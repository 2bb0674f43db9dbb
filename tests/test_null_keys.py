"""Rows without a join key: kept by left joins, and spread over the tasks."""

from pyspark.sql import functions as F

from playlake.operators.skew import salted_join


def test_left_join_spreads_rows_without_a_key(spark):
    plays = spark.range(3000).select("id", F.when(F.col("id") % 3 != 0, F.col("id") % 50).alias("song"))
    songs = spark.range(40).select(F.col("id").alias("title"), (F.col("id") * 10).alias("song_id"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, v in zip(before, ("-1", "false")):
            spark.conf.set(k, v)
        joined = salted_join(plays, songs, [F.col("song")], [F.col("title")], "left", ["id"], [])
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {i: (i % 50) * 10 if i % 3 and i % 50 < 40 else None for i in range(3000)}
    assert len(rows) == 3000 and {r.id: r.song_id for r in rows} == expected
    sizes = {}
    for r in rows:
        if r.song is None:
            sizes[r.task] = sizes.get(r.task, 0) + 1
    assert len(sizes) > 2 and max(sizes.values()) < 700
