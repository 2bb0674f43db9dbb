"""Datasets of very many small files: layout, read-back and line numbers."""

import glob
import os

from playlake.plans.pipelines import read_files
from playlake.sources import small_files, text_files
from playlake.sources.sinks import read_small_files, write_partitioned

SCHEMA = "title string, year int, artist_id string"
ROWS = [("a", 1999, "x/y=z%"), ("b", 1999, "x/y=z%"), (None, 2001, None), ("é\n", None, "AR 1"), ("d", 2001, "q?{[^")]


def test_folders_hold_one_file_and_read_back_exactly(spark, scratch):
    write_partitioned(spark.createDataFrame(ROWS, SCHEMA), f"{scratch}/songs", ["year", "artist_id"], method="range", num_partitions=1)
    folders = glob.glob(f"{scratch}/songs/year=*/artist_id=*")
    assert len(folders) == 4
    assert all(len(os.listdir(folder)) == 1 for folder in folders)  # no checksum files, which cost a process each
    back = read_small_files(spark, f"{scratch}/songs", spark.createDataFrame([], SCHEMA).schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_tasks_read_partitioned_files_themselves(spark, scratch):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    write_partitioned(rows, f"{scratch}/songs", ["year", "artist_id"], method="range", num_partitions=2)
    back = read_small_files(spark, f"{scratch}/songs", rows.schema, ["year", "artist_id"])
    assert back.schema == rows.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)
    assert not back.inputFiles()  # Spark's reader, which takes milliseconds a file, is not in the plan


def test_folders_are_named_as_spark_names_them(spark, scratch):
    rows = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    rows.write.partitionBy("year", "artist_id").parquet(f"{scratch}/theirs")
    small_files.write_folders(rows.sortWithinPartitions("year", "artist_id"), f"{scratch}/ours", ["year", "artist_id"])
    names = [{os.path.relpath(f, root) for f in glob.glob(f"{root}/year=*/*")} for root in (f"{scratch}/ours", f"{scratch}/theirs")]
    assert names[0] == names[1]


def test_small_files_are_read_in_few_tasks(spark, scratch):
    rows = spark.range(100).selectExpr("id", "cast(id as string) as artist_id")
    write_partitioned(rows, f"{scratch}/songs", ["artist_id"], method="range")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        back = read_small_files(spark, f"{scratch}/songs")
        assert back.count() == 100
        assert back.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_of_small_and_large_files_are_numbered_alike(spark, scratch):
    long = [f"{i:07d} {'x' * 40}" for i in range(30_000)]
    texts = {"large": "\n".join(long) + "\n", "small": "one\r\n\ntwo\rthree\n\n", "open": "﻿end", "none": ""}
    os.makedirs(f"{scratch}/in")
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}.txt", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    assert os.path.getsize(f"{scratch}/in/large.txt") > text_files.WHOLE_BYTES
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        found = {}
        for file, line, value in text_files.numbered_lines(spark, f"{scratch}/in").collect():
            found.setdefault(os.path.basename(file), {})[line] = value
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {"large.txt": dict(enumerate(long, 1)), "small.txt": {1: "one", 2: "", 3: "two", 4: "three", 5: ""}, "open.txt": {1: "end"}}


def test_small_files_keep_the_names_that_spark_gives_them(spark, scratch):
    os.makedirs(f"{scratch}/in/a=b %2F/_x=1")
    os.makedirs(f"{scratch}/in/_hidden")
    for name in ["a=b %2F/é +&;,'(~)!@$.txt", "a=b %2F/_x=1/q#%\u00a0^|`.txt", "top.txt", "top.csv", ".dot.txt", "_low.txt", "_hidden/c.txt"]:
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write("line")
    theirs = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(f"{scratch}/in").select("_metadata.file_path")
    lines = text_files.numbered_lines(spark, f"{scratch}/in", "*.txt")
    assert sorted(r.source_file for r in lines.collect()) == sorted(r.file_path for r in theirs.collect())
    assert not lines.inputFiles()


def test_text_files_keep_their_folders_and_order(spark, scratch):
    names = ["../up.json", "a//b.json", "a/.b.json", "a/b.json", "a/b/c.json", "b%2Fc.json", "b/c.json"]
    rows = spark.createDataFrame([(n, n) for n in names], "source_file string, value string").coalesce(1)
    small_files.write_text_files(rows, f"{scratch}/out", "source_file")
    lines = text_files.numbered_lines(spark, f"{scratch}/out", "*.txt").orderBy("source_file").collect()
    assert sorted(r.value for r in lines) == sorted(names)
    plain = ["a/b.json", "a/b/c.json", "b/c.json"]
    assert [r.value for r in lines if r.value in plain] == plain
    assert os.path.isfile(f"{scratch}/out/source_file=a/b/c.json.txt")
    assert os.listdir(scratch) == ["out"]


def test_a_load_opens_catalog_files_once(spark, scratch):
    record = '{"song_id": "S1", "title": "t", "artist_id": "A1", "year": 0, "duration": 1.5}'
    small_files.write_text_files(spark.createDataFrame([("a/1.json", record)], "source_file string, value string"), f"{scratch}/songs", "source_file")
    small_files.write_text_files(spark.createDataFrame([("l/1.json", '{"page": "Home"}')], "source_file string, value string"), f"{scratch}/logs", "source_file")
    catalog, events = read_files(spark, f"{scratch}/songs", f"{scratch}/logs", f"{scratch}/out", "*.txt")
    assert [r.song_id for r in catalog.collect()] == ["S1"] and events.count() == 1
    assert all("/out/catalog_songs/" in f for f in catalog.inputFiles())
