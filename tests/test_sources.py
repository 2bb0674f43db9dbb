"""File sources and sinks: JSON trees, numbered lines, quoted CSV round trips, keyed and partitioned layouts."""

from __future__ import annotations

import json
import os
import re

from pyspark.sql import functions as F

from playlake.plans import serving
from playlake.schemas import CATALOG_RECORD_SCHEMA, CSV_FIELDS
from playlake.sources import csv_files, json_files, sinks, text_files
from tests import rows


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _record(song_id, title="T"):
    return json.dumps({"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
                       "artist_location": "", "artist_name": "Band", "song_id": song_id, "title": title,
                       "duration": 200.5, "year": 0})


def test_json_tree_all_records_and_first_per_file(spark, scratch):
    _write(f"{scratch}/A/B/C/TR1.json", _record("SO1") + "\n" + _record("SO2") + "\n")
    _write(f"{scratch}/A/B/D/TR2.json", _record("SO3"))
    _write(f"{scratch}/A/B/D/notes.txt", "not json\n")
    all_rows = json_files.read_json_tree(spark, scratch, CATALOG_RECORD_SCHEMA)
    assert sorted(r.song_id for r in all_rows.collect()) == ["SO1", "SO2", "SO3"]
    first = json_files.first_record_per_file(spark, scratch, CATALOG_RECORD_SCHEMA)
    assert sorted(r.song_id for r in first.collect()) == ["SO1", "SO3"]
    cat = text_files.read_catalog_json(spark, scratch)
    got = sorted((os.path.basename(r.source_file), r.record_no, r.song_id) for r in cat.collect())
    assert got == [("TR1.json", 0, "SO1"), ("TR1.json", 1, "SO2"), ("TR2.json", 0, "SO3")]


def test_numbered_lines_exact_across_splits(spark, scratch):
    lines = [json.dumps({"ts": i, "page": "Home", "userId": str(i % 7)}) for i in range(5000)]
    _write(f"{scratch}/log/2018-11-01-events.json", "\n".join(lines) + "\n")
    _write(f"{scratch}/log/2018-11-02-events.json", "\n".join(lines[:10]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
        numbered = text_files.numbered_lines(spark, f"{scratch}/log", "*.json")
        assert numbered.rdd.getNumPartitions() > 3
        got = {(os.path.basename(r.source_file), r.line_no): r.value for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 5010
    for i in (0, 1, 2345, 4999):
        assert got[("2018-11-01-events.json", i + 1)] == lines[i]
    assert got[("2018-11-02-events.json", 10)] == lines[9]
    events = text_files.read_log_json(spark, f"{scratch}/log")
    assert events.where(F.col("ts") != F.col("line_no") - 1).where(
        F.col("source_file").endswith("01-events.json")).count() == 0


def test_quoted_csv_round_trip(spark, scratch):
    # Made-up field values with quotes, commas, outer spaces and empties.
    tricky = ['He said "hi", twice', '  padded  ', '', 'a,b,c', '"quoted"', 'Café']
    csv = rows.csv_events(spark, [{"artist": t or "x", "location": t, "song": t} for t in tricky])
    extract = serving.play_extract(csv)
    out = f"{scratch}/extract"
    cols = [c for c in extract.columns if c not in ("source_file", "line_no")]
    csv_files.write_quoted_csv(extract.select(*cols), out)
    back = csv_files.read_quoted_csv(spark, out, cols)
    assert sorted(back.collect()) == sorted(extract.select(*cols).collect())
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in sorted(os.listdir(out))
                   if f.endswith(".csv"))
    first_line = text.splitlines()[0]
    assert first_line == ",".join(f'"{c}"' for c in cols)
    assert '"He said ""hi"", twice"' in text
    assert '"  padded  "' in text


def test_read_daily_csv_exports(spark, scratch):
    header = ",".join(CSV_FIELDS)
    line = ",".join(['"Band, The"', "Logged In", "Ann", "F", "0", "Lee", "200.5", "free", '"Town, ST"', "PUT",
                     "NextSong", "1.54111E+12", "1", '"Say ""hi"""', "200", "1.54111E+12", "1"])
    empty = ",".join(["", "Logged Out", "", "", "0", "", "", "free", "", "GET", "Home", "", "2", "", "200",
                      "1.54111E+12", ""])
    _write(f"{scratch}/event_data/2018-11-01-events.csv", header + "\r\n" + line + "\r\n" + empty + "\r\n")
    df = csv_files.read_event_csv(spark, f"{scratch}/event_data")
    got = df.orderBy("sessionId").collect()
    assert len(got) == 2
    assert got[0].artist == "Band, The" and got[0].song == 'Say "hi"' and got[0].location == "Town, ST"
    assert got[1].userId == "" and got[1].artist == ""
    typed = csv_files.type_csv_events(df.withColumn("line_no", F.lit(2))).orderBy("sessionId").collect()
    assert typed[0].ts == 1541110000000 and typed[1].userId is None and typed[1].length is None


def test_keyed_table_lookup_reads_one_bucket(spark, scratch):
    csv = rows.csv_events(spark, [{"sessionId": str(s), "itemInSession": str(i), "song": f"S{s}-{i}"}
                                  for s in range(20) for i in (2, 0, 1)])
    table = serving.plays_by_session(serving.play_extract(csv))
    path = f"{scratch}/by_session"
    serving.write_serving_table(table, path, "plays_by_session", num_buckets=8)
    assert sinks.read_layout(spark, path)["num_buckets"] == 8
    rows_back = sinks.read_partition(spark, path, {"sessionId": 7})
    assert [r.song_title for r in rows_back.collect()] == ["S7-0", "S7-1", "S7-2"]
    plan = rows_back._jdf.queryExecution().executedPlan().toString()
    # The bucket of the literal key folds to a constant, so only one folder is listed and read.
    assert re.search(r"PartitionFilters: \[isnotnull\(bucket#\d+\), \(bucket#\d+ = \d+\)\]", plan), plan
    got = serving.song_at(spark, path, 7, 1).collect()
    assert [(r.song_title, r.artist) for r in got] == [("S7-1", "Band")]


def test_partitioned_dataset_prunes_on_read(spark, scratch, small_dir):
    from playlake.plans import star
    from playlake.sources import inputs

    facts = star.songplays_lake(inputs.log_events(spark, small_dir), inputs.catalog_songs(spark, small_dir))
    sinks.write_partitioned(facts, f"{scratch}/songplays", ["year", "month"])
    back = spark.read.parquet(f"{scratch}/songplays").where("year = 2024 AND month = 11")
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert back.count() == facts.where("year = 2024 AND month = 11").count()


def test_loads_from_raw_file_trees_equal_loads_from_tables(spark, scratch, small_dir):
    """Write the small input tables out as raw JSON and CSV trees, load from files, compare counts."""
    from playlake.plans import pipelines
    from playlake.schemas import CATALOG_FIELDS, LOG_FIELDS
    from playlake.sources import inputs

    cat = inputs.catalog_songs(spark, small_dir)
    ev = inputs.log_events(spark, small_dir).dropDuplicates(["source_file", "line_no"])
    csv = inputs.csv_events(spark, small_dir)
    for name, df, fields, fmt in (("songs", cat, CATALOG_FIELDS, "json"), ("logs", ev, LOG_FIELDS, "json"),
                                  ("csv", csv, CSV_FIELDS, "csv")):
        for (f,) in df.select("source_file").distinct().collect():
            part = df.where(F.col("source_file") == f).orderBy(
                "record_no" if "record_no" in df.columns else "line_no").select(*fields).collect()
            path = f"{scratch}/{name}/{f}"
            if fmt == "json":
                _write(path, "".join(json.dumps(r.asDict(), ensure_ascii=False) + "\n" for r in part))
            else:
                def q(v):
                    return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"') else v
                _write(path, ",".join(CSV_FIELDS) + "\r\n" + "".join(
                    ",".join(q(r[c]) for c in CSV_FIELDS) + "\r\n" for r in part))
    from_files = pipelines.run_upsert_from_files(spark, f"{scratch}/songs", f"{scratch}/logs", f"{scratch}/u1")
    from_tables = pipelines.run_upsert(spark, cat, ev, f"{scratch}/u2")
    assert sorted(from_files.collect()) == sorted(from_tables.collect())
    served_files = pipelines.run_serving_from_files(spark, f"{scratch}/csv", f"{scratch}/s1", 8)
    served_tables = pipelines.run_serving(spark, csv, f"{scratch}/s2", 8)
    assert sorted(served_files.collect()) == sorted(served_tables.collect())
    lines = csv_files.read_event_csv(spark, f"{scratch}/csv")
    got = {(r.source_file.split("/csv/")[1], r.line_no): r.song for r in lines.collect()}
    want = {(r.source_file, r.line_no): r.song for r in csv.collect()}
    assert got == want


def test_command_line_serving_load(spark, scratch, capsys):
    from playlake.__main__ import main

    header = ",".join(CSV_FIELDS)
    line = ",".join(['"Band"', "Logged In", "Ann", "F", "0", "Lee", "200.5", "free", '"Town, ST"', "PUT",
                     "NextSong", "1.54111E+12", "1", "Song", "200", "1.54111E+12", "1"])
    _write(f"{scratch}/csv/2018-11-01-events.csv", header + "\n" + line + "\n")
    assert main(["serving", "--csv", f"{scratch}/csv", "--out", f"{scratch}/out", "--buckets", "4"]) == 0
    out = dict(x.split("\t") for x in capsys.readouterr().out.strip().splitlines())
    assert out == {"extract": "1", "listeners_by_song": "1", "plays_by_session": "1", "plays_by_user_session": "1"}
