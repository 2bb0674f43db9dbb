"""The report of redelivered and repeated log lines."""

from playlake.plans import quality
from playlake.schemas import LOG_EVENTS_SCHEMA


def test_repeats_are_found_across_blocks_without_shuffling_whole_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_LINES", 4)
    pages = ["Home", "Home", "NextSong", "Home", "Home", "Home", "Help", "Help", "Help"]
    rows = [{"source_file": "f", "line_no": n, "page": page, "length": 0.0 if n % 2 else -0.0} for n, page in enumerate(pages, 1)]
    report = quality.duplicate_events_report(spark.createDataFrame(rows + rows[:2], LOG_EVENTS_SCHEMA))
    assert [tuple(r) for r in report.collect()] == [("f", 11, 9, 2, 5)]
    assert "Join" not in report._jdf.queryExecution().executedPlan().toString()
