"""The event history of overlapping exports, against the same rules in plain Python."""

from __future__ import annotations

import duckdb

from playlake.jobs import serving as jobs
from playlake.schemas import CSV_FIELDS
from playlake.sources.csv_files import clean_history
from tests import rows


def _repair(text: str) -> str:
    for _ in range(2):
        if text.isascii() or max(text) > "\xff":
            return text
        try:
            text = text.encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            return text
    return text


def _expected(exports: list[dict]) -> dict[tuple, tuple]:
    events = {}
    for row in sorted(exports, key=lambda r: (r["source_file"], r["line_no"])):
        mended = row | {c: _repair(row[c]) for c in ("artist", "song", "location")}
        events.setdefault(tuple(mended[c] for c in CSV_FIELDS), (row["source_file"], row["line_no"], mended != row))
    return events


def _found(df) -> dict[tuple, tuple]:
    found = [(tuple(r[c] for c in CSV_FIELDS), (r.source_file, r.line_no, r.repaired)) for r in df.collect()]
    assert len(dict(found)) == len(found)
    return dict(found)


def test_history_of_all_exports(spark, mid_dir):
    cursor = duckdb.connect().execute(f"SELECT * FROM read_parquet('{mid_dir}/csv_events.parquet')")
    exports = [dict(zip([c[0] for c in cursor.description], r, strict=True)) for r in cursor.fetchall()]
    want = _expected(exports)
    assert any(repaired for *_, repaired in want.values())
    assert _found(jobs.csv_exports_clean_history(spark, mid_dir)) == want


def test_names_damaged_once_twice_and_never(spark):
    # Deliberately corrupted names, made up for this test.
    once = lambda text: text.encode("utf-8").decode("latin-1")
    names = ["café", once("café"), once(once("café")), once(once(once("café"))), "Ã", "naïve", once("日本"), "日本 Ã©", "Ã©\x80", "plain", ""]
    exports = [{"artist": name, "song": "s", "location": "", "itemInSession": str(i // 3)} for i, name in enumerate(names)]
    df = rows.csv_events(spark, exports)
    assert _found(clean_history(df)) == _expected([r.asDict() for r in df.collect()])
