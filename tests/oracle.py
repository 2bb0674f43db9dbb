"""Compare a Spark DataFrame with the rows a DuckDB SQL statement returns over the same input tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("catalog_songs", "log_events", "csv_events", "log_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()], cols


def duck_rows(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    rows = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    return [tuple(_norm(v) for v in r) for r in rows], cols


def assert_same(df, data_dir: str, sql: str, drop=(), ordered: bool = False):
    """Assert the Spark result and the SQL result hold the same rows (as multisets unless ``ordered``)."""
    con = duck(data_dir)
    got, gcols = spark_rows(df, drop)
    want, wcols = duck_rows(con, sql, drop)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = w - g
    extra = g - w
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
