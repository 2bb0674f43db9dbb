"""Property tests on random made-up rows: ids, keyed upserts and their brute-force equivalents."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playlake.operators.keyed import dense_ids, first_and_last_by_key, upsert_columns, upsert_rows

ROW = st.tuples(
    st.sampled_from(["a", "b", "c", None]),          # key
    st.one_of(st.none(), st.integers(0, 5)),          # value
    st.sampled_from(["f1", "f2", "f3"]),              # file
    st.integers(1, 30),                               # line
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(ROW, max_size=40), st.integers(1, 6))
def test_dense_ids_number_rows_in_order_without_gaps(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v int, f string, l int").repartition(parts)
    out = dense_ids(df, ["v", "f", "l", "k"], start=1, id_col="id", num_partitions=parts).collect()
    assert sorted(r.id for r in out) == list(range(1, len(rows) + 1))

    def key(r):
        return (r.v is not None, r.v or 0, r.f, r.l, r.k is not None, r.k or "")

    by_id = sorted(out, key=lambda r: r.id)
    assert [key(r) for r in by_id] == sorted(key(r) for r in out)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_first_and_last_by_key_match_brute_force(spark, rows):
    rows = list({(r[2], r[3]): r for r in rows}.values())   # one row per position, as arrival order needs
    df = spark.createDataFrame(rows, "k string, v int, f string, l int")
    got = {r.k: (r.first_v, r.last_v) for r in first_and_last_by_key(
        df.selectExpr("k", "v AS first_v", "v AS last_v", "f", "l"), ["k"], ["f", "l"], ["first_v"], ["last_v"]
    ).collect()}
    want = {}
    for k, v, f, ln in sorted(rows, key=lambda r: (r[2], r[3])):
        first, _ = want.get(k, (v, None))
        want[k] = (first, v)
    assert got == want


@SETTINGS
@given(st.lists(ROW, max_size=20), st.lists(ROW, max_size=20))
def test_upserts_match_brute_force(spark, stored_rows, batch_rows):
    stored = {}
    for k, v, _f, _l in stored_rows:
        if k is not None:
            stored.setdefault(k, (v, v))
    batch_rows = list({(r[2], r[3]): r for r in batch_rows}.values())
    target = spark.createDataFrame([(k, a, b) for k, (a, b) in stored.items()], "k string, keep int, upd int")
    batch = spark.createDataFrame([(k, v, v, f, ln) for k, v, f, ln in batch_rows],
                                  "k string, keep int, upd int, f string, l int")
    cols = upsert_columns(target, batch, ["k"], ["upd"], ["f", "l"]).collect()
    whole = upsert_rows(target, batch, ["k"], ["f", "l"]).collect()
    want_cols, want_rows = dict(stored), dict(stored)
    for k, v, _f, _l in sorted(batch_rows, key=lambda r: (r[2], r[3])):
        keep = want_cols[k][0] if k in want_cols else v
        want_cols[k] = (keep, v)
        want_rows[k] = (v, v)
    assert {r.k: (r.keep, r.upd) for r in cols} == want_cols
    assert {r.k: (r.keep, r.upd) for r in whole} == want_rows
