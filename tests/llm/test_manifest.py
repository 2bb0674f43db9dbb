"""Manifests against a tree that is built level by level, and witnesses of altered rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from playlake.llm import manifest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 70, "é": 8, "b": 1}, {str(i): 1 for i in range(20)} | {"big": 5000}])
def test_roots_and_witnesses(spark, sizes):
    rows = [(i, group, None if i % 5 == 0 else f"Text {i} é") for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("root", F.lit("another column of this name"))
    leaves = docs.select("*", manifest.leaf_digest("id", "text").alias("leaf"))
    got = manifest.build_manifest(leaves, "lang", "id").select("id", "lang", "leaf", "subroot", "root", manifest.folded_root("leaf").alias("same"),
                                                               manifest.folded_root(F.sha2(F.lit("x"), 256)).alias("other")).collect()
    want = {group: _root([_hash(_field(i) + _field(text)) for i, own, text in rows if own == group]) for group in sizes}
    root = _root([want[g] for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))])
    assert len(got) == len(rows)
    assert {r.lang: r.subroot for r in got} == want
    assert all(r.root == root == r.same and r.other != root for r in got)


def test_witness_holds_the_siblings(spark):
    leaves = spark.createDataFrame([(i, "g", _hash(str(i))) for i in range(10)], "id long, lang string, leaf string")
    first = manifest.build_manifest(leaves, "lang", "id").where("id = 0").select("witness", manifest.proof_digest().alias("proof")).first()
    beside = "".join(_hash(str(i)) for i in range(1, 8))
    above = _hash(_hash("8") + _hash("9"))
    assert [tuple(level) for level in first.witness] == [("", beside), ("", above)]
    assert first.proof == _hash(beside + above)


def test_empty_table_and_repeated_rows(spark):
    schema = "id long, lang string, leaf string"
    assert manifest.build_manifest(spark.createDataFrame([], schema), "lang", "id").count() == 0
    twice = manifest.build_manifest(spark.createDataFrame([(1, None, "x"), (1, None, "x")], schema), "lang", "id").collect()
    assert [r.root for r in twice] == [_hash("xx")] * 2
