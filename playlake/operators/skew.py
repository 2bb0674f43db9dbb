"""Equi-joins that split keys holding a large share of the rows (salting).

Adaptive execution can split a skewed join partition only when both join
inputs are fresh shuffles; a lookup side that was just aggregated on the join
keys keeps its partitioning and so is never split.  These helpers split hot
keys explicitly and exactly:

1. ``hot_keys`` estimates each key's share from a seeded sample of the large
   side and keeps the keys above ``min_share`` -- by default the share of one
   average shuffle partition, since a smaller key fits in one task anyway.
   There are at most ``1 / min_share`` such keys.
   All others are joined exactly too, just without being split.
2. ``salted_join`` gives each large-side row of a hot key a salt in
   ``0 .. n-1`` from a hash of columns that identify the row, and copies the
   small-side rows of that key once per salt.  Other keys get salt 0.  Joining
   on (key, salt) sends a hot key's rows to ``n`` tasks and still pairs every
   large-side row with every matching small-side row exactly once.
   Large-side rows with a NULL in their key match nothing; a left join keeps
   them, so they are salted too, over all partitions.

The table of hot keys is broadcast; at most 1 / ``min_share``
keys can reach that share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hot_keys(
    df: DataFrame,
    keys: Sequence[Column],
    fraction: float = 0.01,
    min_share: float | None = None,
    seed: int = 17,
    min_sampled: int = 10,
) -> list[tuple[tuple, float]]:
    """Keys (as value tuples) whose estimated share of ``df``'s rows is at least ``min_share``.

    ``min_share`` defaults to ``1 / spark.sql.shuffle.partitions``.  A key must
    also appear at least ``min_sampled`` times in the sample, so sampling noise
    on small inputs does not mark keys as hot.  No more than 1 / ``min_share`` keys can qualify.  One sampled aggregation computes
    the per-key counts and the sample total together (a grouping set with the
    empty group), so the sample is read once.
    """
    if min_share is None:
        min_share = 1.0 / int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f"_k{i}" for i in range(len(keys))]
    sample = df.select(*[k.alias(n) for k, n in zip(keys, names)]).sample(fraction=fraction, seed=seed)
    grouped = (
        sample.rollup(*names).agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_g"))
        .where((F.col("_g") == 0) | (F.col("_g") == (1 << len(names)) - 1))
    )
    rows = grouped.orderBy(F.col("_g").desc(), F.col("_n").desc()).limit(math.ceil(1 / min_share) + 1).collect()
    if not rows or rows[0]["_g"] == 0:
        return []
    total = rows[0]["_n"]
    if total == 0:
        return []
    out = []
    for r in rows[1:]:
        if any(r[n] is None for n in names):
            continue
        share = r["_n"] / total
        if share >= min_share and r["_n"] >= min_sampled:
            out.append((tuple(r[n] for n in names), share))
    return out


def salted_join(
    large: DataFrame,
    small: DataFrame,
    large_keys: Sequence[Column],
    small_keys: Sequence[Column],
    how: str,
    salt_by: Sequence[str],
    hot: list[tuple[tuple, float]],
    partitions: int | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``large`` to ``small`` on pairwise-equal keys, splitting the ``hot`` keys over several tasks.

    ``how`` is 'inner' or 'left' (``large`` on the left).  ``salt_by`` names
    columns of ``large`` that spread the rows of one key (for example the
    row's file and line).  Output columns are those of both inputs.

    With ``hashed``, each task keeps its share of ``small`` in a hash table and
    streams ``large`` past it, where Spark would otherwise sort both.  That is
    for a ``small`` with few rows per key, whose share fits in a task's memory.
    """
    spark = large.sparkSession
    cond_plain = None
    for lk, sk in zip(large_keys, small_keys):
        c = lk == sk
        cond_plain = c if cond_plain is None else cond_plain & c
    if not hot and how == "inner":
        return large.join(small.hint("shuffle_hash") if hashed else small, cond_plain, how)

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_types = [f.dataType for f in large.select(*[k.alias(f"_k{i}") for i, k in enumerate(large_keys)]).schema]
    schema = T.StructType([T.StructField(f"_h{i}", t) for i, t in enumerate(key_types)]
                          + [T.StructField("_salts", T.IntegerType())])
    table = spark.createDataFrame(
        [(*k, max(2, min(n, math.ceil(share * n * 2)))) for k, share in hot], schema)
    hot_b = F.broadcast(table)

    def flag(df, key_cols):
        cond = None
        for i, k in enumerate(key_cols):
            c = k == F.col(f"_h{i}")
            cond = c if cond is None else cond & c
        return df.join(hot_b, cond, "left").drop(*[f"_h{i}" for i in range(len(key_cols))])

    no_key = F.lit(False)
    for k in large_keys:
        no_key = no_key | k.isNull()
    salts = F.when(no_key, F.lit(n)).otherwise(F.coalesce(F.col("_salts"), F.lit(1)))
    big = flag(large, large_keys).select(
        *large.columns, F.pmod(F.xxhash64(*salt_by), salts).cast("int").alias("_salt_l"))
    lookup = flag(small, small_keys).select(
        *small.columns,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)).alias("_salt_r"),
    )
    cond = cond_plain & (F.col("_salt_l") == F.col("_salt_r"))
    return big.join(lookup.hint("shuffle_hash") if hashed else lookup, cond, how).drop("_salt_l", "_salt_r")
