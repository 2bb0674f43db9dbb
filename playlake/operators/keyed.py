"""Keyed writes re-expressed as set operations, plus row-id generation and constraint checks.

A primary-key table on Parquet cannot enforce its key or update rows in place,
so every keyed write returns the table's new state as a DataFrame: "insert or
ignore", "insert or update some columns" and "last write wins" become one
aggregation per key over the union of the stored rows and the new batch.
``min_by``/``max_by`` over a struct of arrival-order columns pick whole rows, so
the result never mixes columns of different rows, and the aggregation runs
partially on the map side, so a key that holds a large share of the rows is
reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import checkpointed

_ROW = "_row"
_SRC = "_src"


def _order_struct(order: Sequence) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def first_by_key(df: DataFrame, key: Sequence[str], order: Sequence, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes first in ``order`` (ties are identical copies)."""
    key = list(key)
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.min_by(F.struct(*cols), _order_struct(order)).alias(_ROW))
        .select(*key, *[F.col(f"{_ROW}.{c}").alias(c) for c in cols])
    )


def last_by_key(df: DataFrame, key: Sequence[str], order: Sequence, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that comes last in ``order``."""
    key = list(key)
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*cols), _order_struct(order)).alias(_ROW))
        .select(*key, *[F.col(f"{_ROW}.{c}").alias(c) for c in cols])
    )


def first_and_last_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence, first_cols: Sequence[str], last_cols: Sequence[str],
    last_order: Sequence | None = None,
) -> DataFrame:
    """One row per key: ``first_cols`` from the first row in ``order``, ``last_cols`` from the last.

    The last row is the last in ``last_order``, if given: for rows that each stand for a run of others.
    """
    key = list(key)
    first, last = _order_struct(order), _order_struct(last_order or order)
    return (
        df.groupBy(*key)
        .agg(
            F.min_by(F.struct(*first_cols), first).alias("_first"),
            F.max_by(F.struct(*last_cols), last).alias("_last"),
        )
        .select(
            *key,
            *[F.col(f"_first.{c}").alias(c) for c in first_cols],
            *[F.col(f"_last.{c}").alias(c) for c in last_cols],
        )
    )


def _tag(df: DataFrame, src: int, order: Sequence[str], order_types: dict[str, str]) -> DataFrame:
    extra = [F.lit(src).alias(_SRC)]
    for c in order:
        if c not in df.columns:
            extra.append(F.lit(None).cast(order_types[c]).alias(c))
    return df.select("*", *extra)


def insert_ignore(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """INSERT ... ON CONFLICT DO NOTHING: stored rows win; among new rows the first to arrive wins.

    Returns the new table state with the target's columns.
    """
    key = list(key)
    cols = target.columns
    new = first_by_key(batch.select(*cols, *[c for c in order if c not in cols]), key, order,
                       [c for c in cols if c not in key]).select(*cols)
    return target.unionByName(new.join(target.select(*key), key, "left_anti"))


def upsert_columns(
    target: DataFrame, batch: DataFrame, key: Sequence[str], update: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """INSERT ... ON CONFLICT DO UPDATE SET update = excluded.update.

    Columns in ``update`` take the value of the last row in arrival order (stored
    rows come before the batch); the other columns keep the first value.
    """
    key = list(key)
    cols = target.columns
    types = dict(batch.dtypes)
    both = _tag(target, 0, order, types).unionByName(_tag(batch.select(*cols, *order), 1, order, types))
    keep = [c for c in cols if c not in key and c not in update]
    return first_and_last_by_key(both, key, [_SRC, *order], keep, list(update)).select(*cols)


def upsert_rows(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Last write wins: a batch row replaces the stored row with its key, wholly."""
    key = list(key)
    cols = target.columns
    types = dict(batch.dtypes)
    both = _tag(target, 0, order, types).unionByName(_tag(batch.select(*cols, *order), 1, order, types))
    return last_by_key(both, key, [_SRC, *order], [c for c in cols if c not in key]).select(*cols)


def dense_ids(df: DataFrame, order: Sequence, start: int = 1, id_col: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Number rows start, start+1, ... without gaps in ascending ``order`` (NULLs first).

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned on the full order (so even a value shared by a
    large share of rows is split across tasks), sorted within partitions and
    checkpointed, which fixes each row's partition and position.  Per-partition
    counts form a table with one row per partition; their running sum is
    broadcast back as the offset of each partition.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    ranged = checkpointed(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols))
    positioned = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        positioned.join(F.broadcast(offsets), "_pid")
        .select((F.lit(start).cast("long") + F.col("_off") + local).alias(id_col), *df.columns)
    )


# Bits of a content id below the period: a hash of the row, and its place among rows with that hash.
HASH_BITS, PLACE_BITS = 40, 11


def content_bucket(period: Column, content: Sequence) -> Column:
    """The upper part of a content id: ``period`` (a small number, such as a month) and a hash of the row."""
    row = F.shiftrightunsigned(F.xxhash64(*content), 64 - HASH_BITS)
    return F.shiftleft(F.pmod(period.cast("long"), F.lit(1 << (63 - HASH_BITS - PLACE_BITS))), HASH_BITS).bitwiseOR(row)


def content_ids(df: DataFrame, period: Column, content: Sequence[str], id_col: str = "id",
                stored_ids: DataFrame | None = None) -> DataFrame:
    """Unique long ids that follow from each row's content, so that a rerun or a retried task gives the same ones.

    Of rows that agree in ``content``, NULLs being equal, one is kept.  The few others whose hashes agree within a period
    are told apart by their order.  With ``stored_ids`` (one column, the ids of the same periods that are taken), new ids
    keep clear of those.

    Rows move once, by their ids' upper part: there, repeats meet.
    """
    hashed = df.select("*", content_bucket(period, content).alias("_bucket")).repartition("_bucket")
    alike = Window.partitionBy("_bucket").orderBy(*content)
    ranked = hashed.select("*", F.row_number().over(alike).alias("_row"), F.rank().over(alike).alias("_rank"),
                           (F.dense_rank().over(alike) - 1).cast("long").alias("_place"))
    placed = ranked.where("_row = _rank").drop("_row", "_rank")
    if stored_ids is not None:
        taken = stored_ids.toDF("_id").groupBy(F.shiftright("_id", PLACE_BITS).alias("_bucket")).agg(
            (F.max(F.col("_id").bitwiseAND((1 << PLACE_BITS) - 1)) + 1).alias("_taken"))
        placed = placed.join(taken, "_bucket", "left").withColumn("_place", F.col("_place") + F.coalesce("_taken", F.lit(0)))
    full = F.raise_error(F.lit("more rows share a hash than content ids can tell apart")).cast("long")
    new_id = F.when(F.col("_place") < 1 << PLACE_BITS, F.shiftleft("_bucket", PLACE_BITS).bitwiseOR(F.col("_place"))).otherwise(full)
    return placed.select(new_id.alias(id_col), *df.columns)


def missing_rows(rows: DataFrame, stored: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` that ``stored`` does not hold; all of ``cols`` are compared, NULLs being equal."""
    ours, theirs = rows.alias("_new"), stored.select(*cols).alias("_old")
    same = [F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")) for c in cols]
    return ours.join(theirs, same, "left_anti")


def sparse_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Unique, non-consecutive long ids (partition index in the high bits)."""
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)


def check_constraints(tables: dict[str, DataFrame], primary_keys: dict[str, str], not_null: dict[str, Sequence[str]]) -> DataFrame:
    """Report NOT NULL and PRIMARY KEY violations, one row per (table, column, rule).

    not_null: rows whose column is NULL.  primary_key: rows whose non-NULL key
    value occurs more than once, counting every such row.  Each table is read
    once for its not-null counts and once, aggregated by key, for its key check.
    """
    parts = []
    for name, df in tables.items():
        nn = list(not_null.get(name, []))
        if nn:
            counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
            parts.append(
                counts.select(
                    F.explode(F.array(*[
                        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                 F.lit("not_null").alias("rule"), F.col(c).cast("long").alias("violations"))
                        for c in nn
                    ])).alias("r")
                ).select("r.*")
            )
        pk = primary_keys.get(name)
        if pk:
            dup = (
                df.where(F.col(pk).isNotNull())
                .groupBy(pk).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"))
            )
            parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(pk).alias("column_name"),
                                    F.lit("primary_key").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
