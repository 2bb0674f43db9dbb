"""Parquet sinks: plain and partitioned datasets, keyed layouts and their lookups.

Every writer refuses to write into an existing folder: each load writes a new
dataset folder, and callers decide which folder is current.  Nothing here
deletes data it did not create in the same call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.sources.small_files import mounted_folder, read_folders, write_folders

BUCKET_COL = "bucket"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet dataset."""
    df.write.mode("errorifexists").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], method: str = "rebalance",
                      num_partitions: int | None = None) -> None:
    """Write a Parquet dataset partitioned into folders by ``by``.

    ``method="rebalance"`` (the default) hash-partitions rows on the folder
    columns through the ``rebalance`` hint: a folder is normally written by one
    task, and adaptive execution splits a partition it measures as too large
    (a folder with a large share of the rows goes to several tasks) and merges
    small ones, without a sampling pass over the input.

    ``method="range"`` range-partitions on the folder columns plus a hash of
    the row into ``num_partitions`` tasks (default: the shuffle partitions).
    Each task writes a contiguous run of folders, so a layout with very many
    small folders keeps every task busy; the price is one sampling pass over
    the input to find the ranges.  See :func:`write_folders` for how they are written.
    """
    if method == "rebalance":
        df.hint("rebalance", *by).sortWithinPartitions(*by).write.mode("errorifexists").partitionBy(*by).parquet(path)
    elif method == "range":
        n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        arranged = (df.select("*", F.xxhash64(*df.columns).alias("_spread"))
                    .repartitionByRange(n, *by, "_spread").drop("_spread"))
        write_folders(arranged.sortWithinPartitions(*by), path, by)
    else:
        raise ValueError(f"unknown method {method!r}")


def read_small_files(spark: SparkSession, path: str, schema: T.StructType | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Read a Parquet dataset of very many small files in as many tasks as the session has shuffle partitions.

    Spark's reader alone plans a task for every few files, whatever their size.  With ``schema`` and the folder columns
    ``by``, tasks find and read the files of a mounted disk themselves (see :func:`read_folders`).
    """
    root = mounted_folder(path) if schema is not None and by else None
    if root is not None:
        return read_folders(spark, root, schema, by)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))


def bucket_of(key_cols: Sequence, num_buckets: int):
    """The storage bucket of a partition key: ``pmod(xxhash64(key...), num_buckets)``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets)).cast("int")


LAYOUT_DIR = "_layout"


def write_keyed(
    df: DataFrame,
    path: str,
    partition_key: Sequence[str],
    clustering: Sequence[str],
    num_buckets: int | None = None,
) -> None:
    """Lay a table out so one partition key's rows are read without scanning the others.

    Rows go to folder ``bucket=pmod(xxhash64(partition_key), num_buckets)``; inside
    a folder they are sorted by partition key, then clustering columns, so
    Parquet row-group statistics also skip other keys.  The ``rebalance`` hint
    sends each bucket to one task unless adaptive execution measures it as too
    large, in which case it is split over several files.  ``num_buckets``
    defaults to the session's shuffle partitions, which a cluster sizes to its
    data.  The layout (bucket count, key and clustering columns and their
    types) is stored beside the data in ``_layout``, which Parquet readers of
    the table skip.
    """
    spark = df.sparkSession
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*partition_key, *clustering]
    (
        df.withColumn(BUCKET_COL, bucket_of(partition_key, n))
        .hint("rebalance", BUCKET_COL)
        .sortWithinPartitions(BUCKET_COL, *order)
        .write.mode("errorifexists").partitionBy(BUCKET_COL).parquet(path)
    )
    types = dict(df.dtypes)
    layout = [(n, list(partition_key), list(clustering), [types[k] for k in partition_key])]
    spark.createDataFrame(layout, "num_buckets int, partition_key array<string>, clustering array<string>, "
                                  "key_types array<string>").coalesce(1).write.json(f"{path}/{LAYOUT_DIR}")


def read_layout(spark: SparkSession, path: str) -> dict:
    """The layout a keyed table was written with: num_buckets, partition_key, clustering, key_types."""
    return spark.read.json(f"{path}/{LAYOUT_DIR}").first().asDict()


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table (all partitions) without its bucket column."""
    return spark.read.parquet(path).drop(BUCKET_COL)


def read_partition(spark: SparkSession, path: str, key_values: dict) -> DataFrame:
    """Rows of one partition key of a keyed table, in ascending clustering order.

    The bucket is computed from the literal key cast to the stored key types
    (the hash depends on the type), which prunes the read to one folder; the
    key equality then skips row groups inside it.
    """
    layout = read_layout(spark, path)
    key = layout["partition_key"]
    if sorted(key_values) != sorted(key):
        raise ValueError(f"a lookup needs exactly the partition key {key}, got {sorted(key_values)}")
    types = dict(zip(key, layout["key_types"]))
    lits = [F.lit(key_values[k]).cast(types[k]) for k in key]
    cond = F.col(BUCKET_COL) == bucket_of(lits, layout["num_buckets"])
    for k, lv in zip(key, lits):
        cond = cond & (F.col(k) == lv)
    return spark.read.parquet(path).where(cond).drop(BUCKET_COL).orderBy(*layout["clustering"])


def sql_over_tables(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under their (case-insensitive) names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
