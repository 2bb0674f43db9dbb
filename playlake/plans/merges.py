"""Adding a new delivery to stored tables, without emptying or rewriting what is there.

The warehouse star and the lake datasets grow by files: rows that are not stored yet are appended, so a delivery that
arrives twice adds nothing.  The keyed serving tables replace rows, which Parquet can't do in place; there, only the
buckets that the delivery touches are written again, into a new folder, and the catalog is pointed at them.

One job at a time may write to a store.  Nothing here deletes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.operators.keyed import PLACE_BITS, content_bucket, content_ids, dense_ids, last_by_key, missing_rows, table_counts
from playlake.plans import serving, star
from playlake.plans.tables import create_namespace, insert_into
from playlake.session import work_dir
from playlake.sources.sinks import BUCKET_COL, bucket_of, write_keyed, write_parquet

# ---------------------------------------------------------------- warehouse


def _stored_between(stored: DataFrame, new: DataFrame, col: str) -> DataFrame:
    """The stored rows whose ``col`` lies in the range that the new rows span, or is NULL; others can't equal a new row."""
    low, high = new.agg(F.min(col), F.max(col)).first()
    return stored.where(F.col(col).between(F.lit(low), F.lit(high)) | F.col(col).isNull())


def append_warehouse(spark: SparkSession, store: str, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append the plays of ``events`` to the warehouse star in ``store``; one row per table with its rows before and added.

    Facts come first, as the new days of the time table are taken from them.  Stored rows and their ids stay;
    new ids continue after the highest.  A row that is stored already, NULLs being equal, is not added again.
    """
    paths = {name: f"{store}/{name}" for name in ("songplays", "users", "time")}
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    before = {r.table_name: r.row_count for r in table_counts(stored).collect()}
    work = work_dir(spark, "warehouse_append")

    write_parquet(star.songplays_warehouse_rows(events, catalog), f"{work}/facts")
    facts = spark.read.parquet(f"{work}/facts")
    fresh = missing_rows(facts, _stored_between(stored["songplays"], facts, "start_time"), star.WAREHOUSE_FACT)
    last = stored["songplays"].agg(F.max("songplay_id")).first()[0]
    numbered = dense_ids(fresh, star.WAREHOUSE_FACT, start=0 if last is None else last + 1, id_col="songplay_id")
    insert_into(paths["songplays"], numbered)

    users = star.users_warehouse(events)
    insert_into(paths["users"], missing_rows(users, stored["users"], users.columns))
    insert_into(paths["time"], missing_rows(star.time_warehouse(facts), stored["time"], ["start_time"]))

    after = table_counts({name: spark.read.parquet(path) for name, path in paths.items()})
    known = spark.createDataFrame(list(before.items()), "table_name string, rows_before long")
    return after.join(known, "table_name").select("table_name", "rows_before", (F.col("row_count") - F.col("rows_before")).alias("rows_added"))


# ---------------------------------------------------------------- lake

MONTH = ["year", "month"]


def _in_months(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The stored rows of the months that ``new`` has rows for; only their folders are read."""
    months = [F.struct(F.lit(r.year).alias("year"), F.lit(r.month).alias("month")) for r in new.select(*MONTH).distinct().collect()]
    return stored.where(F.struct(*MONTH).isin(months) if months else F.lit(False))


def _month_counts(table: DataFrame, name: str, count: str) -> DataFrame:
    return table.groupBy(*MONTH).agg(F.count("*").alias(count)).select(F.lit(name).alias("table_name"), *MONTH, count)


def merge_lake(spark: SparkSession, store: str, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the plays of ``events`` to the lake datasets in ``store``; rows before and after, by table and month.

    Only months that gain a row get a file, and no stored file changes.  The users dataset has a row for each play and no
    key, so the store's dataset ``merged_files`` tells how far each log file was merged; only later lines go into users.
    It is written last: after a merge that stopped, look whether users grew before merging again.
    """
    paths = {name: f"{store}/{name}" for name in ("songplays", "time", "users")}
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    before = _month_counts(stored["time"], "time", "rows_before").unionByName(_month_counts(stored["songplays"], "songplays", "rows_before"))
    users_before = stored["users"].count()
    work = work_dir(spark, "lake_merge")
    write_parquet(before, f"{work}/before")

    write_parquet(star.songplays_lake_rows(events, catalog).distinct(), f"{work}/facts")
    facts = spark.read.parquet(f"{work}/facts")
    content = ["utc_second", *star.LAKE_FACT]
    near = _in_months(stored["songplays"], facts)
    # The id holds the hash of a stored fact, and with it the UTC second that its local time may leave open.
    bucketed = facts.withColumn("bucket", content_bucket(star.lake_month(), content))
    held = near.withColumn("bucket", F.shiftright("songplay_id", PLACE_BITS))
    write_parquet(missing_rows(bucketed, held, ["bucket", "start_time", *star.LAKE_FACT]).drop("bucket"), f"{work}/new_facts")
    fresh = content_ids(spark.read.parquet(f"{work}/new_facts"), star.lake_month(), content, "songplay_id", near.select("songplay_id"))
    insert_into(paths["songplays"], fresh.hint("rebalance", *MONTH), partition_by=MONTH)

    write_parquet(star.time_lake(events), f"{work}/time")
    seconds = spark.read.parquet(f"{work}/time")
    new_time = missing_rows(seconds, _in_months(stored["time"], seconds), ["start_time"])
    insert_into(paths["time"], new_time.hint("rebalance", *MONTH), partition_by=MONTH)

    merged = f"{store}/merged_files"
    known = spark.read.parquet(merged).groupBy("source_file").agg(F.max("last_line").alias("last_line"))
    unseen = events.join(known, "source_file", "left").where(F.col("last_line").isNull() | (F.col("line_no") > F.col("last_line")))
    insert_into(paths["users"], star.users_lake(unseen.drop("last_line")))
    insert_into(merged, star.merged_files(events))

    now = {name: spark.read.parquet(path) for name, path in paths.items()}
    after = _month_counts(now["time"], "time", "rows_after").unionByName(_month_counts(now["songplays"], "songplays", "rows_after"))
    months = after.join(spark.read.parquet(f"{work}/before"), ["table_name", *MONTH], "left").select(
        "table_name", *MONTH, F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "rows_after")
    none = F.lit(None).cast("int")
    users = now["users"].agg(F.count("*").alias("rows_after")).select(
        F.lit("users").alias("table_name"), none.alias("year"), none.alias("month"), F.lit(users_before).cast("long").alias("rows_before"), "rows_after")
    return months.unionByName(users)


# ---------------------------------------------------------------- keyed tables


def store_keyed(spark: SparkSession, df: DataFrame, name: str, path: str, partition_key: Sequence[str], clustering: Sequence[str],
                num_buckets: int | None = None) -> None:
    """Write a keyed table (see :func:`write_keyed`) and register it as ``name``, bucket by bucket, so that it can be merged into."""
    write_keyed(df, path, partition_key, clustering, num_buckets)
    database, table = name.split(".")
    create_namespace(spark, database)
    n = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE `{database}`.`{table}` ({df.schema.toDDL()}, `{BUCKET_COL}` INT) USING parquet "
              f"PARTITIONED BY (`{BUCKET_COL}`) LOCATION '{path}' TBLPROPERTIES ('num_buckets' = '{n}')")
    spark.catalog.recoverPartitions(name)


def merge_keyed(spark: SparkSession, name: str, path: str, batch: DataFrame, partition_key: Sequence[str],
                clustering: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Write ``batch`` into the keyed table ``name``, its last row per key replacing the stored one wholly.

    Only buckets that the batch has keys for are written, as a new folder below ``path`` that is not there yet.  Returns
    the rows written, with action: 'replaced' if their key was stored, else 'inserted'.  Keys may hold NULLs.
    """
    table = spark.table(name)
    cols = [c for c in table.columns if c != BUCKET_COL]
    key = [*partition_key, *clustering]
    n = int(spark.sql(f"SHOW TBLPROPERTIES {name} ('num_buckets')").first()["value"])
    work = work_dir(spark, "keyed_merge")
    latest = last_by_key(batch.select(*cols, *order), key, order, [c for c in cols if c not in key]).select(*cols)
    write_parquet(latest.withColumn(BUCKET_COL, bucket_of(partition_key, n)), f"{work}/batch")
    new = spark.read.parquet(f"{work}/batch")
    touched = [r[0] for r in new.select(BUCKET_COL).distinct().collect()]  # at most num_buckets
    stored = table.where(F.col(BUCKET_COL).isin(touched))

    ours, theirs = new.alias("_new"), stored.select(*key, F.lit(True).alias("_known")).alias("_old")
    same = [F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")) for c in key]
    written = ours.join(theirs, same, "left").select(
        *[F.col(f"_new.{c}") for c in cols], F.when(F.col("_known"), "replaced").otherwise("inserted").alias("action"))
    write_parquet(written, f"{work}/written")

    version = f"{path}/merged-{uuid.uuid4().hex[:12]}"
    kept = missing_rows(stored, new, key).unionByName(new)
    (kept.hint("rebalance", BUCKET_COL).sortWithinPartitions(BUCKET_COL, *key)
     .write.mode("errorifexists").partitionBy(BUCKET_COL).parquet(version))
    for bucket in touched:
        part = f"PARTITION (`{BUCKET_COL}` = {bucket})"
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part}")
        spark.sql(f"ALTER TABLE {name} {part} SET LOCATION '{version}/{BUCKET_COL}={bucket}'")
    return spark.read.parquet(f"{work}/written")


def merge_serving(spark: SparkSession, database: str, store: str, csv_events: DataFrame) -> DataFrame:
    """Merge new CSV exports into the three serving tables of ``database``; the rows written, with table_name and action."""
    rows = serving.named_rows(serving.play_extract(csv_events))
    parts = []
    for table, (pk, ck) in serving.LAYOUTS.items():
        written = merge_keyed(spark, f"{database}.{table}", f"{store}/{table}", rows, pk, ck, ["source_file", "line_no"])
        parts.append(written.select(F.lit(table).alias("table_name"), *serving.SERVING_COLUMNS, "action"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def store_serving(spark: SparkSession, database: str, store: str, csv_events: DataFrame) -> None:
    """Build the three serving tables from CSV exports, as tables of ``database`` that later exports can be merged into."""
    extract = serving.play_extract(csv_events)
    for table, (pk, ck) in serving.LAYOUTS.items():
        store_keyed(spark, getattr(serving, table)(extract), f"{database}.{table}", f"{store}/{table}", pk, ck)
