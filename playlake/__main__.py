"""Command-line entry point: run one load against raw files or input tables.

    spark-submit --py-files playlake.zip -m playlake upsert --songs s3a://.../song_data \\
        --logs s3a://.../log_data --out s3a://.../star/2024-12-31 [--database music]

Loads: ``upsert``, ``warehouse`` and ``lake`` read a catalog JSON tree and a
JSON-lines log tree; ``serving`` reads a folder of daily CSV exports;
``land`` lands new raw line files once; ``hourly`` and ``users`` run the
streaming aggregates over arriving log files.  Each load prints one line per
table with its row count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="playlake", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="load", required=True)
    for name in ("upsert", "warehouse", "lake"):
        s = sub.add_parser(name, help=f"load the {name}-profile star schema from raw files")
        s.add_argument("--songs", required=True, help="root of the catalog JSON files")
        s.add_argument("--logs", required=True, help="root of the daily JSON-lines log files")
        s.add_argument("--out", required=True, help="new folder for the tables")
        s.add_argument("--database", help="catalog database to publish the tables in")
    s = sub.add_parser("serving", help="write the play extract and the keyed serving tables")
    s.add_argument("--csv", required=True, help="folder of daily CSV exports")
    s.add_argument("--out", required=True, help="new folder for the outputs")
    s.add_argument("--buckets", type=int, help="buckets per keyed table (default: shuffle partitions)")
    for name, help_text in (("land", "land new raw JSON-line files exactly once"),
                            ("hourly", "update hourly play counts from new log files"),
                            ("users", "update the users table from new log files")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--incoming", required=True, help="folder where files arrive")
        s.add_argument("--out", required=True, help="output and checkpoint folder (reuse it to resume)")
        s.add_argument("--format", default="parquet", help="file format of the arriving files")
        if name != "land":
            s.add_argument("--database", default="live", help="catalog database of the table that is kept up to date")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"playlake-{args.load}").getOrCreate()
    from playlake.plans import pipelines
    from playlake.streaming import aggregates, landing

    if args.load in ("upsert", "warehouse", "lake"):
        run = getattr(pipelines, f"run_{args.load}_from_files")
        counts = run(spark, args.songs, args.logs, args.out)
        if args.database:
            from playlake.plans.tables import publish

            for r in counts.collect():
                publish(spark, args.database, r.table_name, f"{args.out}/{r.table_name}")
    elif args.load == "serving":
        counts = pipelines.run_serving_from_files(spark, args.csv, args.out, args.buckets)
    elif args.load == "land":
        landing.run_landing(spark, args.incoming, args.out, args.format)
        counts = landing.landed_files(spark, args.out).selectExpr("source_file AS table_name",
                                                                    "landed + quarantined AS row_count")
    elif args.load == "hourly":
        aggregates.run_hourly_plays(spark, args.incoming, f"{args.database}.hourly_plays", args.out, args.format)
        counts = spark.table(f"{args.database}.hourly_plays").selectExpr(
            "CAST(window_start AS STRING) AS table_name", "plays AS row_count")
    else:
        aggregates.run_users_latest_level(spark, args.incoming, f"{args.database}.users", args.out, args.format)
        counts = spark.table(f"{args.database}.users").groupBy().count().selectExpr(
            "'users' AS table_name", "count AS row_count")
    for r in counts.orderBy("table_name").toLocalIterator():
        print(f"{r.table_name}\t{r.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
