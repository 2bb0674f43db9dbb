"""Exactly-once landing of raw JSON log files with a quarantine for bad lines.

Raw deliveries arrive as files of lines (source_file, line_no, value).  A
streaming query with the file source parses each new file once and writes
every line to a Parquet file sink, partitioned by outcome: ``landed`` for
valid lines (typed like the activity log) and ``quarantined`` for empty or
cut-off lines, which keep their raw text.  The file source's checkpoint
records which files were processed and the sink's commit log records which
output files belong to committed batches, so a rerun, or a restart after a
stop at any point, lands each line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlake.plans.incremental import parse_log_lines
from playlake.schemas import LOG_FIELDS, LOG_LINES_SCHEMA, LOG_POSITION


def run_landing(spark: SparkSession, source_dir: str, out_dir: str, file_format: str = "parquet",
                max_files_per_trigger: int | None = None, wait: bool = True) -> StreamingQuery:
    """Land the raw line files in ``source_dir`` that have not been landed yet."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).format(file_format).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source_dir)
    parsed = parse_log_lines(lines.withColumn("raw", F.col("value")))
    out = parsed.select(
        *LOG_POSITION, *LOG_FIELDS,
        F.when(~F.col("is_valid"), F.col("raw")).alias("raw"),
        F.when(F.col("is_valid"), F.lit("landed")).otherwise(F.lit("quarantined")).alias("outcome"),
    )
    query = (
        out.writeStream.format("parquet").outputMode("append")
        .option("path", f"{out_dir}/lines").option("checkpointLocation", f"{out_dir}/checkpoint")
        .partitionBy("outcome").trigger(availableNow=True).start()
    )
    if wait:
        query.awaitTermination()
    return query


def _lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/lines")


def landed_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid landed lines: source_file, line_no and the eighteen typed log fields."""
    return _lines(spark, out_dir).where(F.col("outcome") == "landed").select(*LOG_POSITION, *LOG_FIELDS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that were not one complete JSON object, with their file, line number and raw text."""
    return _lines(spark, out_dir).where(F.col("outcome") == "quarantined").select(
        *LOG_POSITION, F.col("raw").alias("value"))


def landed_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The delivery files that have been landed, with their valid and quarantined line counts."""
    return _lines(spark, out_dir).groupBy("source_file").agg(
        F.count_if(F.col("outcome") == "landed").alias("landed"),
        F.count_if(F.col("outcome") == "quarantined").alias("quarantined"),
    )
