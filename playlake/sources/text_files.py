"""Line-numbered reads of text files, split across tasks.

Arrival order of a JSON-lines delivery is (file, line number), but Spark's
line-based readers do not report line numbers.  Reading each file whole would
put a large file into one task, so instead every file is read in splits as
usual, each row's position inside its split is derived from the row id, and
the lines of earlier splits of the same file are added as an offset.  The
offsets come from a table with one row per split (about one per 128 MB of
input), keyed by a hash of the path; adaptive execution chooses the join by its measured size.

Small files are read whole: a catalog has a file for each song, and the
line-based reader takes much longer to open a file than to read it.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.schemas import CATALOG_RECORD_SCHEMA, LOG_EVENT_SCHEMA
from playlake.sources.json_files import is_json_object
from playlake.sources.small_files import list_files, mounted_folder, read_whole_files


def _positioned(df: DataFrame) -> DataFrame:
    """Add the split and row-id columns that :func:`number_rows` needs; call right after a file read."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.xxhash64(F.col("_metadata.file_path")).alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )


def number_rows(positioned: DataFrame, first: int = 1, col: str = "line_no") -> DataFrame:
    """Number the rows of each file ``first``, ``first + 1``, ... in file order.

    ``positioned`` comes from :func:`_positioned` applied to a line-based file
    read, so each split's rows carry consecutive row ids in file order.
    """
    splits = positioned.groupBy("source_file", "_file", "_block", "_pid").agg(
        F.min("_mid").alias("_first_mid"), F.count(F.lit(1)).alias("_n"))
    per_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_pid", "_first_mid",
        F.coalesce(F.sum("_n").over(per_file), F.lit(0)).alias("_offset"),
    )
    keep = [c for c in positioned.columns if c not in ("source_file", "_file", "_block", "_pid", "_mid")]
    return positioned.join(offsets, ["_file", "_block", "_pid"]).select(
        "source_file",
        (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + F.lit(first)).cast("int").alias(col),
        *keep,
    )


#: Files of up to so many bytes are read whole.
WHOLE_BYTES = 1 << 16


def numbered_lines(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Every line of the files matching ``glob`` below ``root``: source_file, line_no (1-based), value."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    size = F.col("_metadata.file_size")
    folder = None if re.search(r"[\[\]{}\\^]", glob) else mounted_folder(root)
    if folder is None:
        whole = reader.format("binaryFile").load(root).where(size <= WHOLE_BYTES).select(F.col("_metadata.file_path").alias("source_file"), "content")
        few = _lines_of_whole_files(whole).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
    else:
        files = list_files(spark, folder, glob)
        few = _lines_of_whole_files(read_whole_files(files.where(F.col("size") <= WHOLE_BYTES)))
        if files.where(F.col("size") > WHOLE_BYTES).isEmpty():
            return few
    return few.unionByName(number_rows(_positioned(reader.format("text").load(root).where(size > WHOLE_BYTES))))


def _lines_of_whole_files(files: DataFrame) -> DataFrame:
    """The numbered lines of files (source_file, content), cut where Spark's text reader cuts them."""
    text = F.regexp_replace(F.col("content").cast("string"), "^\\uFEFF|(\\r\\n|\\r|\\n)\\z", "")
    lines = files.where(F.length("content") > 0).select("source_file", F.posexplode(F.split(text, "\\r\\n|\\r|\\n")).alias("_at", "value"))
    return lines.select("source_file", (F.col("_at") + 1).alias("line_no"), "value")


def _parsed(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Each line's record; a line that is not one JSON object fails the read."""
    malformed = F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))
    return lines.select("source_file", "line_no", F.when(is_json_object("value"), F.from_json("value", schema)).otherwise(malformed).alias("r"))


def read_log_json(spark: SparkSession, root: str) -> DataFrame:
    """Activity-log JSON-lines files below ``root`` as log events (the log_events layout).

    Blank lines are skipped; malformed lines fail the read, as the loads have no
    bad-row policy (use the landing job to quarantine them instead).
    """
    lines = numbered_lines(spark, root, "*.json").where(F.trim("value") != "")
    parsed = _parsed(lines, LOG_EVENT_SCHEMA)
    return parsed.select("source_file", "line_no", "r.*")


def read_catalog_json(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Catalog JSON files below ``root`` as catalog records (the catalog_songs layout).

    record_no is the 0-based line of the record in its file, so records keep
    their order within a file even when blank lines are skipped.  Malformed lines fail the read.
    """
    lines = numbered_lines(spark, root, glob).where(F.trim("value") != "")
    parsed = _parsed(lines, CATALOG_RECORD_SCHEMA)
    return parsed.select("source_file", (F.col("line_no") - 1).alias("record_no"), "r.*")
