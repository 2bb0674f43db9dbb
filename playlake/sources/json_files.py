"""JSON sources: catalog and log file trees, raw JSON lines and path-based staging."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.schemas import LOG_EVENT_SCHEMA, LOG_FIELDS


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read every ``*.json`` file below ``root`` (any depth) as JSON lines, with its path.

    Malformed records fail the read; the loads this serves have no bad-row policy.
    A schema avoids the inference pass; field names match case-sensitively.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(root)
    return df.select(F.col("_metadata.file_path").alias("source_file"), *df.columns)


def stage_json_auto(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Bulk-load JSON records below ``root`` into a typed staging layout, keys matched to column names."""
    return read_json_tree(spark, root, schema).drop("source_file")


def first_record_per_file(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read only the first record of each ``*.json`` file below ``root``.

    Files are read in splits with line numbers; per file, the first non-blank
    line is kept by a partial aggregation, so a large file is neither read by
    one task nor parsed beyond its first record.
    """
    from playlake.sources.text_files import numbered_lines

    lines = numbered_lines(spark, root, "*.json").where(F.trim("value") != "")
    first = lines.groupBy("source_file").agg(F.min_by("value", "line_no").alias("value"))
    return first.select("source_file", F.from_json("value", schema).alias("r")).select("source_file", "r.*")


def first_record_of_each_file(records: DataFrame) -> DataFrame:
    """The record with the smallest record_no of each source_file, from a table of parsed records."""
    first = records.groupBy("source_file").agg(F.min("record_no").alias("_first"))
    return records.join(first, (records.source_file == first.source_file) & (records.record_no == first._first), "left_semi")


def is_json_object(value: Column | str) -> Column:
    """Whether a text is exactly one complete JSON object, with nothing but white space around it; false for NULL.

    The text is counted as the only element of an array, and that array as the only element of another, since Spark's
    parsers ignore what follows the value they read.  Counting allows strings in single quotes and with control
    characters, which the strict parser doesn't; that one rejects objects that repeat a key, so what it rejects is searched for such strings.
    """
    text = F.btrim(value, F.lit(" \t\r\n"))

    def alone(left: str, right: str) -> Column:
        return F.json_array_length(F.concat(F.lit(left), text, F.lit(right))) == 1

    strings = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'
    strict = F.when(F.try_parse_json(text).isNotNull(), True).otherwise(~F.regexp_replace(text, strings, "").rlike("[\"']"))
    return F.coalesce(text.startswith("{") & text.endswith("}") & alone("[", "]") & alone("[[", "]]") & strict, F.lit(False))


def parse_json_lines(lines: DataFrame, schema: T.StructType = LOG_EVENT_SCHEMA, value_col: str = "value") -> DataFrame:
    """Parse one JSON object per line against ``schema``.

    Adds ``is_valid``: true when the line is one complete JSON object.  Keys match
    exactly and case-sensitively, unknown keys are ignored, missing keys and JSON
    null give NULL, as does a value of the wrong type, and a JSON number read into a text field keeps its digits.
    Invalid lines (empty, cut off, not an object) get NULL in every field.
    """
    parsed = F.from_json(F.col(value_col), schema)
    keep = [c for c in lines.columns if c != value_col]
    staged = lines.select(*keep, parsed.alias("_j"), F.col(value_col).alias("_value"))
    valid = is_json_object("_value")
    return staged.select(
        *keep,
        valid.alias("is_valid"),
        *[F.when(valid, F.col(f"_j.{f.name}")).alias(f.name) for f in schema.fields],
    )


def stage_json_paths(
    lines: DataFrame,
    paths: Sequence[tuple[str, str]],
    types: dict[str, T.DataType] | None = None,
    value_col: str = "value",
) -> DataFrame:
    """Stage JSON lines through an ordered list of ``(column, json_path)`` pairs.

    Each column is the text found at its path: strings as their value, numbers
    as their digits as written, JSON null or a missing key as NULL.  Columns
    listed in ``types`` are then cast.  Adds ``is_valid`` (one complete JSON
    object); callers keep the valid lines and report the rest.  Top-level paths
    (``$.key``) are read with one parse per line; deeper paths fall back to one
    path evaluation per column.
    """
    types = types or {}
    keep = [c for c in lines.columns if c != value_col]
    top = [p[2:] if re.fullmatch(r"\$\.[A-Za-z_][A-Za-z0-9_]*", p) else None for _, p in paths]
    text_fields = sorted({k for k in top if k is not None})
    schema = T.StructType([T.StructField(k, T.StringType()) for k in text_fields])
    parsed = F.from_json(F.col(value_col), schema)
    staged = lines.select(*keep, parsed.alias("_j"), F.col(value_col).alias("_value"))
    valid = is_json_object("_value")
    cols = []
    for (col_name, path), key in zip(paths, top):
        v = F.col(f"_j.{key}") if key is not None else F.get_json_object(F.col("_value"), path)
        if col_name in types:
            v = v.try_cast(types[col_name])
        cols.append(F.when(valid, v).alias(col_name))
    return staged.select(*keep, valid.alias("is_valid"), *cols)


# The staging table's JSON paths: one top-level key per column, in column order.
LOG_JSON_PATHS = [(f, f"$.{f}") for f in LOG_FIELDS]
