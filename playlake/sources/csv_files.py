"""CSV sources and sinks for the daily event exports and the play extract."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlake.functions import empty_to_null, sci_text_to_long
from playlake.operators.keyed import first_by_key
from playlake.schemas import CSV_FIELDS, LOG_POSITION

# Options that make Spark's CSV reader and writer agree byte for byte: quotes
# are escaped by doubling and no whitespace is trimmed.
#
# Reading keeps every field as text: an empty field stays the empty string.
# Spark turns a field equal to ``nullValue`` into NULL, so the readers set it to
# the NUL character, which does not occur in text exports.
_NO_NULL_TEXT = "\u0000"
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_event_csv(spark: SparkSession, root: str, fields=CSV_FIELDS, multi_line: bool = False) -> DataFrame:
    """Read every daily CSV export below ``root`` as text, skipping each file's header.

    Fields are addressed by the header names; every column stays text so that
    nothing is lost before typing, and an empty field, quoted or not, is the
    empty string (the exports have no NULL).  Rows carry source_file and
    line_no (the header is line 1) for arrival order.  Files are read in
    splits; set ``multi_line`` only for exports with line breaks inside quoted
    fields, which forces one task per file and numbers records, not lines.
    """
    from playlake.sources.text_files import _positioned, number_rows

    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    df = (
        spark.read.options(**_CSV_OPTIONS).option("header", "true").option("multiLine", str(multi_line).lower())
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("emptyValue", "")
        .option("nullValue", _NO_NULL_TEXT).schema(schema).csv(root)
    )
    numbered = number_rows(_positioned(df), first=2)
    return numbered.select("source_file", "line_no", *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields])


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one CSV dataset with a header, every field quoted and inner quotes doubled."""
    (
        df.write.options(**_CSV_OPTIONS).option("header", "true").option("quoteAll", "true")
        .option("emptyValue", '""').mode("errorifexists").csv(path)
    )


def read_quoted_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a dataset written by :func:`write_quoted_csv` back as text columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.options(**_CSV_OPTIONS).option("header", "true").option("multiLine", "true")
        .option("emptyValue", "").option("nullValue", _NO_NULL_TEXT).schema(schema).csv(path)
    )


def type_csv_events(events: DataFrame) -> DataFrame:
    """Type the text fields of CSV export rows.

    Empty text becomes NULL in every column; other text is kept as it is (no
    trimming, no repair of wrongly decoded characters).  itemInSession and status
    become int, sessionId and userId long, length and registration double, and ts
    the long value of its (possibly scientific) text, in milliseconds.
    """
    def clean(c):
        return empty_to_null(F.col(c))

    ints = {"itemInSession": "int", "status": "int", "sessionId": "long", "userId": "long"}
    doubles = {"length", "registration"}
    out = []
    for c in events.columns:
        if c in ("source_file", "line_no"):
            out.append(F.col(c))
        elif c in ints:
            out.append(clean(c).try_cast(ints[c]).alias(c))
        elif c in doubles:
            out.append(clean(c).try_cast("double").alias(c))
        elif c == "ts":
            out.append(sci_text_to_long(clean(c)).alias(c))
        else:
            out.append(clean(c).alias(c))
    return events.select(out)


def repair_text(text: Column) -> Column:
    """Text whose UTF-8 bytes were read as Latin-1, decoded as it should have been; any other text as it is."""
    damaged = text.rlike(r"[\x{80}-\x{FF}]") & ~text.rlike(r"[^\x{00}-\x{FF}]")
    decoded = F.when(damaged, F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(F.is_valid_utf8(decoded), decoded), text)


def clean_history(exports: DataFrame) -> DataFrame:
    """Each event of the overlapping exports once, with artist, song and location repaired.

    Names can be damaged twice, so the repair is done twice.  Of events that are equal in all fields after it, the
    first to arrive stays; ``repaired`` tells whether that row was changed.
    """
    names = ("artist", "song", "location")
    mended = exports.withColumns({f"_{c}": repair_text(repair_text(F.col(c))) for c in names})
    changed = reduce(or_, [F.col(f"_{c}") != F.col(c) for c in names])
    rows = mended.withColumn("repaired", F.coalesce(changed, F.lit(False))).drop(*names).withColumnsRenamed({f"_{c}": c for c in names})
    first = first_by_key(rows, CSV_FIELDS, LOG_POSITION, [*LOG_POSITION, "repaired"])
    return first.select(*LOG_POSITION, *CSV_FIELDS, "repaired")
