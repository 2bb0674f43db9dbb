"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlake.session import work_dir

#: Setting for the size of the batches that Spark hands to Python workers, and its value while a table is written.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below spark.checkpoint.dir and return the written table.

    Later steps then read the same rows however often they run, also after the
    loss of an executor.  Texts go to Python workers in small batches meanwhile: with Spark's usual ones, each
    step of a task holds up to 64 MB on either side.
    """
    path = work_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
