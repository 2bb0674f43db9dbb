"""Session helpers: where jobs put intermediate and output data.

Jobs never pick a machine-local folder on their own.  Intermediate results and
job outputs go below the shared folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets a
fresh temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Spark Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    sc = _context(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc is not None:
        base = sc.getCheckpointDir()
    if not base:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) that every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="playlake-")
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder path for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/playlake/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step reads the same rows twice and must see them
    identically (for instance numbering rows by partition offsets).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
