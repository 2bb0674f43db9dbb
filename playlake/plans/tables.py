"""Table lifecycle on plain Parquet folders: new versions, publishing, and keyed-table specs.

A reload never deletes or overwrites stored data.  Each load writes every table
into a new, empty version folder (so nothing from an earlier run can survive
into it), and :func:`publish` then replaces the view of the table's name, which
removes no files; retention of old versions is left to the operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def create_namespace(spark: SparkSession, database: str) -> None:
    """Create the catalog database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def publish(spark: SparkSession, database: str, name: str, path: str) -> None:
    """Point ``database.name`` at the Parquet dataset in ``path``.

    The name is a view over the folder, replaced in one step: a reader finds the
    old rows or the new ones, never a missing table.
    """
    create_namespace(spark, database)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def insert_select(df: DataFrame, target_schema, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``df`` by column name, converted to the target's column types (as INSERT ... SELECT does).

    Columns missing from ``df`` become NULL; doubles stored into whole-number
    columns are rounded, ties away from zero, rather than truncated.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in target_schema.fields:
        if columns is not None and field.name not in columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        src_type = dict(df.dtypes).get(field.name)
        if isinstance(field.dataType, (T.LongType, T.IntegerType)) and src_type in ("double", "float"):
            c = F.round(c, 0)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(cols)


def insert_into(path: str, df: DataFrame, columns: Sequence[str] | None = None, partition_by: Sequence[str] = ()) -> None:
    """INSERT INTO ... SELECT: append ``df`` to the Parquet dataset in ``path``, converted to its column types.

    Stored files are not touched.
    """
    schema = df.sparkSession.read.parquet(path).schema
    insert_select(df, schema, columns).write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_table(spark: SparkSession, database: str, name: str, df: DataFrame, root: str,
                  partition_by: Sequence[str] = ()) -> str:
    """Empty-and-reload ``database.name`` with ``df``: write a new version folder, then publish it.

    Readers of the table name see either the old rows or the new ones, never a
    mix and never duplicates from a rerun.  Returns the new folder.
    """
    import uuid

    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    publish(spark, database, name, path)
    return path


def reset_tables(spark: SparkSession, database: str, specs: dict, root: str) -> dict[str, str]:
    """Create ``database`` if needed and point each named table at a new, empty table of its schema.

    ``specs`` maps table names to ``StructType`` schemas.  Returns the new
    folders by table name.
    """
    create_namespace(spark, database)
    return {name: replace_table(spark, database, name, spark.createDataFrame([], schema), root)
            for name, schema in specs.items()}
