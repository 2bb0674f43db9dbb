"""A store's tables published together: readers see all tables of one version, and all change in one step.

Each table name is a view over every version of the table, cut to the version that one more view, ``current_version``,
names.  Replacing that view publishes all tables at once.  A query takes the version once, when it is analysed, so one
that began before the switch ends on the old version.  Versions stay on disk until someone removes them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.filters import preview
from playlake.plans.tables import create_namespace


def publish_version(spark: SparkSession, database: str, version: str, folders: Mapping[str, str]) -> None:
    """Make the Parquet datasets in ``folders`` (by table name) the tables of ``database``, in one step.

    Every version has the same tables with the same columns.
    """
    create_namespace(spark, database)
    for name, path in folders.items():
        every = f"`{database}`.`{name}_versions`"
        schema = spark.read.parquet(path).schema
        spark.sql(f"CREATE TABLE IF NOT EXISTS {every} ({schema.toDDL()}, `version` STRING) USING parquet "
                  f"PARTITIONED BY (`version`) LOCATION '{path}-versions'")
        spark.sql(f"ALTER TABLE {every} ADD PARTITION (`version` = '{version}') LOCATION '{path}'")
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`current_version` AS SELECT '{version}' AS version")
    for name, path in folders.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            columns = ", ".join(f"`{c}`" for c in spark.read.parquet(path).columns)
            spark.sql(f"CREATE VIEW `{database}`.`{name}` AS SELECT {columns} FROM `{database}`.`{name}_versions` "
                      f"WHERE version = (SELECT version FROM `{database}`.`current_version`)")


def query_published(spark: SparkSession, database: str, query: str) -> DataFrame:
    """Run a SELECT text as it is; its table names, in any letter case, are those published in ``database``."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(before)


def preview_published(spark: SparkSession, database: str, names: list[str], rows: int = 5) -> dict[str, list]:
    """A few rows of each published table."""
    return {name: preview(spark.table(f"{database}.{name}"), rows).collect() for name in names}
