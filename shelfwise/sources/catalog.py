"""The warehouse catalog: one database whose tables are external Parquet folders.

Dashboards read tables by qualified name (``database.fact``). Registering is idempotent:
a new table is created over its folder; an existing one is pointed at the folder again
and refreshed, so readers see the latest files; a table whose files changed schema is
re-created. Dropping a table or the database never deletes the files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if absent, optionally with its own folder."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def _is_partitioned(spark: SparkSession, database: str, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(f"{database}.{table}"))


def _same_folder(one: str, other: str) -> bool:
    """Whether two locations name one folder; a local path may come with or without its scheme."""
    plain = [re.sub("^file:/+", "/", x).rstrip("/") for x in (one, other)]
    return plain[0] == plain[1]


def register_table(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Register or refresh ``database.table`` as an external Parquet table over ``location``.

    A table partitioned in its folders (``col=value/``) is registered with that
    partition column, and its partitions follow the folders, so readers prune by
    partition. A refresh adds and drops partition entries in place, so readers always find
    the table. Only one that moves to a new folder is re-created, so that no partition entry
    keeps pointing at the old files.
    """
    qualified = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        current = spark.table(qualified).schema
        written = spark.read.parquet(location).schema
        partitioned = _is_partitioned(spark, database, table)
        if current == written and (not partitioned or _same_folder(table_location(spark, database, table), location)):
            if partitioned:
                spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
            else:
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION {_literal(location)}")
            spark.sql(f"REFRESH TABLE {qualified}")
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION {_literal(location)}")
    if _is_partitioned(spark, database, table):
        spark.catalog.recoverPartitions(f"{database}.{table}")
    spark.sql(f"REFRESH TABLE {qualified}")


def register_tables(spark: SparkSession, database: str, locations: dict[str, str],
                    database_location: str | None = None) -> None:
    """Create the database if needed and register every table in ``locations``."""
    create_database(spark, database, database_location)
    for table, location in locations.items():
        register_table(spark, database, table, location)


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """The folder that holds a registered table's files."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(database)}.{_quote(table)}")
    return details.where("col_name = 'Location'").first()["data_type"]


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a published table by its qualified name."""
    return spark.table(f"{_quote(database)}.{_quote(table)}")


def drop_database(spark: SparkSession, database: str) -> None:
    """Drop the database with its table entries; the external files stay."""
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(database)} CASCADE")


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
