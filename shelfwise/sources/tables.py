"""Names and loading of the source tables.

The daily feed has six tables, stored as one Parquet table each under a data folder:

- ``pos_sales``: receipt lines, the largest table.
- ``inventory_snapshot``: one stock count per day, product and store (with rare repeats).
- ``biz_calendar``: one row per business day with its weekday, week and month.
- ``product_master`` and ``store_master``: the dimensions.
- ``landing_files``: the object listing of the landing area the daily files arrive in.

Two more come from other systems: ``receipt_lines``, the till feed with receipt numbers, and
``product_snapshots``, the whole product list as it arrives each week.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

SALES = "pos_sales"
INVENTORY = "inventory_snapshot"
CALENDAR = "biz_calendar"
PRODUCT = "product_master"
STORE = "store_master"
LANDING = "landing_files"
RECEIPTS = "receipt_lines"
SNAPSHOTS = "product_snapshots"

SOURCE_TABLES = (SALES, INVENTORY, CALENDAR, PRODUCT, STORE)
ALL_TABLES = SOURCE_TABLES + (LANDING,)

# Short names the daily upload and the warehouse use for the five source tables.
SHORT_NAMES = {
    SALES: "sales",
    INVENTORY: "inventory",
    CALENDAR: "calendar",
    PRODUCT: "product",
    STORE: "store",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table. Columns are pruned and filters pushed by Catalyst later."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several tables into a name-to-DataFrame map."""
    return {n: read_table(spark, data_dir, n) for n in names}
