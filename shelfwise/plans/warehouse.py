"""The daily warehouse run: gate the batch, build the fact, publish, register.

Order matters for a safe rerun:

1. The completeness gate runs first. An incomplete batch writes and registers nothing.
2. All four results are planned (and so analysed) before the first write, so a
   schema or column error stops the run before any table is touched.
3. A registered run writes the fact and the three dimensions to a new folder of its own,
   so the tables in use keep their files whatever happens to the run.
4. The catalog is pointed at the new folder only after every write has succeeded. Folders
   of earlier runs stay until someone removes them, so running queries can finish.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.operators.daily import daily_position
from shelfwise.operators.weekly import FACT_COLUMNS, FACT_SCHEMA, weekly_fact
from shelfwise.plans.incremental import publish_fact_by_week, refresh_weeks
from shelfwise.sources import catalog
from shelfwise.sources.files import count_rows, overwrite_parquet
from shelfwise.sources.files import load_manifest
from shelfwise.sources.landing import batch_manifest, batch_missing_files, is_batch_complete, list_landing_objects
from shelfwise.sources.schemas import source_schemas
from shelfwise.sources.tables import CALENDAR, INVENTORY, PRODUCT, SALES, SHORT_NAMES, STORE

# Published table names of the fact and the dimensions, and their sources.
DIMENSION_TABLES = {"store": STORE, "product": PRODUCT, "calendar": CALENDAR}
WAREHOUSE_TABLES = ("fact", "store", "product", "calendar")


class IncompleteBatch(RuntimeError):
    """A run date's required files have not all landed."""


def publish_dimensions(tables: dict[str, DataFrame], out_root: str) -> dict[str, str]:
    """Write store, product and calendar unchanged (every row and column) as Parquet."""
    paths = {}
    for published, source in DIMENSION_TABLES.items():
        paths[published] = overwrite_parquet(tables[source], posixpath.join(out_root, published))
    return paths


def published_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row and column counts of published tables, read back from their files."""
    frames = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        frames.append(count_rows(df, "table_name", name).selectExpr(
            "table_name", "n_rows", f"CAST({len(df.columns)} AS INT) AS n_columns"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """The weekly fact from the sales, inventory and calendar tables."""
    return weekly_fact(daily_position(tables[SALES], tables[INVENTORY], tables[CALENDAR]))


def publish_warehouse(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                      database: str | None = None, partition_fact_by_week: bool = False) -> dict[str, str]:
    """Build the fact, write it and the dimensions, then register all four if asked.

    With ``partition_fact_by_week`` the fact is written in one folder per week, which
    lets dashboards prune by week and ``refresh_late_lines`` replace single weeks in
    place; laying the files out by week costs one more shuffle of the fact.

    Registered tables get a new folder ``run-...`` under ``out_root``; without a database,
    readers know the tables by their paths, so ``out_root/fact`` and so on are replaced.
    """
    root = posixpath.join(out_root, f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}") if database else out_root
    fact = build_fact(tables)
    dims = {published: tables[source] for published, source in DIMENSION_TABLES.items()}
    for df in (fact, *dims.values()):
        df.schema  # analyse every plan before writing anything
    fact_path = posixpath.join(root, "fact")
    if partition_fact_by_week:
        paths = {"fact": publish_fact_by_week(fact, fact_path)}
    else:
        paths = {"fact": overwrite_parquet(fact, fact_path)}
    for published, df in dims.items():
        paths[published] = overwrite_parquet(df, posixpath.join(root, published))
    if database:
        catalog.register_tables(spark, database, paths, posixpath.join(out_root, f"{database}.db"))
    return paths


def build_warehouse(spark: SparkSession, listing: DataFrame, tables: dict[str, DataFrame],
                    run_date: dt.date, out_root: str, database: str,
                    partition_fact_by_week: bool = False) -> DataFrame:
    """The gated daily run; returns the published fact, or no rows if the batch is incomplete."""
    if not is_batch_complete(listing, run_date):
        return spark.createDataFrame([], FACT_SCHEMA)
    paths = publish_warehouse(spark, tables, out_root, database, partition_fact_by_week)
    return spark.read.parquet(paths["fact"]).select(*FACT_COLUMNS)


def refresh_late_lines(spark: SparkSession, database: str, new_lines: DataFrame,
                       tables: dict[str, DataFrame]) -> list:
    """Fold late receipt lines into a published, week-partitioned fact in place.

    ``tables`` holds the source tables with every line (``new_lines`` among them).
    Only the weeks the new lines touch are rebuilt and replaced; the catalog then picks
    up the replaced and any new week folders. Returns the touched weeks.
    """
    fact_path = catalog.table_location(spark, database, "fact")
    weeks = refresh_weeks(spark, fact_path, new_lines, tables[SALES], tables[INVENTORY], tables[CALENDAR])
    catalog.register_table(spark, database, "fact", fact_path)
    return weeks


def manifest_from_listing(listing: DataFrame, run_date: dt.date, landing_root: str) -> dict[str, str]:
    """Short table name to file URI for the run date's landed files (at most five rows)."""
    rows = batch_manifest(listing, run_date, landing_root).collect()
    return {r["table_name"]: r["uri"] for r in rows}


def build_warehouse_from_landing(spark: SparkSession, landing_root: str, run_date: dt.date,
                                 out_root: str, database: str,
                                 schemas: dict[str, T.StructType] | None = None,
                                 partition_fact_by_week: bool = False) -> DataFrame:
    """The daily run over a real landing folder of dated CSV files.

    Lists the folder's ``data/`` objects, gates the batch, loads each landed file with
    its declared schema (``schemas`` is keyed by source table name and defaults to
    ``sources.schemas``), then builds, publishes and registers as ``build_warehouse``
    does. An incomplete batch raises ``IncompleteBatch`` before anything is written.
    """
    schemas = schemas or source_schemas()
    listing = list_landing_objects(spark, landing_root)
    if missing := sorted(r["file_name"] for r in batch_missing_files(listing, run_date).collect()):
        raise IncompleteBatch(f"The batch of {run_date} is incomplete; missing: {', '.join(missing)}")
    manifest = manifest_from_listing(listing, run_date, landing_root)
    short_schemas = {SHORT_NAMES[name]: schema for name, schema in schemas.items()}
    loaded = load_manifest(spark, manifest, short_schemas)
    tables = {name: loaded[SHORT_NAMES[name]] for name in schemas}
    paths = publish_warehouse(spark, tables, out_root, database, partition_fact_by_week)
    return spark.read.parquet(paths["fact"]).select(*FACT_COLUMNS)
