"""The landing area the daily files arrive in, and the completeness gate.

Each day should bring five CSV files under the landing root's ``data/`` folder:
``calendar_``, ``inventory_``, ``product_``, ``sales_`` and ``store_`` followed by the
date as ``YYYY-MM-DD`` and ``.csv``. A file may land as a plain object or, when written
by Spark, as a folder of part files. The rules, applied to an object listing with
``object_key`` and ``size_bytes``:

- a name counts as landed when ``data/NAME`` has more than 0 bytes, or some
  ``data/NAME/...`` object (a part) has more than 0 bytes;
- names compare exactly, case included; deeper keys (``data/archive/NAME``),
  ``.tmp`` keys, the folder marker ``data/`` and empty files never count;
- files for other dates or extra files never fill a gap, and a file that landed late
  still counts.

The listing is a DataFrame, so the same code serves an object-store inventory table
and a live directory listed with ``list_landing_objects``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DATA_PREFIX = "data/"

# Short names of the five files every daily batch must bring, in ascending order.
REQUIRED_TABLES = ("calendar", "inventory", "product", "sales", "store")

# Length of the "_YYYY-MM-DD.csv" suffix that follows the table name in a file name.
DATED_SUFFIX_LENGTH = 15


def dated_file_name(table: str, run_date: dt.date) -> str:
    """``{table}_{YYYY-MM-DD}.csv``."""
    return f"{table}_{run_date.isoformat()}.csv"


def _first_segment(prefix: str) -> Column:
    return F.regexp_extract(F.col("object_key"), "^\\Q" + prefix + "\\E([^/]+)", 1)


def landed_names(listing: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Distinct file names that have landed directly under ``prefix``.

    The name is the first path segment after the prefix, so a folder of parts gives
    its folder name and ``data/archive/x.csv`` gives ``archive``. Zero-byte objects and
    the marker itself give nothing unless another object yields the same name.
    """
    seg = _first_segment(prefix)
    return (
        listing.filter(F.col("object_key").startswith(prefix) & (F.col("size_bytes") > 0))
        .select(seg.alias("file_name"))
        .filter(F.col("file_name") != "")
        .distinct()
    )


def _required(spark: SparkSession, run_date: dt.date) -> DataFrame:
    rows = [(t, dated_file_name(t, run_date)) for t in REQUIRED_TABLES]
    return spark.createDataFrame(rows, "table_name string, file_name string")


def batch_manifest(listing: DataFrame, run_date: dt.date, landing_root: str,
                   prefix: str = DATA_PREFIX) -> DataFrame:
    """The run date's required files that have landed: table name, file name and URI.

    The table name is the file name without its ``_YYYY-MM-DD.csv`` suffix. The URI is
    the landing root followed by the prefix and the file name (relative when the root
    is empty).
    """
    spark = listing.sparkSession
    landed = landed_names(listing, prefix)
    found = _required(spark, run_date).join(landed, "file_name", "left_semi")
    name = F.col("file_name")
    base = landing_root.rstrip("/") + "/" if landing_root else ""
    return found.select(
        F.expr(f"substring(file_name, 1, length(file_name) - {DATED_SUFFIX_LENGTH})").alias("table_name"),
        name,
        F.concat(F.lit(base + prefix), name).alias("uri"),
    )


def batch_missing_files(listing: DataFrame, run_date: dt.date, prefix: str = DATA_PREFIX) -> DataFrame:
    """Required files of the run date that have not landed; empty means the batch is complete."""
    spark = listing.sparkSession
    landed = landed_names(listing, prefix)
    return _required(spark, run_date).join(landed, "file_name", "left_anti").select("file_name")


def is_batch_complete(listing: DataFrame, run_date: dt.date, prefix: str = DATA_PREFIX) -> bool:
    """The completeness gate as a decision (runs one small job)."""
    return batch_missing_files(listing, run_date, prefix).isEmpty()


def _dated_pattern(prefix: str) -> str:
    tables = "|".join(REQUIRED_TABLES)
    return "^\\Q" + prefix + "\\E(?:" + tables + ")_(\\d{4}-\\d{2}-\\d{2})\\.csv(?:/.*)?$"


def batch_dates(listing: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Dates named by any object of a required table (any size), as ``run_date``."""
    text = F.regexp_extract(F.col("object_key"), _dated_pattern(prefix), 1)
    return (
        listing.select(F.try_to_date(text, "yyyy-MM-dd").alias("run_date"))
        .filter(F.col("run_date").isNotNull())
        .distinct()
    )


def latest_batch_date(listing: DataFrame, prefix: str = DATA_PREFIX) -> dt.date | None:
    """The newest date any required file names: the batch a daily run would load."""
    row = batch_dates(listing, prefix).agg(F.max("run_date").alias("d")).first()
    return row["d"] if row else None


def batch_gate_history(listing: DataFrame, prefix: str = DATA_PREFIX) -> DataFrame:
    """Gate outcome for every day from the earliest to the latest batch date.

    Days with nothing landed appear too. One row per day: ``n_landed`` (0 to 5),
    ``complete`` and ``missing_files`` (ascending; empty when complete). The day range
    comes from one aggregated row and each day carries the five required names, so the
    work grows with the number of days, never as a product of two tables.
    """
    span = batch_dates(listing, prefix).agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("run_date")
    )
    tables = F.array(*[F.lit(t) for t in REQUIRED_TABLES])
    required = days.select("run_date", F.explode(tables).alias("table_name")).select(
        "run_date",
        F.concat(F.col("table_name"), F.lit("_"), F.date_format("run_date", "yyyy-MM-dd"), F.lit(".csv")).alias("file_name"),
    )
    landed = landed_names(listing, prefix).withColumn("_landed", F.lit(True))
    marked = required.join(landed, "file_name", "left")
    per_day = marked.groupBy("run_date").agg(
        F.count("_landed").cast("int").alias("n_landed"),
        F.array_sort(F.collect_list(F.when(F.col("_landed").isNull(), F.col("file_name")))).alias("missing_files"),
    )
    return per_day.select(
        "run_date", "n_landed", (F.col("n_landed") == len(REQUIRED_TABLES)).alias("complete"), "missing_files"
    )


def list_landing_objects(spark: SparkSession, landing_root: str, prefix: str = DATA_PREFIX) -> DataFrame:
    """List what lies under ``prefix`` of a landing root (``object_key``, ``size_bytes``, ``last_modified``).

    Keys are relative to the root, so ``root/data/sales_D.csv/part-0`` becomes
    ``data/sales_D.csv/part-0``; the root may be a whole bucket. Only file metadata is
    read, never file contents. Without such a folder the listing is empty. The binary-file
    source skips empty files, which the gate ignores anyway.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(landing_root)
    store = root.getFileSystem(spark._jsc.hadoopConfiguration())
    schema = "object_key string, size_bytes long, last_modified timestamp"
    folder = spark._jvm.org.apache.hadoop.fs.Path(root, prefix.rstrip("/"))
    if not store.exists(folder):
        return spark.createDataFrame([], schema)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder.toString())
        .select("path", "length", "modificationTime")
    )
    # Paths come back fully qualified (file:/..., s3a://...): drop the store, then the root.
    within = F.regexp_replace("path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root_path = store.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    return files.select(
        F.substring(within, F.lit(len(root_path) + 1), F.length(within)).alias("object_key"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"),
    )
