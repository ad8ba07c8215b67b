"""CSV and Parquet files: the landing format in, the warehouse format out.

CSV options are fixed in one place so that what the daily upload writes, the loader
reads back unchanged: a header row, RFC 4180 quoting (a quote doubles itself), no
whitespace trimming on write (padded text must survive), and timestamps with all six
fractional digits. Spark writes each "file" as a folder of part files, which the
landing gate accepts as a landed file.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

# On read, only an unquoted empty field is NULL; a quoted empty field ("") stays an empty
# string, as written. Spark's reader would otherwise turn both into NULL, because its
# default NULL text is the empty string; a NUL character never occurs in the data.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


# Tables whose text may hold line breaks, by their names in the landing area and the feed.
FREE_TEXT_TABLES = ("product", "store", "product_master", "store_master")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV at ``path``, replacing what was there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_infer(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headered CSV, taking names from the header and types from the values.

    Inference costs two extra passes over the file and may narrow integers or read money
    as floating point; production loads should declare schemas (``read_csv_declared``). A
    column whose numbers have leading zeros, such as article codes, stays text. With
    ``multi_line``, quoted text may hold line breaks, but one task reads a whole file.
    """
    options = {**CSV_READ_OPTIONS, "multiLine": str(multi_line).lower()}
    inferred = spark.read.options(**options).option("inferSchema", "true").csv(path).schema
    numbers = [f.name for f in inferred if isinstance(f.dataType, T.NumericType)]
    texts = spark.read.options(**options).csv(path)
    coded = texts.agg(*[F.max(F.col(f"`{n}`").rlike("^[+-]?0[0-9]")).alias(n) for n in numbers]).first() if numbers else {}
    kinds = [T.StructField(f.name, T.StringType() if f.name in numbers and coded[f.name] else f.dataType) for f in inferred]
    return spark.read.options(**options).schema(T.StructType(kinds)).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (reads only the start of the first file)."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path).columns


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read headered CSV with a declared schema, binding columns by header name.

    The header may list the columns in any order and in upper or lower case; a missing,
    extra or misspelt name raises ``ValueError`` instead of silently shifting values into
    the wrong column. The result has the schema's names and column order. With
    ``multi_line``, quoted text may hold line breaks, but one task reads a whole file.
    """
    names = {f.name.lower(): f.name for f in schema.fields}
    header = [names.get(n.lower(), n) for n in csv_header(spark, path)]
    declared = [f.name for f in schema.fields]
    if sorted(header) != sorted(declared) or len(set(header)) != len(header):
        missing = sorted(set(declared) - set(header))
        extra = sorted(set(header) - set(declared))
        raise ValueError(f"CSV header of {path} does not match its schema: missing {missing}, unexpected {extra}")
    by_name = {f.name: f for f in schema.fields}
    file_schema = T.StructType([by_name[n] for n in header])
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .option("mode", "FAILFAST")
        .schema(file_schema)
        .csv(path)
    )
    return df.select(*declared)


def stage_dated_csv(tables: dict[str, DataFrame], landing_dir: str, run_date: dt.date,
                    short_names: dict[str, str]) -> dict[str, str]:
    """Write each table as ``{landing_dir}/{short}_{YYYY-MM-DD}.csv``; return short name to path."""
    paths = {}
    for name, df in tables.items():
        short = short_names[name]
        path = posixpath.join(landing_dir, f"{short}_{run_date.isoformat()}.csv")
        write_csv(df, path)
        paths[short] = path
    return paths


def copy_mid_snapshots(spark: SparkSession, source_dir: str, landing_dir: str, run_date: dt.date,
                       tables=("calendar", "inventory", "product", "sales", "store")) -> dict[str, str]:
    """Land each ``{table}_mid.csv`` of ``source_dir`` as ``{table}_{YYYY-MM-DD}.csv``.

    Files are read with every column as text and written back unchanged, so no value
    is reinterpreted on the way; only the ``_mid`` suffix of the name is replaced.
    """
    paths = {}
    for table in tables:
        source = posixpath.join(source_dir, f"{table}_mid.csv")
        target = posixpath.join(landing_dir, f"{table}_{run_date.isoformat()}.csv")
        multi_line = str(table in FREE_TEXT_TABLES).lower()
        write_csv(spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line).csv(source), target)
        paths[table] = target
    return paths


def overwrite_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Replace the Parquet table at ``path`` with ``df``; only this write remains.

    With ``partition_by``, rows are rebalanced on that column first, so each partition
    folder gets a few well-sized files and a heavy partition is split across tasks.
    """
    writer = df
    if partition_by:
        writer = df.hint("rebalance", partition_by)
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> str:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return path


def count_rows(df: DataFrame, label_name: str, label: str) -> DataFrame:
    """One row: the label and the row count of ``df`` (lazy; counts when run)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(label).alias(label_name), "n_rows")


def load_manifest(spark: SparkSession, manifest: dict[str, str],
                  schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Load every file of a manifest (table name to path) with its table's declared schema.

    Product and store masters hold free text and are small, so they may have line breaks.
    """
    return {name: read_csv_declared(spark, path, schemas[name], multi_line=name in FREE_TEXT_TABLES) for name, path in manifest.items()}


def csv_schema_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Inferred name, position and type of every column of headered CSV files."""
    from shelfwise.operators.quality import schema_report

    return schema_report(spark, {name: read_csv_infer(spark, path, name in FREE_TEXT_TABLES) for name, path in paths.items()})
