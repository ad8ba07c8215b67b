"""A store of receipt lines that grows by small files and is compacted while it is read.

Lines lie in Parquet files by entry and week. An entry is what came in together, such as a
micro-batch. A list of changes says which parts (the lines of one entry and week) count:
every append and every compaction adds one file to that list, after all its lines are
written. So

- a reader sees a week's old files or its new ones, never both or neither;
- a write that stops midway changes nothing that readers see, and an entry that comes again
  is stored once;
- files out of use stay where they are, for readers that began earlier. Remove them when no
  such reader is left.

Appends may run during a compaction; two compactions at the same time must not.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.incremental import WEEK, week_filter

ENTRY = "entry"
_LINES, _CHANGES = "lines", "changes"
_CHANGE_COLUMNS = f"{ENTRY} string, {WEEK} int, retired boolean"
_FILE, _PLACE = "file of the line", "place in the file"


def _changes(spark: SparkSession, store: str) -> DataFrame:
    try:
        return spark.read.schema(_CHANGE_COLUMNS).parquet(posixpath.join(store, _CHANGES))
    except AnalysisException:  # nothing stored yet
        return spark.createDataFrame([], _CHANGE_COLUMNS)


def _record(changes: DataFrame, store: str) -> None:
    """Add changes to the list as one file, which appears whole or not at all."""
    changes.coalesce(1).write.mode("append").parquet(posixpath.join(store, _CHANGES))


def _live_parts(spark: SparkSession, store: str, weeks: list | None = None) -> list[Row]:
    """Entry and week of every part that counts: names of folders, no lines."""
    changes = _changes(spark, store)
    if weeks is not None:
        changes = changes.where(week_filter(weeks))
    parts = changes.groupBy(ENTRY, WEEK).agg(F.max("retired").alias("retired"))
    return parts.where(~F.col("retired")).select(ENTRY, WEEK).collect()


def _read_parts(spark: SparkSession, store: str, parts: list[Row]) -> DataFrame:
    root = posixpath.join(store, _LINES)
    folders = [
        posixpath.join(root, f"{ENTRY}={p[ENTRY]}",
                       f"{WEEK}={'__HIVE_DEFAULT_PARTITION__' if p[WEEK] is None else p[WEEK]}")
        for p in parts
    ]
    lines = spark.read.option("basePath", root).parquet(*folders)
    return lines.withColumn(WEEK, F.col(WEEK).cast("int"))


def append_lines(lines: DataFrame, store: str) -> None:
    """Store lines, which name their week (``yr_wk_num``) and their ``entry``.

    Entry names are letters, digits and hyphens. An entry that the store has already is
    left out, so a replayed micro-batch adds nothing. ``lines`` is read twice.
    """
    known = _changes(lines.sparkSession, store).select(ENTRY).distinct()
    # Names of entries are few. Without a broadcast, all lines of an entry would go to one task.
    new = lines.join(F.broadcast(known), ENTRY, "left_anti")
    (
        new.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")  # replaces what a stopped write has left
        .partitionBy(ENTRY, WEEK)
        .parquet(posixpath.join(store, _LINES))
    )
    _record(new.select(ENTRY, F.col(WEEK).cast("int"), F.lit(False).alias("retired")).distinct(), store)


def read_lines(spark: SparkSession, store: str, weeks: list | None = None) -> DataFrame:
    """The stored lines with their week, of all weeks or of ``weeks`` (``None`` for a NULL week).

    Only those weeks' files are opened. Raises ``LookupError`` where there are no lines.
    """
    parts = _live_parts(spark, store, weeks)
    if not parts:
        raise LookupError(f"No lines stored at {store} for these weeks.")
    return _read_parts(spark, store, parts).drop(ENTRY)


def _files(lines: DataFrame) -> DataFrame:
    """Week, path and number of lines of each file; Parquet footers answer this."""
    return lines.groupBy(WEEK, F.col("_metadata.file_path").alias(_FILE)).agg(F.count(F.lit(1)).alias("n_lines"))


def files_by_week(spark: SparkSession, store: str) -> DataFrame:
    """Number of files and of lines that count now, for each week."""
    files = _files(_read_parts(spark, store, _live_parts(spark, store)))
    return files.groupBy(WEEK).agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"))


def compact_lines(spark: SparkSession, store: str, max_lines: int = 1_000_000) -> list:
    """Replace each week's files by the fewest that hold at most ``max_lines`` lines each.

    Returns the weeks that were rewritten; weeks that are compact already aren't touched. A
    line's new file follows from its place in the old ones, so a week of any size is
    spread over many tasks without being sorted.
    """
    parts = _live_parts(spark, store)
    if not parts:
        return []
    files = _files(_read_parts(spark, store, parts))
    by_week = files.groupBy(WEEK).agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"),
                                      F.max("n_lines").alias("largest"))
    fewest = F.ceil(F.col("n_lines") / max_lines)
    weeks = [r[WEEK] for r in by_week.where((F.col("n_files") > fewest) | (F.col("largest") > max_lines)).collect()]
    if not weeks:
        return []

    parts = [p for p in parts if p[WEEK] in weeks]
    lines = _read_parts(spark, store, parts).drop(ENTRY)
    earlier = Window.partitionBy(WEEK).orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)
    starts = _files(lines).select(_FILE, F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines before"))
    placed = lines.select("*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_PLACE))
    new_file = F.floor((F.col("lines before") + F.col(_PLACE)) / max_lines)
    entry = f"compacted-{uuid.uuid4().hex}"
    (
        placed.join(starts, _FILE)
        .repartition(WEEK, new_file)
        .select(*lines.columns, F.lit(entry).alias(ENTRY))
        .write.mode("append")
        .option("maxRecordsPerFile", max_lines)
        .partitionBy(ENTRY, WEEK)
        .parquet(posixpath.join(store, _LINES))
    )
    changes = [(p[ENTRY], p[WEEK], True) for p in parts] + [(entry, week, False) for week in weeks]
    _record(spark.createDataFrame(changes, _CHANGE_COLUMNS), store)
    return weeks
