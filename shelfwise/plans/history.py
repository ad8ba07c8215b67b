"""A published history of a dimension that grows by one list at a time.

Below its folder are

- ``ended/as_of=D``: the versions that the list of date ``D`` ended,
- ``current/as_of=D``: the versions that hold after it,
- ``contradictory``: the rows that gave a key several states, by list,
- ``applied``: one row per list that has been brought in completely.

A list only adds folders, so readers of the history before it are never disturbed, and ended
versions are written once. It counts when it is recorded as applied: a run that stops
midway leaves the old history in use, and the next one writes the same folders again.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.history import LIST, TO, contradictory_rows, next_versions, versions
from shelfwise.sources.files import replace_partitions

ENDED, CURRENT, CONTRADICTORY, APPLIED = "ended", "current", "contradictory", "applied"
AS_OF = "as_of"


def last_applied(spark: SparkSession, root: str) -> dt.date | None:
    """Date of the newest list in the history; None if there is no history yet."""
    try:
        return spark.read.parquet(posixpath.join(root, APPLIED)).agg(F.max(AS_OF)).first()[0]
    except AnalysisException:
        return None


def _folder(root: str, kind: str, date: dt.date) -> str:
    return posixpath.join(root, kind, f"{AS_OF}={date.isoformat()}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions after the newest list."""
    newest = last_applied(spark, root)
    ended = spark.read.parquet(posixpath.join(root, ENDED)).where(F.col(AS_OF) <= F.lit(newest)).drop(AS_OF)
    return ended.unionByName(spark.read.parquet(_folder(root, CURRENT, newest)))


def bring_in(spark: SparkSession, lists: DataFrame, root: str, key: str = "prod_key") -> list[dt.date]:
    """Bring all lists that are newer than the history into it; returns their dates.

    The first call builds the history from all its lists at once. Lists that the history
    already covers are skipped, so bringing them in again changes nothing.
    """
    newest = last_applied(spark, root)
    new = lists if newest is None else lists.where(F.col(LIST) > F.lit(newest))
    dates = sorted(r[LIST] for r in new.select(LIST).distinct().collect())
    if not dates:
        return []
    replace_partitions(contradictory_rows(new, key), posixpath.join(root, CONTRADICTORY), LIST)
    for date in dates[-1:] if newest is None else dates:
        if newest is None:
            after = versions(new, key)
        else:
            after = next_versions(spark.read.parquet(_folder(root, CURRENT, newest)), new.where(F.col(LIST) == F.lit(date)), key)
        after.where(F.col(TO).isNotNull()).write.mode("overwrite").parquet(_folder(root, ENDED, date))
        after.where(F.col(TO).isNull()).write.mode("overwrite").parquet(_folder(root, CURRENT, date))
        spark.range(1).select(F.lit(date).alias(AS_OF)).coalesce(1).write.mode("append").parquet(posixpath.join(root, APPLIED))
        newest = date
    return dates
