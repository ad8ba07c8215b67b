"""Versions of a dimension's rows with their validity dates, from successive full lists.

Each list is complete in itself: a key that it leaves out is gone on that date. A key listed
with contradictory rows keeps the state it had before. A version lasts from its first list to
the next list in which the key has changed or is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LIST = "snapshot_dt"
FROM, TO = "valid_from", "valid_to"


def listed_states(lists: DataFrame, key: str) -> DataFrame:
    """One row per list and key: ``state``, all other columns as a struct, and whether rows differ."""
    state = F.struct(*[c for c in lists.columns if c not in (LIST, key)])
    found = lists.groupBy(LIST, key).agg(F.min(state).alias("state"), F.max(state).alias("other"))
    return found.select(LIST, key, "state", (F.col("state") != F.col("other")).alias("differs"))


def contradictory_rows(lists: DataFrame, key: str) -> DataFrame:
    """The rows of lists that give a key different states on one date."""
    return lists.join(listed_states(lists, key).where("differs"), [LIST, key], "left_semi")


def versions(lists: DataFrame, key: str) -> DataFrame:
    """The history after all of ``lists``: ``key, valid_from, valid_to`` and the state's columns.

    A key has at most one row per list, so each is worked through in order of the lists.
    """
    dates = lists.select(LIST).distinct()
    in_turn = Window.partitionBy(F.lit(0)).orderBy(LIST)  # one row per list
    dates = dates.select(LIST, F.row_number().over(in_turn).alias("number"), F.lead(LIST).over(in_turn).alias("next_dt"))
    by_key = Window.partitionBy(key).orderBy("number")
    # Lists in a row that all hold the key share a stay.
    present = listed_states(lists, key).join(dates, LIST).withColumn("stay", F.col("number") - F.row_number().over(by_key))
    in_stay = Window.partitionBy(key, "stay").orderBy("number")
    known = F.last(F.when(~F.col("differs"), F.col("state")), ignorenulls=True).over(in_stay)
    held = present.withColumn("state", known).where("state is not null")
    changed = (~F.lag("state").over(in_stay).eqNullSafe(F.col("state"))).cast("int")
    numbered = held.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_stay))
    return numbered.groupBy(key, "stay", "version").agg(
        F.min(LIST).alias(FROM), F.max(F.struct("number", "next_dt")).alias("last"), F.min("state").alias("state"),
    ).select(key, FROM, F.col("last.next_dt").alias(TO), "state.*")


def next_versions(current: DataFrame, new_list: DataFrame, key: str) -> DataFrame:
    """What one more list makes of the versions that are ``current`` (those without an end).

    Returns each of them, ended by the list's date if it no longer holds, and the new ones.
    ``new_list`` has the rows of a single date.
    """
    columns = [c for c in current.columns if c not in (key, FROM, TO)]
    date = new_list.select(F.max(LIST)).scalar()
    held = current.select(F.col(key).alias("held_key"), FROM, F.struct(*columns).alias("held"))
    listed = listed_states(new_list.select(LIST, key, *columns), key)
    both = held.join(listed, F.col("held_key").eqNullSafe(F.col(key)), "full")
    now = F.when(F.col("differs"), F.col("held")).otherwise(F.col("state"))
    same = F.col("held").eqNullSafe(now)
    row = lambda begin, end, state: F.struct(F.coalesce(key, "held_key").alias(key), begin.alias(FROM), end.cast("date").alias(TO), state.alias("state"))
    old = F.when(F.col("held").isNotNull(), row(F.col(FROM), F.when(~same, date), F.col("held")))
    new = F.when(now.isNotNull() & ~same, row(date, F.lit(None), now))
    return both.select(F.explode(F.array_compact(F.array(old, new))).alias("row")).select(f"row.{key}", f"row.{FROM}", f"row.{TO}", "row.state.*")
