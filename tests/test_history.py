"""The history of a dimension, built at once and list by list."""

from __future__ import annotations

import datetime as dt
import posixpath
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import history

SCHEMA = "snapshot_dt date, prod_key long, brand_name string, list_price int"


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 5) + dt.timedelta(days=7 * n)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("first", [1, 3, 6])
def test_versions_worked_out_by_hand(spark, scratch_dir, first):
    """``first`` lists build the history, and the others are brought in one after another."""
    lists = {
        1: "aabb.a",  # changes, leaves, and comes back as it was
        2: "a?a?b?",  # contradictory lists change nothing
        3: "??aaaa",  # unknown until its first clear list
        4: "n.n?.n",  # without a brand; a contradictory list keeps what the one before had
        5: "...??.",
    }
    rows = []
    for key, states in lists.items():
        for n, state in enumerate(states):
            if state == "?":
                rows += [(day(n), key, "x", 1), (day(n), key, "x", 2)]
            elif state != ".":
                rows += [(day(n), key, None if state == "n" else state, 1)] * (1 + n % 2)
    given = spark.createDataFrame(rows, SCHEMA)
    assert history.bring_in(spark, given.where(F.col("snapshot_dt") < day(first)), scratch_dir) == [day(n) for n in range(first)]
    assert history.bring_in(spark, given, scratch_dir) == [day(n) for n in range(first, 6)]
    found = rows_of(history.read_history(spark, scratch_dir))
    assert found == sorted([
        (1, day(0), day(2), "a", 1), (1, day(2), day(4), "b", 1), (1, day(5), None, "a", 1),
        (2, day(0), day(4), "a", 1), (2, day(4), None, "b", 1),
        (3, day(2), None, "a", 1),
        (4, day(0), day(1), None, 1), (4, day(2), day(4), None, 1), (4, day(5), None, None, 1),
    ], key=repr)
    assert history.bring_in(spark, given, scratch_dir) == []
    assert rows_of(history.read_history(spark, scratch_dir)) == found
    aside = spark.read.schema(SCHEMA).parquet(posixpath.join(scratch_dir, history.CONTRADICTORY))
    assert aside.count() == 2 * sum(states.count("?") for states in lists.values())


def test_a_list_that_stopped_midway_is_brought_in_again(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(day(n), p, rng.choice("ab"), rng.randrange(2)) for n in range(3) for p in range(40) if rng.random() < 0.8]
    given = spark.createDataFrame(rows, SCHEMA)
    history.bring_in(spark, given.where(F.col("snapshot_dt") < day(2)), scratch_dir)
    before = rows_of(history.read_history(spark, scratch_dir))
    # Half-written output of the third list, which was never recorded as applied.
    given.select("prod_key").write.parquet(posixpath.join(scratch_dir, history.CURRENT, f"as_of={day(2)}"))
    assert rows_of(history.read_history(spark, scratch_dir)) == before
    history.bring_in(spark, given, scratch_dir)
    whole = posixpath.join(scratch_dir, "whole")
    history.bring_in(spark, given, whole)
    assert rows_of(history.read_history(spark, scratch_dir)) == rows_of(history.read_history(spark, whole))
