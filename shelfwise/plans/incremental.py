"""Refresh the published weekly fact with late sales lines, week by week.

A week's fact rows depend only on that week's stock counts and on the sales lines of
its days. So when late lines arrive, only the weeks they fall in need rebuilding:

1. find the weeks the new lines touch (through the calendar; NULL when a date is not
   in the calendar);
2. rebuild every fact row of those weeks from all lines of their days;
3. replace exactly those week partitions of the published fact (dynamic partition
   overwrite), leaving every other week's files untouched.

The published fact is partitioned by ``yr_wk_num``, which bounds each refresh by the
touched weeks rather than by the table, and a rerun of the same refresh writes the
same partitions, so a refresh that stopped half-way is repaired by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.daily import daily_position
from shelfwise.operators.weekly import FACT_COLUMNS, weekly_fact
from shelfwise.sources.files import overwrite_parquet, replace_partitions

WEEK = "yr_wk_num"


def publish_fact_by_week(fact: DataFrame, path: str) -> str:
    """Write the whole fact, partitioned by week, replacing earlier output."""
    return overwrite_parquet(fact, path, partition_by=WEEK)


def read_fact_by_week(spark, path: str) -> DataFrame:
    """The published fact with its columns in the fact's order."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def touched_weeks(lines: DataFrame, calendar: DataFrame) -> list:
    """Distinct weeks of the lines' dates (``None`` for dates outside the calendar).

    The list is bounded by the calendar's number of weeks, plus one for ``None``.
    """
    weeks = calendar.select("cal_dt", WEEK)
    dates = lines.select(F.col("trans_dt").alias("cal_dt")).distinct()
    return [r[WEEK] for r in dates.join(weeks, "cal_dt", "left").select(WEEK).distinct().collect()]


def week_filter(weeks: list) -> Column:
    """True for rows whose week is in ``weeks`` (``None`` matching a NULL week)."""
    known = F.col(WEEK).isin([w for w in weeks if w is not None])
    return known | F.col(WEEK).isNull() if None in weeks else known


def days_of_weeks(date: str, calendar: DataFrame, weeks: list) -> Column:
    """True for rows whose ``date`` falls in ``weeks`` (``None`` meaning outside the calendar).

    The dates are read from the calendar, one row per day, so the condition is a plain date
    filter that reaches the scan of any table.
    """
    days = calendar.select("cal_dt", WEEK).distinct().collect()
    inside = F.col(date).isin([d["cal_dt"] for d in days if d[WEEK] in weeks])
    if None not in weeks:
        return inside
    return inside | F.col(date).isNull() | ~F.col(date).isin([d["cal_dt"] for d in days])


def rebuild_weeks(all_lines: DataFrame, inventory: DataFrame, calendar: DataFrame, weeks: list) -> DataFrame:
    """Fact rows of ``weeks`` only, from the lines and stock counts of their days."""
    lines = all_lines.filter(days_of_weeks("trans_dt", calendar, weeks))
    counts = inventory.filter(days_of_weeks("cal_dt", calendar, weeks))
    return weekly_fact(daily_position(lines, counts, calendar))


def refresh_weeks(spark, fact_path: str, new_lines: DataFrame, all_lines: DataFrame,
                  inventory: DataFrame, calendar: DataFrame) -> list:
    """Rebuild and replace the weeks ``new_lines`` touch; returns those weeks."""
    weeks = touched_weeks(new_lines, calendar)
    if weeks:
        replace_partitions(rebuild_weeks(all_lines, inventory, calendar, weeks), fact_path, WEEK)
    return weeks
