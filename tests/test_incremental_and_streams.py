"""Incremental refresh and the two streams end with the same rows as the batch jobs."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from shelfwise.operators.daily import daily_position, daily_sales, money_to_double
from shelfwise.operators.weekly import weekly_fact
from shelfwise.plans import incremental
from shelfwise.sources.tables import CALENDAR, INVENTORY, SALES, read_table
from shelfwise.streaming import sales as stream
from tests.compare import assert_same_rows


def _expected_fact(lines, inventory, calendar):
    fact = weekly_fact(daily_position(lines, inventory, calendar))
    return fact.columns, [tuple(r) for r in fact.collect()]


def test_refresh_rebuilds_only_touched_weeks(spark, odd, scratch_dir):
    lines = read_table(spark, odd, SALES)
    inventory = read_table(spark, odd, INVENTORY)
    calendar = read_table(spark, odd, CALENDAR)
    cutoff = lines.agg(F.percentile_approx(F.unix_micros("load_ts"), 0.8).alias("m")).first()["m"]
    early = lines.filter(F.unix_micros("load_ts") < cutoff)
    late = lines.filter(F.unix_micros("load_ts") >= cutoff)
    path = os.path.join(scratch_dir, "fact")
    incremental.publish_fact_by_week(weekly_fact(daily_position(early, inventory, calendar)), path)
    before = {tuple(r[:3]): tuple(r) for r in incremental.read_fact_by_week(spark, path).collect()}
    weeks = incremental.refresh_weeks(spark, path, late, lines, inventory, calendar)
    after = incremental.read_fact_by_week(spark, path)
    cols, want = _expected_fact(lines, inventory, calendar)
    assert_same_rows(after, cols, want)
    touched = set(weeks)
    for row in after.collect():
        if row["yr_wk_num"] not in touched:
            assert before[tuple(row[:3])] == tuple(row)
    # Running the same refresh again changes nothing.
    incremental.refresh_weeks(spark, path, late, lines, inventory, calendar)
    assert_same_rows(incremental.read_fact_by_week(spark, path), cols, want)


def _stage(spark, data_dir, staging, n_files):
    lines = read_table(spark, data_dir, SALES)
    lines.repartitionByRange(n_files, "load_ts").sortWithinPartitions("load_ts").write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


def _release(paths, source, first_mtime):
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths):
        target = os.path.join(source, os.path.basename(p))
        os.replace(p, target)
        os.utime(target, (first_mtime + i, first_mtime + i))


def test_daily_sales_stream_survives_a_restart(spark, odd, scratch_dir):
    files = _stage(spark, odd, os.path.join(scratch_dir, "staging"), 6)
    schema = read_table(spark, odd, SALES).schema
    source = os.path.join(scratch_dir, "source")
    start = time.time() - 100
    for part, offset in ((files[:3], 0), (files[3:], 3)):
        _release(part, source, start + offset)
        lines = stream.read_line_stream(spark, source, schema)
        stream.run_daily_sales_stream(lines, os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "changes"))
    got = stream.current_daily_sales(spark, os.path.join(scratch_dir, "changes"))
    want = money_to_double(daily_sales(read_table(spark, odd, SALES)), ("sales_amt", "sales_cost"))
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])


def test_weekly_fact_stream_survives_a_half_written_start_and_a_restart(spark, odd, scratch_dir):
    files = _stage(spark, odd, os.path.join(scratch_dir, "staging"), 4)
    lines_all = read_table(spark, odd, SALES)
    inventory = read_table(spark, odd, INVENTORY)
    calendar = read_table(spark, odd, CALENDAR)
    source = os.path.join(scratch_dir, "source")
    fact_path = os.path.join(scratch_dir, "fact")
    # A first start that stopped midway: only the weeks of three counts are there.
    stream.publish_fact_without_lines(spark, lines_all.schema, inventory.limit(3), calendar, fact_path)
    start = time.time() - 100
    for part, offset in ((files[:2], 0), (files[2:], 2)):
        _release(part, source, start + offset)
        lines = stream.read_line_stream(spark, source, lines_all.schema)
        stream.run_weekly_fact_stream(spark, lines, inventory, calendar, os.path.join(scratch_dir, "ckpt"),
                                      os.path.join(scratch_dir, "lines"), fact_path)
    cols, want = _expected_fact(lines_all, inventory, calendar)
    assert_same_rows(stream.current_weekly_fact(spark, fact_path), cols, want)


def test_daily_sales_snapshots_between_lines_and_half_written_ones(spark, odd, scratch_dir):
    files = _stage(spark, odd, os.path.join(scratch_dir, "staging"), 6)
    schema = read_table(spark, odd, SALES).schema
    source, changes = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "changes")
    snapshots = os.path.join(scratch_dir, "snapshots")
    start = time.time() - 100
    want = money_to_double(daily_sales(read_table(spark, odd, SALES)), ("sales_amt", "sales_cost"))
    for part, offset in ((files[:2], 0), (files[2:4], 2), (files[4:], 4)):
        _release(part, source, start + offset)
        lines = stream.read_line_stream(spark, source, schema)
        stream.run_daily_sales_stream(lines, os.path.join(scratch_dir, "ckpt"), changes)
        # Snapshots that stopped midway: the one due next, and a later one.
        for covers in (offset + 1, 99):
            part = spark.read.parquet(changes).limit(1)
            part.write.mode("overwrite").parquet(os.path.join(snapshots, stream.SNAPSHOT_ROWS, f"covers={covers}"))
        stream.snapshot_daily_sales(spark, changes, snapshots)
    covered = stream.snapshot_daily_sales(spark, changes, snapshots)
    assert stream.snapshot_daily_sales(spark, changes, snapshots) == covered  # nothing new: no rewrite
    got = stream.current_daily_sales(spark, changes, snapshots)
    assert_same_rows(got, want.columns, [tuple(r) for r in want.collect()])
    finished = spark.read.parquet(os.path.join(snapshots, stream.FINISHED))
    assert sorted(r["covers"] for r in finished.collect()) == [1, 3, 5]
