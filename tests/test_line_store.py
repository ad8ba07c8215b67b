"""The store of receipt lines: compaction, stopped writes and replayed entries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.streaming import line_store, sales
from tests.compare import assert_same_rows


def _lines(spark, entry, rows):
    return spark.createDataFrame([(entry, *r) for r in rows], "entry string, yr_wk_num int, line long")


def _stored(spark, store):
    return line_store.read_lines(spark, store).select("yr_wk_num", "line")


def test_each_week_gets_the_fewest_files_and_keeps_its_lines(spark, scratch_dir):
    rows = [(week, i % 40) for week, n in ((202301, 95), (202302, 10), (None, 7)) for i in range(n)]
    for i in range(4):
        line_store.append_lines(_lines(spark, f"batch-{i}", rows[i::4]).repartition(3), scratch_dir)
    earlier = _stored(spark, scratch_dir)
    assert set(line_store.compact_lines(spark, scratch_dir, max_lines=10)) == {202301, 202302, None}
    sizes = line_store.files_by_week(spark, scratch_dir)
    assert_same_rows(sizes, ["yr_wk_num", "n_files", "n_lines"], [(202301, 10, 95), (202302, 1, 10), (None, 1, 7)])
    largest = line_store.read_lines(spark, scratch_dir).groupBy(F.col("_metadata.file_path")).count()
    assert largest.agg(F.max("count")).first()[0] == 10
    assert_same_rows(_stored(spark, scratch_dir), ["yr_wk_num", "line"], rows)
    assert_same_rows(earlier, ["yr_wk_num", "line"], rows)  # a reader that began before the compaction
    assert line_store.compact_lines(spark, scratch_dir, max_lines=10) == []


def test_replayed_entries_and_stopped_writes_change_nothing(spark, scratch_dir):
    first, second = [(202301, 1), (202301, 1), (None, 2)], [(202301, 3)]
    line_store.append_lines(_lines(spark, "batch-0", first), scratch_dir)
    # A write that stopped before it was recorded: its lines are there, but don't count.
    folder = os.path.join(scratch_dir, "lines")
    _lines(spark, "batch-1", [(202301, 99)]).write.mode("append").partitionBy("entry", "yr_wk_num").parquet(folder)
    assert_same_rows(_stored(spark, scratch_dir), ["yr_wk_num", "line"], first)
    line_store.append_lines(_lines(spark, "batch-1", second), scratch_dir)
    line_store.compact_lines(spark, scratch_dir)
    line_store.append_lines(_lines(spark, "batch-1", second), scratch_dir)  # again, after its compaction
    assert_same_rows(_stored(spark, scratch_dir), ["yr_wk_num", "line"], first + second)


def test_an_empty_store(spark, scratch_dir):
    assert line_store.compact_lines(spark, scratch_dir) == []
    line_store.append_lines(_lines(spark, "batch-0", []), scratch_dir)
    with pytest.raises(LookupError):
        line_store.read_lines(spark, scratch_dir)


def test_lines_of_one_entry_are_stored_by_all_their_tasks(spark, scratch_dir):
    lines = spark.range(0, 4000, numPartitions=4).select(
        F.col("id").alias("line_num"), F.lit(202501).alias(line_store.WEEK), F.lit("batch-0").alias(line_store.ENTRY))
    line_store.append_lines(lines, scratch_dir)
    files = line_store.files_by_week(spark, scratch_dir).first()
    assert (files["n_files"], files["n_lines"]) == (4, 4000)


def test_stream_stores_one_file_for_each_week_of_a_batch(spark, scratch_dir, monkeypatch):
    calendar = spark.range(28).select(
        F.date_add(F.lit("2025-01-05").cast("date"), F.col("id").cast("int")).alias("cal_dt"),
        (F.col("id") % 7).cast("int").alias("day_of_wk_num"), (202501 + F.floor(F.col("id") / 7)).cast("int").alias("yr_wk_num"))
    counts = calendar.select("cal_dt", F.lit(1).cast("long").alias("prod_key"), F.lit(1).cast("long").alias("store_key"), *[
        F.lit(0).alias(c) for c in ("inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg", "waste_qty")])
    money = F.lit(1).cast("decimal(18,2)")
    lines = calendar.crossJoin(spark.range(5)).select(
        F.col("cal_dt").alias("trans_dt"), F.lit(1).cast("long").alias("prod_key"), F.lit(1).cast("long").alias("store_key"),
        F.lit(1).alias("sales_qty"), money.alias("sales_amt"), money.alias("sales_cost"))
    source, store = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "lines")
    lines.repartition(6).write.parquet(source)
    monkeypatch.setattr(sales, "compact_lines", lambda *_: [])
    sales.run_weekly_fact_stream(spark, sales.read_line_stream(spark, source, lines.schema, 6), counts, calendar,
                                 os.path.join(scratch_dir, "checkpoint"), store, os.path.join(scratch_dir, "fact"))
    assert {(r[line_store.WEEK], r["n_files"], r["n_lines"]) for r in line_store.files_by_week(spark, store).collect()} == {
        (week, 1, 35) for week in range(202501, 202505)}
    assert sales.current_weekly_fact(spark, os.path.join(scratch_dir, "fact")).agg(F.sum("total_sales_qty")).first()[0] == 140
