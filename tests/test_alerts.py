"""Stock-out alerts on hand-worked counts."""

from __future__ import annotations

import datetime as dt
import os
import random

from shelfwise.streaming import alerts, sales
from tests.compare import assert_same_rows

SCHEMA = "cal_dt date, prod_key long, store_key long, out_of_stock_flg int"


def test_a_count_on_the_last_day_still_decides():
    days = 5
    assert alerts.follow_counts(None, {10: True, 15: True, 20: False}, days)[1] == [(10, 15, 20, "closed")]
    latest, changed = alerts.follow_counts(None, {10: True, 16: True}, days)
    assert changed == [(10, 10, 15, "lapsed"), (16, 16, None, "open")] and latest == changed[1]
    assert alerts.follow_counts(None, {10: True, 16: False}, days)[1] == [(10, 10, 15, "lapsed")]
    assert alerts.follow_counts(None, {10: False}, days) == (None, [])
    # A further row of the closing count says that the product was out of stock after all.
    assert alerts.follow_counts((10, 11, 12, "closed"), {12: True}, days)[1] == [(10, 12, None, "open")]
    assert alerts.follow_counts((10, 11, 12, "closed"), {13: True}, days)[1] == [(13, 13, None, "open")]


def test_alerts_lapse_without_a_further_count_and_survive_a_restart(spark, scratch_dir):
    def day(n):
        return dt.date(2024, 3, n)

    # Made-up counts by day; product 2 isn't counted again, product 3 is counted twice on day 4.
    arrivals = [
        [(day(1), 1, 7, 1), (day(1), 2, 7, 1), (day(2), 3, 7, 1)],
        [(day(3), 1, 7, 1), (day(4), 3, 7, 0)],
        [(day(4), 3, 7, 1), (day(5), 1, 7, None)],
        [(day(7), 4, 7, 1)],
    ]
    source, changes = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "changes")
    for rows in arrivals:
        counts = spark.createDataFrame(rows, SCHEMA)
        counts.coalesce(1).write.mode("append").parquet(source)
        stream = sales.read_line_stream(spark, source, counts.schema)
        alerts.run_stockout_alerts_stream(stream, os.path.join(scratch_dir, "checkpoint"), changes, days=4)
    assert_same_rows(
        alerts.current_alerts(spark, changes),
        ["prod_key", "store_key", "opened_dt", "last_dt", "closed_dt", "status"],
        [(1, 7, day(1), day(3), day(5), "closed"), (2, 7, day(1), day(1), day(5), "lapsed"),
         (3, 7, day(2), day(4), None, "open"), (4, 7, day(7), day(7), None, "open")],
    )


def test_batches_of_many_pairs_give_what_all_counts_at_once_give(spark, scratch_dir):
    rng, first, days = random.Random(5), dt.date(2024, 1, 1), 6
    # Made-up counts of 60 pairs over 40 days; each micro-batch holds ten days.
    counts = [(day, prod, 1, rng.random() < 0.3) for day in range(40) for prod in range(60) if rng.random() < 0.3]
    source, changes, checkpoint = (os.path.join(scratch_dir, name) for name in ("source", "changes", "checkpoint"))
    for start in range(0, 40, 10):
        rows = [(first + dt.timedelta(day), prod, store, int(out)) for day, prod, store, out in counts if start <= day < start + 10]
        batch = spark.createDataFrame(rows, SCHEMA)
        batch.coalesce(1).write.mode("append").parquet(source)
    alerts.run_stockout_alerts_stream(sales.read_line_stream(spark, source, batch.schema), checkpoint, changes, days)
    expected, today = [], max(day for day, *_ in counts)
    for prod in range(60):
        for opened, last, ended, status in alerts.follow_counts(None, {d: out for d, p, _, out in counts if p == prod}, days)[1]:
            if status == alerts.OPEN and today > last + days:
                ended, status = last + days, alerts.LAPSED
            dates = [None if day is None else first + dt.timedelta(day) for day in (opened, last, ended)]
            expected.append((prod, 1, *dates, status))
    columns = ["prod_key", "store_key", "opened_dt", "last_dt", "closed_dt", "status"]
    assert_same_rows(alerts.current_alerts(spark, changes), columns, expected)
    # Pairs are followed in bulk: none has an entry of its own in a state store.
    assert not os.path.exists(os.path.join(checkpoint, "state"))
