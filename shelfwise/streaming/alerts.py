"""Stock-out alerts that open, close and lapse while stock counts arrive.

An out-of-stock count opens an alert for its product and store, or prolongs the open one.
The pair's next count with stock closes it. An alert lapses when the stream has passed
a number of days after its latest out-of-stock count and the pair wasn't counted in them;
every micro-batch looks for such alerts, so it needs no further count of the pair.

Counts must arrive in date order. Rows of one date, product and store are one count, which is
out of stock if any of them says so, also when they arrive in different micro-batches.
Every micro-batch writes the alerts that it changed to its own folder of a change log, and
with them those that the next one goes on from: open alerts, and those closed on the latest
date. So a batch that runs again after a stop finds what it found before and writes the same rows.
A batch's counts are grouped by pair in one shuffle, and only pairs with an alert or an
out-of-stock count go through Python.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.streaming.sales import BATCH, run_to_end

PAIR = ("prod_key", "store_key")
OPEN, CLOSED, LAPSED = "open", "closed", "lapsed"

# Days are numbers since 1970 inside the change log, which no time zone can shift.
_ALERT = "struct<opened: long, last: long, ended: long, status: string>"
_TYPES = dict.fromkeys((*PAIR, "opened", "last", "ended"), pa.int64()) | {
    "status": pa.string(), "changed": pa.bool_(), "goes_on": pa.bool_()}
_LOGGED = "prod_key long, store_key long, opened long, last long, ended long, status string, changed boolean, goes_on boolean"

Alert = tuple[int, int, int | None, str]


def follow_counts(alert: Alert | None, counts: dict[int, bool], days: int) -> tuple[Alert | None, list[Alert]]:
    """Take a pair's counts (day to out of stock) into its latest alert.

    Returns the latest alert and every alert that changed, each in its final form.
    """
    changed = {}
    for day, out in sorted(counts.items()):
        if alert and alert[3] == OPEN and day > alert[1] + days:
            alert = changed[alert[0]] = (*alert[:2], alert[1] + days, LAPSED)
        # One closed on this very day goes on if another row of the count is out of stock.
        going_on = alert is not None and (alert[3] == OPEN or (alert[3] == CLOSED and alert[2] == day))
        if out:
            alert = changed[alert[0] if going_on else day] = (alert[0] if going_on else day, day, None, OPEN)
        elif going_on and day > alert[1]:
            alert = changed[alert[0]] = (*alert[:2], day, CLOSED)
    return alert, list(changed.values())


def _follow_pairs(today: int | None, days: int) -> Callable:
    """Rows of the change log from each pair's alert, ``counted`` days and those it was ``out`` of stock."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for prod, store, alert, counted, out in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before = alert and tuple(alert.values())
                alert, changed = follow_counts(before, {day: day in out for day in counted}, days)
                changes = {a[0]: a for a in changed}
                if alert and alert[3] == OPEN and today is not None and today > alert[1] + days:
                    alert = changes[alert[0]] = (*alert[:2], alert[1] + days, LAPSED)
                goes_on = alert is not None and (alert[3] == OPEN or (alert[3] == CLOSED and today in (None, alert[2])))
                if goes_on and alert[0] not in changes:
                    rows.append((prod, store, *alert, False, True))
                rows += [(prod, store, *a, True, goes_on and a == alert) for a in changes.values()]
            columns = zip(*rows) if rows else [[]] * len(_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.values(), strict=True)], list(_TYPES))

    return follow


def run_stockout_alerts_stream(counts: DataFrame, checkpoint_dir: str, changes_dir: str, days: int = 28) -> None:
    """Process every available stock count into the alerts' change log, then stop."""
    day = F.unix_date("cal_dt").cast("long")
    seen = counts.select(*PAIR, day.alias("day"), F.when(F.col("out_of_stock_flg") == 1, day).alias("out"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def folder(number: int) -> str:
            return posixpath.join(changes_dir, f"{BATCH}={number}")

        rows = batch.withColumn("alert", F.lit(None).cast(_ALERT))
        if batch_id > 0:
            earlier = batch.sparkSession.read.schema(_LOGGED).parquet(folder(batch_id - 1)).where("goes_on")
            earlier = earlier.select(*PAIR, F.struct("opened", "last", "ended", "status").alias("alert"))
            rows = rows.unionByName(earlier, allowMissingColumns=True)
        pairs = rows.groupBy(*PAIR).agg(
            F.max("alert").alias("alert"), F.collect_set("day").alias("counted"), F.collect_set("out").alias("out"),
        ).where(F.col("alert").isNotNull() | (F.size("out") > 0))
        today = batch.agg(F.max("day")).first()[0]
        pairs.mapInArrow(_follow_pairs(today, days), _LOGGED).write.mode("overwrite").parquet(folder(batch_id))

    run_to_end(seen.writeStream.foreachBatch(write_batch), checkpoint_dir)


def current_alerts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """One row per alert as the stream has left it."""
    latest = spark.read.parquet(changes_dir).where("changed").groupBy(*PAIR, "opened").agg(
        F.max_by(F.struct("last", "ended", "status"), BATCH).alias("now"))

    def date(name: str):
        return F.date_from_unix_date(F.col(name).cast("int"))

    return latest.select(*PAIR, date("opened").alias("opened_dt"), date("now.last").alias("last_dt"),
                         date("now.ended").alias("closed_dt"), "now.status")
