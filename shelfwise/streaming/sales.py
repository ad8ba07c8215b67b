"""Keep daily sales and the weekly fact current while receipt lines stream in.

Lines arrive in load order, and a line for an old date may arrive months late, so no
watermark can ever close a day: every late line must still count.

Daily sums (``run_daily_sales_stream``)
    A stateful streaming aggregation per date, product and store in update mode. Each
    micro-batch emits the new totals of the keys it changed; ``foreachBatch`` writes
    them to their own ``batch=N`` folder of a change log. Rewriting a batch's folder is
    idempotent, so a batch replayed after a stop leaves the same files, and the
    checkpoint's offsets and state make sure no line is lost or counted twice. The
    current table is the newest row per key across the log (``current_daily_sales``);
    ``snapshot_daily_sales`` folds the log into a versioned snapshot so that readers
    only scan the batches after it.
    State holds one row per key for good; at large scale give the session the RocksDB
    state store provider.

Weekly fact (``run_weekly_fact_stream``)
    The first micro-batch publishes the fact from the stock counts with no lines, so weeks
    whose counts have no sales exist from the start. Each micro-batch appends its lines
    to a line store (``streaming.line_store``), which takes a replayed batch once, and
    rebuilds and replaces exactly the weeks its lines touch, reading only those weeks'
    line files. After each run, weeks that many batches have touched get few files again.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.daily import SALES_KEYS, SALES_MEASURES, daily_position, daily_sales, money_to_double
from shelfwise.operators.weekly import weekly_fact
from shelfwise.plans.incremental import (
    WEEK,
    publish_fact_by_week,
    read_fact_by_week,
    rebuild_weeks,
)
from shelfwise.sources.files import replace_partitions
from shelfwise.streaming.line_store import ENTRY, append_lines, compact_lines, read_lines

BATCH = "batch"


def read_line_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Stream Parquet files of receipt lines in arrival (file modification) order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def run_to_end(stream_writer, checkpoint_dir: str) -> None:
    """Process everything that is available, then stop; a later run goes on from the checkpoint."""
    query = (
        stream_writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_daily_sales_stream(lines: DataFrame, checkpoint_dir: str, changes_dir: str) -> None:
    """Process every available line into the daily-sums change log, then stop."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(posixpath.join(changes_dir, f"{BATCH}={batch_id}"))

    writer = daily_sales(lines).writeStream.outputMode("update").foreachBatch(write_batch)
    run_to_end(writer, checkpoint_dir)


SNAPSHOT = "covers"
# Below the snapshots' folder: the rows of each snapshot, and one row for each finished one.
SNAPSHOT_ROWS, FINISHED = "rows", "finished"


def _latest_per_key(changes: DataFrame) -> DataFrame:
    latest = changes.groupBy(*SALES_KEYS).agg(F.max_by(F.struct(*SALES_MEASURES, BATCH), F.col(BATCH)).alias("v"))
    return latest.select(*SALES_KEYS, "v.*")


def _newest_snapshot(spark: SparkSession, snapshots_dir: str | None):
    """(rows of the newest finished snapshot, newest batch they cover), or (None, -1) without one."""
    if not snapshots_dir:
        return None, -1
    try:
        finished = spark.read.parquet(posixpath.join(snapshots_dir, FINISHED))
    except AnalysisException:
        return None, -1
    covered = finished.agg(F.max(SNAPSHOT)).first()[0]
    if covered is None:
        return None, -1
    rows = spark.read.parquet(posixpath.join(snapshots_dir, SNAPSHOT_ROWS, f"{SNAPSHOT}={covered}"))
    return rows, covered


def _current_rows(spark: SparkSession, changes_dir: str, snapshots_dir: str | None):
    snapshot, covered = _newest_snapshot(spark, snapshots_dir)
    newer = spark.read.parquet(changes_dir).filter(F.col(BATCH) > covered)
    rows = newer if snapshot is None else snapshot.unionByName(newer)
    return _latest_per_key(rows)


def current_daily_sales(spark: SparkSession, changes_dir: str, snapshots_dir: str | None = None) -> DataFrame:
    """The latest total per date, product and store (money as double).

    Reads the newest snapshot, if any, and only the change-log batches after it (the
    log is partitioned by batch, so older batches are pruned), keeping the newest row
    per key.
    """
    latest = _current_rows(spark, changes_dir, snapshots_dir).drop(BATCH)
    return money_to_double(latest, ("sales_amt", "sales_cost"))


def snapshot_daily_sales(spark: SparkSession, changes_dir: str, snapshots_dir: str) -> int:
    """Write the current totals as a new snapshot folder; returns the newest batch it covers.

    The snapshot is built from the previous snapshot and the batches after it, so its
    cost follows the new changes, and it goes to its own ``covers=N`` folder, so
    readers of the previous one are never disturbed. It is recorded as finished only once
    all its rows are written: a run that stops midway leaves the previous snapshot in
    use, and the next run writes the folder again. Older folders stay until an operator
    retires them.
    """
    newest = spark.read.parquet(changes_dir).agg(F.max(BATCH)).first()[0]
    _, covered = _newest_snapshot(spark, snapshots_dir)
    if newest is None or newest <= covered:
        return covered  # nothing new since the last snapshot
    rows = _current_rows(spark, changes_dir, snapshots_dir).filter(F.col(BATCH) <= newest)
    rows.write.mode("overwrite").parquet(posixpath.join(snapshots_dir, SNAPSHOT_ROWS, f"{SNAPSHOT}={newest}"))
    record = spark.range(newest, newest + 1, numPartitions=1).withColumnRenamed("id", SNAPSHOT)
    record.write.mode("append").parquet(posixpath.join(snapshots_dir, FINISHED))
    return newest


def _fact_exists(spark: SparkSession, fact_path: str) -> bool:
    try:
        spark.read.parquet(fact_path).schema
        return True
    except AnalysisException:
        return False


def publish_fact_without_lines(spark: SparkSession, lines_schema: T.StructType, inventory: DataFrame,
                               calendar: DataFrame, fact_path: str) -> None:
    """The starting fact: every week of the stock counts, with no sales yet."""
    no_lines = spark.createDataFrame([], lines_schema)
    publish_fact_by_week(weekly_fact(daily_position(no_lines, inventory, calendar)), fact_path)


def run_weekly_fact_stream(spark: SparkSession, lines: DataFrame, inventory: DataFrame, calendar: DataFrame,
                           checkpoint_dir: str, lines_dir: str, fact_path: str) -> None:
    """Process every available line into the week-partitioned fact, then stop.

    The first micro-batch publishes the fact from the counts alone before it adds its
    lines. If it stops midway it runs again as a whole, so a half-written starting fact is
    replaced. Later ones, also after a restart, keep the published fact and line store.
    """
    line_columns = lines.columns

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            publish_fact_without_lines(spark, lines.schema, inventory, calendar, fact_path)
        weeks_of_days = calendar.select(F.col("cal_dt").alias("trans_dt"), WEEK)
        # The batch is used several times (stored, then scanned for its weeks): keep it meanwhile.
        # Lines are dealt out by week first, or every task would write a small file for every week.
        dated = batch.join(weeks_of_days, "trans_dt", "left").hint("rebalance", WEEK).withColumn(ENTRY, F.lit(f"batch-{batch_id}")).persist()
        try:
            append_lines(dated, lines_dir)
            weeks = [r[WEEK] for r in dated.select(WEEK).distinct().collect()]
        finally:
            dated.unpersist()
        if not weeks:
            return
        stored = read_lines(spark, lines_dir, weeks).select(*line_columns)
        replace_partitions(rebuild_weeks(stored, inventory, calendar, weeks), fact_path, WEEK)

    run_to_end(lines.writeStream.foreachBatch(refresh), checkpoint_dir)
    compact_lines(spark, lines_dir)
    if not _fact_exists(spark, fact_path):  # no line has arrived yet
        publish_fact_without_lines(spark, lines.schema, inventory, calendar, fact_path)


def current_weekly_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact as the stream has kept it."""
    return read_fact_by_week(spark, fact_path)
