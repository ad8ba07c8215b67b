"""Sales seen from the stock counts around them: the last one before, and the next one after.

Counts are sparse, so sales can't be matched with them by date alone. Both are first reduced
to one row per date, product and store. Then the rows of a product and store are read once in
order of date, sales and counts together, which finds the nearest count without comparing any
sale with all counts. A product and store has no more rows than the feed has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.daily import POSITION_KEYS
from shelfwise.operators.stockouts import PAIR


def _days(first: int, last: int):
    """The rows of a product and store from ``first`` to ``last`` days after a row's own."""
    return Window.partitionBy(*PAIR).orderBy("day").rangeBetween(first, last)


def _by_day(rows: DataFrame, date: str) -> DataFrame:
    """Rows that name a product and store, with their date as a day number."""
    return rows.where("prod_key is not null and store_key is not null").withColumn("day", F.unix_date(date))


def sales_with_last_count(sales_by_day: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily sales without a stock count that day, with the latest count before them.

    ``sales_by_day`` has one row per date, product and store. ``on_hand_qty`` is the mean over
    the repeated counts of that date, and ``age_days`` says how old it is. Both are NULL, like
    ``last_count_dt``, where nothing was counted before, and for sales of no known product.
    """
    counts = inventory.groupBy(*POSITION_KEYS).agg(F.avg("inventory_on_hand_qty").alias("on_hand_qty"))
    counts = _by_day(counts, "cal_dt").select(*PAIR, "day", F.struct("cal_dt", "on_hand_qty").alias("counted"))
    sold = sales_by_day.withColumn("day", F.unix_date("trans_dt"))
    events = sold.unionByName(counts, allowMissingColumns=True)
    seen = events.withColumns({
        "before": F.last("counted", ignorenulls=True).over(_days(Window.unboundedPreceding, -1)),
        "today": F.count("counted").over(_days(0, 0)),
    })
    return seen.where("trans_dt is not null and today = 0").select(
        "trans_dt", *PAIR, "sales_qty", "sales_amt", F.col("before.cal_dt").alias("last_count_dt"),
        F.date_diff("trans_dt", "before.cal_dt").alias("age_days"), "before.on_hand_qty",
    )


def unexplained_stock_changes(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """What sales and waste leave unexplained between two counts of a product and store in a row.

    Repeated counts of a date speak as their mean, and dates without a known stock are no
    counts, though their waste is. Stock is as of the end of a day, so sales and waste run from
    the day after one count to the day of the next. A positive rest is stock that came in.
    """
    counted = inventory.groupBy(*POSITION_KEYS).agg(F.avg("inventory_on_hand_qty").alias("stock"), F.avg("waste_qty").alias("waste"))
    sold = sales.groupBy(F.col("trans_dt").alias("cal_dt"), *PAIR).agg(F.sum("sales_qty").alias("sold"))
    events = _by_day(counted.unionByName(sold, allowMissingColumns=True), "cal_dt")
    # Counts so far number the stretches: each begins after one count and ends with the next.
    stretches = events.withColumn("stretch", F.count("stock").over(_days(Window.unboundedPreceding, -1))).groupBy(*PAIR, "stretch").agg(
        F.max(F.when(F.col("stock").isNotNull(), F.struct("cal_dt", "stock"))).alias("count"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sales_qty"), F.coalesce(F.sum("waste"), F.lit(0.0)).alias("waste_qty"),
    )
    before = F.lag("count").over(Window.partitionBy(*PAIR).orderBy("stretch"))
    change = F.col("count.stock") - F.col("before.stock")
    return stretches.withColumn("before", before).where("before is not null and count is not null").select(
        *PAIR, F.col("before.cal_dt").alias("from_dt"), F.col("count.cal_dt").alias("to_dt"), change.alias("stock_change"),
        "sales_qty", "waste_qty", (change + F.col("sales_qty") + F.col("waste_qty")).alias("unexplained_qty"),
    )
