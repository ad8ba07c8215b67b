"""Stock cover and stock-outs: what is left, how long it lasts, and what shortages cost.

Repeated counts of one day, product and store speak as one in the stock-out reports. All
functions reduce counts and receipt lines to one row per day key, or less, before they join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio
from shelfwise.operators.daily import POSITION_KEYS

PAIR = ("prod_key", "store_key")
#: Weeks of sales that say how fast stock sells.
RECENT_WEEKS = 13


def _same_pair(left: str, right: str):
    """Equality of product and store for which NULL keys match each other."""
    return F.col(f"{left}.prod_key").eqNullSafe(F.col(f"{right}.prod_key")) & F.col(f"{left}.store_key").eqNullSafe(F.col(f"{right}.store_key"))


def current_stock_cover(inventory: DataFrame, sales: DataFrame, weeks: int = RECENT_WEEKS) -> DataFrame:
    """The latest stock of every product and store, and the weeks it lasts.

    Stock is the mean over the pair's counts of its latest date. The rate of sale comes from
    the ``weeks`` weeks that end with the latest count date of all. ``weeks_of_supply`` is
    NULL when stock is unknown or nothing was sold on balance.
    """
    by_day = inventory.groupBy(*PAIR, "cal_dt").agg(
        F.avg("inventory_on_hand_qty").alias("on_hand_qty"),
        F.avg("inventory_on_order_qty").alias("on_order_qty"),
        F.min("next_delivery_dt").alias("next_delivery_dt"),
    )
    latest = by_day.groupBy(*PAIR).agg(F.max_by(F.struct("cal_dt", "on_hand_qty", "on_order_qty", "next_delivery_dt"), "cal_dt").alias("last"))
    end = inventory.select(F.max("cal_dt")).scalar()
    recent = sales.where((F.col("trans_dt") <= end) & (F.col("trans_dt") > F.date_sub(end, 7 * weeks)))
    sold = recent.groupBy(*PAIR).agg(F.sum("sales_qty").alias("sold"))
    quantity = F.coalesce("sold", F.lit(0)).cast("long")
    return latest.join(sold, list(PAIR), "left").select(
        *PAIR, F.col("last.cal_dt").alias("last_count_dt"), "last.on_hand_qty", "last.on_order_qty", "last.next_delivery_dt",
        quantity.alias("recent_sales_qty"),
        F.when(quantity > 0, ratio(F.col("last.on_hand_qty"), quantity / F.lit(weeks))).alias("weeks_of_supply"),
    )


def stockout_lost_sales(inventory: DataFrame, sales_by_day: DataFrame, calendar: DataFrame, product: DataFrame) -> DataFrame:
    """Units and money that out-of-stock days lost, per week, product and store.

    A day loses what the product usually sells in that store on days in stock, less what it
    sold. ``sales_by_day`` has one row per date, product and store. A product without days in
    stock has no usual quantity, so its losses are NULL; so is money without a list price.
    """
    days = inventory.groupBy(*POSITION_KEYS).agg(F.max("out_of_stock_flg").alias("is_out")).where("is_out in (0, 1)")
    sums = sales_by_day.select(F.col("trans_dt").alias("cal_dt"), *PAIR, "sales_qty")
    sold = days.join(sums, list(POSITION_KEYS), "left").na.fill(0, ["sales_qty"])
    usual = sold.where("is_out = 0").groupBy(*PAIR).agg(F.avg("sales_qty").alias("usual_qty"))
    out = sold.where("is_out = 1").alias("o").join(usual.alias("u"), _same_pair("o", "u"), "left").select("o.*", "usual_qty")
    loss = F.when(F.col("usual_qty").isNotNull(), F.greatest(F.col("usual_qty") - F.col("sales_qty"), F.lit(0.0)))
    weekly = out.join(calendar.select("cal_dt", "yr_wk_num"), "cal_dt", "left").groupBy("yr_wk_num", *PAIR).agg(
        F.count("*").alias("n_days"), F.first("usual_qty").alias("usual_qty"), F.sum(loss).alias("lost_qty"))
    prices = product.groupBy("prod_key").agg(F.max("list_price").cast("double").alias("list_price"))
    return weekly.join(prices, "prod_key", "left").select(
        "yr_wk_num", *PAIR, "n_days", "usual_qty", "lost_qty", (F.col("lost_qty") * F.col("list_price")).alias("lost_amt"))


def stockout_streaks(inventory: DataFrame) -> DataFrame:
    """Unbroken runs of out-of-stock counts per product and store.

    A count in stock, or with no flag at all, ends a run; days without a count don't.
    """
    counts = inventory.groupBy(*POSITION_KEYS).agg(F.coalesce(F.max("out_of_stock_flg") == 1, F.lit(False)).alias("is_out"))
    in_order = Window.partitionBy(*PAIR).orderBy("cal_dt")
    # Counts in stock so far: the same number for all counts of one run.
    runs = counts.withColumn("run", F.sum((~F.col("is_out")).cast("long")).over(in_order)).where("is_out")
    return runs.groupBy(*PAIR, "run").agg(
        F.min("cal_dt").alias("first_dt"), F.max("cal_dt").alias("last_dt"), F.count("*").alias("n_counts")).drop("run")
