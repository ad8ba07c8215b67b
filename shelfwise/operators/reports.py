"""Dashboard reports over the weekly fact, and the checks that keep them honest.

Dimension sides (stores, products, the per-week calendar) carry no broadcast hint. Spark
broadcasts them by their size in bytes, so the fact is not shuffled for a lookup join while
the dimensions stay small, and joins by shuffle beyond its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_sum, us_state_code
from shelfwise.operators.daily import POSITION_KEYS, SALES_KEYS
from shelfwise.operators.quality import filter_equals
from shelfwise.operators.weekly import FACT_COLUMNS, FACT_KEYS

REPORT_DECIMALS = 5


def fact_in_key_order(fact: DataFrame) -> DataFrame:
    """The fact sorted by week, product and store ascending, NULLs last."""
    return fact.orderBy(*[F.asc_nulls_last(k) for k in FACT_KEYS])


def preview(df: DataFrame, n: int, order_by=None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order (NULLs last) when given so the rows repeat."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    return df.limit(n)


def fact_preview(fact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows in key order (a top-n, not a full sort)."""
    return preview(fact, n, FACT_KEYS)


def fact_left_store(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Fact rows with their store's state; a store listed twice repeats its rows."""
    stores = store.select("store_key", "prov_state_cd")
    return fact.join(stores, "store_key", "left")


def report_geography(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Each fact row with a ``US-XX`` state code, the state exactly as stored.

    The code is NULL when the store has no state or is unknown. No aggregation.
    """
    joined = fact_left_store(fact, store)
    return joined.select(
        "yr_wk_num", "prod_key", "store_key", "total_sales_amt", "no_stock_instances",
        us_state_code("prov_state_cd").alias("state_code"),
    )


def state_sales_summary(fact: DataFrame, store: DataFrame) -> DataFrame:
    """Sales, stock-out days and rows per state code (NULL one group).

    Pass the fact with exact money so the sums do not depend on row order.
    """
    geo = report_geography(fact, store)
    return geo.groupBy("state_code").agg(
        exact_sum(geo, "total_sales_amt").cast("double").alias("total_sales_amt"),
        F.sum("no_stock_instances").alias("no_stock_instances"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def week_month(calendar: DataFrame) -> DataFrame:
    """Mean calendar month of each week's days (10/7 for four January and three February days)."""
    return calendar.groupBy("yr_wk_num").agg(F.avg("mnth_num").alias("month"))


def report_monthly(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact row with profit and its week's mean month, sorted by key.

    Averaging the calendar per week first gives the same month as joining every day of
    the week and averaging back, without repeating each fact row seven times. Profit is
    amount minus cost; the three measures are rounded half away from zero to five
    places. Pass the fact with exact money: rounding then applies to exact decimals.
    """
    months = week_month(calendar)
    joined = fact.join(months, "yr_wk_num", "left")

    def rounded(c):
        return F.round(c, REPORT_DECIMALS).cast("double")

    out = joined.select(
        "yr_wk_num", "prod_key", "store_key",
        rounded(F.col("total_sales_amt") - F.col("total_sales_cost")).alias("total_profit"),
        rounded(F.col("total_sales_amt")).alias("total_sales_amt"),
        rounded(F.col("no_stock_instances")).alias("no_stock_instances"),
        "month",
    )
    return fact_in_key_order(out)


def fact_calendar_fanout(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact row once per calendar day of its week; unmatched weeks once with NULLs.

    A week has seven calendar days, so every fact row fans out at most seven times.
    """
    cal_cols = [c for c in calendar.columns if c != "yr_wk_num"]
    return fact.join(calendar, "yr_wk_num", "left").select(*FACT_COLUMNS, *cal_cols)


def collapse_fanout(fanned: DataFrame, keys=FACT_KEYS, measures=("month",)) -> DataFrame:
    """Undo a per-day fan-out by averaging each measure over the fact key."""
    return fanned.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in measures])


def fact_unknown_dimension_keys(
    fact: DataFrame, product: DataFrame, store: DataFrame,
) -> DataFrame:
    """Fact rows whose product or store is missing from its master (NULL keys count as missing)."""
    products = product.select("prod_key").distinct().withColumn("_has_product", F.lit(True))
    stores = store.select("store_key").distinct().withColumn("_has_store", F.lit(True))
    flagged = fact.join(products, "prod_key", "left").join(stores, "store_key", "left").select(
        "yr_wk_num", "prod_key", "store_key",
        F.col("_has_product").isNull().alias("missing_product"),
        F.col("_has_store").isNull().alias("missing_store"),
        "total_sales_amt",
    )
    return flagged.filter(F.col("missing_product") | F.col("missing_store"))


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """A column's distinct values in ascending order, NULL first (deduplicated, then sorted)."""
    return df.select(column).distinct().orderBy(F.asc_nulls_first(column))


def store_state_codes(store: DataFrame) -> DataFrame:
    """Distinct state codes exactly as stored, ascending by code point, NULL first."""
    return sorted_distinct(store, "prov_state_cd")


def dimension_duplicate_keys(product: DataFrame, store: DataFrame) -> DataFrame:
    """Product and store keys held by more than one master row, with their row counts."""

    def dups(df: DataFrame, key: str, table: str) -> DataFrame:
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
        return counted.select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "n_rows")

    return dups(product, "prod_key", "product_master").unionByName(dups(store, "store_key", "store_master"))


def saturday_stock_rows(inventory: DataFrame, calendar: DataFrame, eow_day: int = 6) -> DataFrame:
    """Stock counts taken on the last weekday, with their week; dates off the calendar excluded."""
    eow = filter_equals(calendar, "day_of_wk_num", eow_day).select("cal_dt", "yr_wk_num")
    return inventory.join(eow, "cal_dt", "inner").select(
        "cal_dt", "prod_key", "store_key", "inventory_on_hand_qty", "inventory_on_order_qty", "yr_wk_num"
    )


def sales_without_inventory(sales_by_day: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily sales sums that no stock count matches, which the weekly fact drops.

    Groups with a NULL key never match and so always appear. The sums are compared
    with distinct count keys, so a key counted many times collapses map-side.
    """
    counts = inventory.select(*POSITION_KEYS).withColumnRenamed("cal_dt", "trans_dt").distinct()
    return sales_by_day.join(counts, list(SALES_KEYS), "left_anti")


def inventory_outside_calendar(inventory: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count dates with no calendar row and their row counts (aggregated before the join)."""
    per_date = inventory.groupBy("cal_dt").agg(F.count(F.lit(1)).alias("n_rows"))
    known = calendar.select("cal_dt")
    return per_date.join(known, "cal_dt", "left_anti")


MICROS_PER_DAY = 86_400_000_000


def late_arrival_profile(sales: DataFrame) -> DataFrame:
    """Lines, money and distinct dates per number of days between sale and load.

    ``days_late`` is the UTC date of ``load_ts`` minus ``trans_dt``, computed from epoch
    microseconds and days so the session time zone does not matter.
    """
    load_day = F.floor(F.unix_micros("load_ts") / F.lit(MICROS_PER_DAY))
    days_late = (load_day - F.unix_date("trans_dt")).cast("int")
    dated = sales.withColumn("days_late", days_late)
    return dated.groupBy("days_late").agg(
        F.count(F.lit(1)).alias("n_lines"),
        exact_sum(dated, "sales_amt").cast("double").alias("total_sales_amt"),
        F.count_distinct("trans_dt").alias("n_dates"),
    )


def previous_weeks(calendar: DataFrame) -> DataFrame:
    """Each calendar week with the week before it (``prev_yr_wk_num``).

    Week keys are opaque, so the previous week is the one that holds the day seven
    days before the week's first day; a week without one in the calendar gets NULL.
    """
    first_days = calendar.groupBy("yr_wk_num").agg(F.min("cal_dt").alias("first_dt"))
    day_week = calendar.select(F.col("cal_dt").alias("prev_dt"), F.col("yr_wk_num").alias("prev_yr_wk_num"))
    shifted = first_days.withColumn("prev_dt", F.date_sub("first_dt", 7))
    return shifted.join(day_week, "prev_dt", "left").select("yr_wk_num", "prev_yr_wk_num")


def fact_week_over_week(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact row with the same product and store's figures of the previous week.

    Built as an equi-join of the fact with itself on (previous week, product, store),
    keys that are unique on both sides, instead of a window over each product and
    store, so a product-store pair with many weeks never lands in one task whole.
    The previous figures are NULL when that week has no fact row.
    """
    weeks = previous_weeks(calendar)
    current = fact.join(weeks, "yr_wk_num", "left")
    prior = fact.select(
        F.col("yr_wk_num").alias("prev_yr_wk_num"), "prod_key", "store_key",
        F.col("total_sales_qty").alias("prev_total_sales_qty"),
        F.col("total_sales_amt").alias("prev_total_sales_amt"),
        F.col("eow_stock_level").alias("prev_eow_stock_level"),
    )
    joined = current.join(prior, ["prev_yr_wk_num", "prod_key", "store_key"], "left")
    return joined.select(
        "yr_wk_num", "prod_key", "store_key", "total_sales_qty", "total_sales_amt", "eow_stock_level",
        "prev_yr_wk_num", "prev_total_sales_qty", "prev_total_sales_amt", "prev_eow_stock_level",
        (F.col("total_sales_amt") - F.col("prev_total_sales_amt")).alias("sales_amt_change"),
    )


def store_week_stockout_rank(fact: DataFrame, top: int = 10) -> DataFrame:
    """The stores with the most out-of-stock days in each week, ranked (ties share a rank).

    The fact is first summed per week and store, so each week's window holds at most
    one row per store, however many lines the week had; the rank limit is applied to
    each partition before the shuffle. Rows ranked up to ``top`` are kept, ties at the
    cut included. Pass the fact with exact money.
    """
    per_store = fact.groupBy("yr_wk_num", "store_key").agg(
        F.sum("no_stock_instances").alias("no_stock_instances"),
        exact_sum(fact, "total_sales_amt").cast("double").alias("total_sales_amt"),
    )
    by_stockouts = Window.partitionBy("yr_wk_num").orderBy(F.desc_nulls_last("no_stock_instances"))
    ranked = per_store.withColumn("stockout_rank", F.rank().over(by_stockouts))
    return ranked.filter(F.col("stockout_rank") <= top).select(
        "yr_wk_num", "store_key", "no_stock_instances", "total_sales_amt", "stockout_rank"
    )


def state_month_sales(daily: DataFrame, calendar: DataFrame, store: DataFrame) -> DataFrame:
    """Sales, cost and out-of-stock days per state code and calendar month.

    Built from the daily position, so a week that spans two months is split by its
    days, which the weekly fact cannot do. Like the fact, it covers the days that have
    a stock count. Repeated store rows are copies, so each store's state is taken once.
    Count dates missing from the calendar fall into a NULL month; stores without a
    state or without a master row into a NULL state code.
    """
    months = calendar.select("cal_dt", "cal_yr_num", "mnth_num")
    states = store.select("store_key", "prov_state_cd").distinct()
    dated = daily.join(months, "cal_dt", "left").join(states, "store_key", "left")
    coded = dated.withColumn("state_code", us_state_code("prov_state_cd"))
    return coded.groupBy("state_code", "cal_yr_num", "mnth_num").agg(
        exact_sum(coded, "sales_amt").cast("double").alias("total_sales_amt"),
        exact_sum(coded, "sales_cost").cast("double").alias("total_sales_cost"),
        F.sum("out_of_stock_flg").alias("no_stock_days"),
        F.count(F.lit(1)).alias("n_counts"),
    )


def promotion_week_sales(position: DataFrame) -> DataFrame:
    """Weekly sales per product and store, split by the promotion flag of each day's count.

    ``position`` has one row per count with its day's sales, its week and ``promotion_flg``.
    """
    return position.groupBy(*FACT_KEYS, "promotion_flg").agg(
        F.count("*").alias("n_counts"),
        F.sum("sales_qty").alias("total_sales_qty"),
        exact_sum(position, "sales_amt").cast("double").alias("total_sales_amt"),
    )


def department_week_summary(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Weekly sales, profit and stock-outs by subcategory and department, and in total.

    Products without a master row, and missing names, form groups of their own; ``level``
    tells them from subtotals. Pass the fact with exact money. Products are summed up first,
    so the three levels are made from one row per week and product.
    """
    names = product.groupBy("prod_key").agg(F.min(F.struct("dept_desc", "subcategory_desc")).alias("of"))
    by_product = fact.groupBy("yr_wk_num", "prod_key").agg(
        exact_sum(fact, "total_sales_amt").alias("amt"),
        exact_sum(fact, "total_sales_cost").alias("cost"),
        F.sum("no_stock_instances").alias("out"),
        F.max(F.col("no_stock_instances") > 0).alias("was_out"),
    )
    named = by_product.join(names, "prod_key", "left").select("*", F.col("of.dept_desc").alias("dept"), F.col("of.subcategory_desc").alias("sub"))
    levels = named.groupingSets(
        [["yr_wk_num", "dept", "sub"], ["yr_wk_num", "dept"], ["yr_wk_num"]], "yr_wk_num", "dept", "sub",
    ).agg(
        F.grouping_id().alias("folded"),
        F.sum("amt").cast("double").alias("total_sales_amt"),
        (F.sum("amt") - F.sum("cost")).cast("double").alias("total_profit"),
        F.sum("out").alias("no_stock_instances"),
        F.count_if(F.col("was_out") & F.col("prod_key").isNotNull()).alias("n_products_out"),
    )
    level = F.when(F.col("folded") == 0, "subcategory").when(F.col("folded") == 1, "department").otherwise("total")
    return levels.select(
        "yr_wk_num", level.alias("level"), F.col("dept").alias("dept_desc"), F.col("sub").alias("subcategory_desc"),
        "total_sales_amt", "total_profit", "no_stock_instances", "n_products_out")
