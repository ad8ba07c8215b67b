"""The daily stock position: one row per stock count with that day's sales.

Steps, in the order the weekly fact needs them:

1. ``daily_sales``: receipt lines summed per date, product and store. Summing first
   matters: joining lines to counts directly would repeat a count's flags once per line.
2. ``join_daily_position``: every stock count (repeats kept) left-joined to its day's
   sales sums and to the calendar's weekday and week. Sales without a count are dropped
   here (see ``sales_without_inventory`` for the quarantine), and a count date missing
   from the calendar gets a NULL week.
3. ``project_daily_columns`` keeps the 12 columns the fact uses.
4. ``fill_missing_sales`` turns missing sums into 0: no sales that day means zero sold.
5. ``add_stock_measures`` derives end-of-week stock, the low-stock flag and the three
   impact columns. The fill comes first on purpose, so negative stock with no sales
   counts as low stock.

Plan: the sums are partially aggregated before their shuffle, and the join reuses that
shuffle's partitioning on (date, product, store); the stock counts are shuffled once
on the same keys. Spark broadcasts the calendar while it is small. Money stays
decimal (summed exactly, see ``exact_sum``); casts to double happen on output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import cast_columns, exact_sum

SALES_KEYS = ("trans_dt", "prod_key", "store_key")
POSITION_KEYS = ("cal_dt", "prod_key", "store_key")
SALES_MEASURES = ("sales_qty", "sales_amt", "sales_cost")

# Weekday number of the last day of a retail week (weeks run Sunday 0 to Saturday 6).
END_OF_WEEK_DAY = 6

DAILY_COLUMNS = (
    "cal_dt",
    "prod_key",
    "store_key",
    "sales_qty",
    "sales_amt",
    "sales_cost",
    "inventory_on_hand_qty",
    "inventory_on_order_qty",
    "out_of_stock_flg",
    "waste_qty",
    "day_of_wk_num",
    "yr_wk_num",
)

def daily_sales(sales: DataFrame) -> DataFrame:
    """Receipt lines summed per business date, product and store.

    A NULL product forms its own group; repeated lines count each time; NULL costs
    are skipped, so a group's cost is NULL only when all its costs are. Returns and
    price adjustments are summed as they are. Money sums are exact (``exact_sum``).
    """
    return sales.groupBy(*SALES_KEYS).agg(
        F.sum("sales_qty").alias("sales_qty"),
        exact_sum(sales, "sales_amt").alias("sales_amt"),
        exact_sum(sales, "sales_cost").alias("sales_cost"),
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """The calendar's date, weekday and week."""
    return calendar.select("cal_dt", "day_of_wk_num", "yr_wk_num")


def join_daily_position(
    inventory: DataFrame,
    sales_by_day: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Each stock count with its day's sales sums and its calendar weekday and week.

    Both joins are left joins from the counts, so the row count equals the count
    table's (the sums are unique per key, and the calendar per date). NULL keys never
    match, so sums of lines with no product never reach a count.
    """
    sums = sales_by_day.withColumnRenamed("trans_dt", "cal_dt")
    with_sales = inventory.join(sums, list(POSITION_KEYS), "left")
    return with_sales.join(calendar_days(calendar), "cal_dt", "left")


def project_daily_columns(joined: DataFrame) -> DataFrame:
    """The 12 columns of the daily position, in their published order."""
    return joined.select(*DAILY_COLUMNS)


def fill_missing_sales(daily: DataFrame) -> DataFrame:
    """Missing quantity, amount and cost become 0 (also NaN in floating inputs)."""
    return daily.na.fill(0, list(SALES_MEASURES))


def add_stock_measures(daily: DataFrame, eow_day: int = END_OF_WEEK_DAY) -> DataFrame:
    """Derive the stock columns from filled sales.

    - ``eow_stock_level`` / ``eow_stock_on_order``: on-hand and on-order on the last
      weekday, NULL on other days.
    - ``low_stock_flg``: 1 when on-hand is below the quantity sold, 0 when not, NULL
      when on-hand is unknown.
    - ``low_stock_impact``: low-stock flag plus out-of-stock flag (0, 1 or 2).
    - ``potential_low_stock_impact``: the unit shortfall on low-stock days, else 0.
    - ``no_stock_impact``: the amount sold on out-of-stock days, else 0.
    """
    on_hand = F.col("inventory_on_hand_qty")
    qty = F.col("sales_qty")
    oos = F.col("out_of_stock_flg")
    is_eow = F.col("day_of_wk_num") == F.lit(eow_day)
    low = (on_hand < qty).cast("int")
    return daily.withColumns(
        {
            "eow_stock_level": F.when(is_eow, on_hand),
            "eow_stock_on_order": F.when(is_eow, F.col("inventory_on_order_qty")),
            "low_stock_flg": low,
            "low_stock_impact": low + oos,
            "potential_low_stock_impact": F.when(low == 1, qty - on_hand).otherwise(F.lit(0)),
            "no_stock_impact": F.when(oos == 1, F.col("sales_amt")).otherwise(F.lit(0)),
        }
    )


def daily_position(
    sales: DataFrame,
    inventory: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """The full daily stock position (18 columns) from the three source tables."""
    joined = join_daily_position(inventory, daily_sales(sales), calendar)
    return add_stock_measures(fill_missing_sales(project_daily_columns(joined)))


def money_to_double(df: DataFrame, columns) -> DataFrame:
    """Cast money columns to double for output, keeping every other column as it is."""
    return cast_columns(df, {c: "double" for c in columns})


def daily_stock_position_output(daily: DataFrame) -> DataFrame:
    """The daily position with money as double, the published form."""
    return money_to_double(daily, ("sales_amt", "sales_cost", "no_stock_impact"))
