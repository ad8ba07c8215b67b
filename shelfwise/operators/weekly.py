"""The weekly product-by-store fact.

One row per week (``yr_wk_num``, NULL being a group of its own), product and store
of the daily position, with 13 measures:

=============================== ==============================================================
total_sales_qty                 units sold (only days with a stock count)
total_sales_amt                 money taken
avg_sales_price                 amount / quantity, 0 when the quantity is 0
eow_stock_level                 mean on-hand over the week's Saturday counts, else NULL
eow_stock_on_order              mean on-order over the week's Saturday counts, else NULL
total_sales_cost                cost of the units sold
percentage_store_out_of_stock   out-of-stock days / 7, a fraction from 0 to 1
total_low_stock_impact          low-stock days plus out-of-stock days
potential_low_stock_impact      units short on low-stock days
no_stock_impact                 money taken on out-of-stock days
low_stock_instances             low-stock days
no_stock_instances              out-of-stock days
weeks_on_hand_stock_can_supply  end-of-week stock / units sold; NULL without both
=============================== ==============================================================

Every measure is a sum, a count or an average, so Spark aggregates partially before
the shuffle on the week key; a hot product, store or week is reduced map-side.
End-of-week stock is a conditional average, not a "last value": a week without a
Saturday count has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import exact_sum, ratio

FACT_KEYS = ("yr_wk_num", "prod_key", "store_key")
DAYS_PER_WEEK = 7

FACT_COLUMNS = (
    "yr_wk_num",
    "prod_key",
    "store_key",
    "total_sales_qty",
    "total_sales_amt",
    "avg_sales_price",
    "eow_stock_level",
    "eow_stock_on_order",
    "total_sales_cost",
    "percentage_store_out_of_stock",
    "total_low_stock_impact",
    "potential_low_stock_impact",
    "no_stock_impact",
    "low_stock_instances",
    "no_stock_instances",
    "weeks_on_hand_stock_can_supply",
)

FACT_MONEY = ("total_sales_amt", "total_sales_cost", "no_stock_impact")

FACT_SCHEMA = (
    "yr_wk_num int, prod_key bigint, store_key bigint, total_sales_qty bigint, "
    "total_sales_amt double, avg_sales_price double, eow_stock_level double, "
    "eow_stock_on_order double, total_sales_cost double, percentage_store_out_of_stock double, "
    "total_low_stock_impact bigint, potential_low_stock_impact bigint, no_stock_impact double, "
    "low_stock_instances bigint, no_stock_instances bigint, weeks_on_hand_stock_can_supply double"
)


def weekly_measures(daily: DataFrame) -> DataFrame:
    """Aggregate the daily position to the week; money keeps its input type (exact).

    ``avg_sales_price`` is NULL here when the week sold 0 units; ``fill_avg_price``
    turns that into 0.
    """
    agg = daily.groupBy(*FACT_KEYS).agg(
        F.sum("sales_qty").alias("total_sales_qty"),
        exact_sum(daily, "sales_amt").alias("total_sales_amt"),
        F.avg("eow_stock_level").alias("eow_stock_level"),
        F.avg("eow_stock_on_order").alias("eow_stock_on_order"),
        exact_sum(daily, "sales_cost").alias("total_sales_cost"),
        F.sum("low_stock_impact").alias("total_low_stock_impact"),
        F.sum("potential_low_stock_impact").alias("potential_low_stock_impact"),
        exact_sum(daily, "no_stock_impact").alias("no_stock_impact"),
        F.sum("low_stock_flg").alias("low_stock_instances"),
        F.sum("out_of_stock_flg").alias("no_stock_instances"),
    )
    qty = F.col("total_sales_qty")
    return agg.select(
        *FACT_KEYS,
        "total_sales_qty",
        "total_sales_amt",
        ratio(F.col("total_sales_amt"), qty).alias("avg_sales_price"),
        "eow_stock_level",
        "eow_stock_on_order",
        "total_sales_cost",
        (F.col("no_stock_instances") / F.lit(float(DAYS_PER_WEEK))).alias("percentage_store_out_of_stock"),
        "total_low_stock_impact",
        "potential_low_stock_impact",
        "no_stock_impact",
        "low_stock_instances",
        "no_stock_instances",
        ratio(F.col("eow_stock_level"), qty).alias("weeks_on_hand_stock_can_supply"),
    )


def fill_avg_price(fact: DataFrame) -> DataFrame:
    """An undefined average price (no units sold) becomes 0; other NULLs stay."""
    return fact.na.fill(0.0, ["avg_sales_price"])


def fact_output(fact: DataFrame) -> DataFrame:
    """The published column types: money as double, counts as bigint."""
    money = set(FACT_MONEY)
    return fact.select(
        *[F.col(c).cast("double").alias(c) if c in money else F.col(c) for c in FACT_COLUMNS]
    )


def weekly_fact(daily: DataFrame, exact_money: bool = False) -> DataFrame:
    """The weekly fact from a daily position.

    With ``exact_money`` the money columns keep their decimal sums, for callers that
    aggregate further; otherwise they are doubles, the published form.
    """
    fact = fill_avg_price(weekly_measures(daily))
    return fact if exact_money else fact_output(fact)
