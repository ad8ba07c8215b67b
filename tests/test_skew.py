"""A key that holds most of the rows gives the same answers as any other key.

Made-up tables: one day, product and store is counted 3,000 times (more than half of
all stock counts) and sold on; other keys are counted once.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.operators import daily, quality, weekly

HOT = (dt.date(2024, 1, 29), 1, 1)
N_HOT = 3000


def _tables(spark):
    cold = [(dt.date(2024, 1, 28) + dt.timedelta(days=i % 14), 2 + i % 5, 1 + i % 3, 5, 1, 0, 0) for i in range(2000)]
    inventory = [(*HOT, 4, 2, i % 2, 0) for i in range(N_HOT)] + cold
    sales = [(*HOT, 3, Decimal("9.99"), Decimal("5.00")) for _ in range(7)]
    sales += [(dt.date(2024, 1, 30), 2, 1, 1, Decimal("1.00"), None)]
    calendar = [(dt.date(2024, 1, 28) + dt.timedelta(days=i), i % 7, 202405 + i // 7) for i in range(14)]
    return (
        spark.createDataFrame(inventory, "cal_dt date, prod_key bigint, store_key bigint, inventory_on_hand_qty bigint, "
                                         "inventory_on_order_qty bigint, out_of_stock_flg int, waste_qty bigint"),
        spark.createDataFrame(sales, "trans_dt date, prod_key bigint, store_key bigint, sales_qty bigint, "
                                     "sales_amt decimal(18,2), sales_cost decimal(18,2)"),
        spark.createDataFrame(calendar, "cal_dt date, day_of_wk_num int, yr_wk_num int"),
    )


def test_hot_key_gets_its_sums_on_every_copy(spark):
    inventory, sales, calendar = _tables(spark)
    fact = weekly.weekly_fact(daily.daily_position(sales, inventory, calendar))
    row = fact.filter("yr_wk_num = 202405 AND prod_key = 1 AND store_key = 1").first()
    assert row["total_sales_qty"] == N_HOT * 21
    assert abs(row["total_sales_amt"] - N_HOT * 69.93) < 1e-6
    assert row["low_stock_instances"] == N_HOT  # on-hand 4 < 21 units sold
    assert row["no_stock_instances"] == N_HOT // 2
    assert row["potential_low_stock_impact"] == N_HOT * 17


def test_hot_key_in_the_full_match(spark):
    inventory, sales, calendar = _tables(spark)
    foj = quality.sales_inventory_full_outer(daily.daily_sales(sales), inventory)
    assert foj.count() == N_HOT + 2000 + 0
    hot = foj.filter("trans_dt = DATE'2024-01-29' AND prod_key = 1 AND store_key = 1")
    assert hot.count() == N_HOT and hot.filter("sales_qty = 21").count() == N_HOT
