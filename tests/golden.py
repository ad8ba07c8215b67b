"""A small hand-worked case of the weekly build.

Calendar: the 14 days from Sunday 2024-01-28 to Saturday 2024-02-10, weeks 202405 and
202406. Products 10 and 20; store 1 in NY and store 2 with no state. The expected fact
was worked out by hand from the measure definitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

D = dt.date

CALENDAR_SCHEMA = (
    "cal_dt date, day_of_wk_num int, day_of_wk_desc string, yr_num int, wk_num int, yr_wk_num int, "
    "mnth_num int, mnth_desc string, qtr_num int, cal_yr_num int, day_of_mnth_num int"
)
INVENTORY_SCHEMA = (
    "cal_dt date, prod_key bigint, store_key bigint, inventory_on_hand_qty bigint, inventory_on_order_qty bigint, "
    "out_of_stock_flg int, waste_qty bigint, promotion_flg boolean, next_delivery_dt date"
)
SALES_SCHEMA = (
    "trans_dt date, prod_key bigint, store_key bigint, sales_qty bigint, sales_amt decimal(18,2), "
    "sales_cost decimal(18,2), load_ts timestamp"
)
STORE_SCHEMA = "store_key bigint, prov_state_cd string"
PRODUCT_SCHEMA = "prod_key bigint, prod_name string"

WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def calendar_rows():
    rows = []
    for i in range(14):
        day = D(2024, 1, 28) + dt.timedelta(days=i)
        wk = 5 + i // 7
        rows.append((day, i % 7, WEEKDAYS[i % 7], 2024, wk, 202400 + wk, day.month,
                     day.strftime("%B"), 1, 2024, day.day))
    return rows


INVENTORY = [
    (D(2024, 1, 29), 10, 1, 3, 5, 0),
    (D(2024, 1, 30), 10, 1, 0, 9, 1),
    (D(2024, 2, 3), 10, 1, 18, 7, 0),
    (D(2024, 2, 5), 10, 1, 6, 0, 0),
    (D(2024, 2, 7), 10, 2, 5, 0, 0),
    (D(2024, 2, 6), 20, 1, -2, 0, 1),
    (D(2024, 2, 10), 20, 2, 8, 1, 0),
    (D(2024, 3, 1), 10, 3, 4, 0, 0),
]

SALES = [
    (D(2024, 1, 29), 10, 1, 2, 20, 12),
    (D(2024, 1, 29), 10, 1, 3, 30, 18),
    (D(2024, 1, 30), 10, 1, 4, 48, 24),
    (D(2024, 2, 5), 10, 1, 6, 60, 36),
    (D(2024, 2, 7), 10, 2, 2, 20, 12),
    (D(2024, 2, 7), 10, 2, -2, -15, -12),
    (D(2024, 2, 8), 20, 1, 7, 70, 42),
    (D(2024, 3, 1), 10, 3, 1, 10, 6),
]

# yr_wk_num, prod, store, qty, amt, avg price, eow level, eow on order, cost, pct oos,
# low impact, potential, no-stock amt, low days, oos days, weeks of supply
EXPECTED_FACT = [
    (202405, 10, 1, 9, 98.0, 98 / 9, 18.0, 7.0, 54.0, 1 / 7, 3, 6, 48.0, 2, 1, 2.0),
    (202406, 10, 1, 6, 60.0, 10.0, None, None, 36.0, 0.0, 0, 0, 0.0, 0, 0, None),
    (202406, 10, 2, 0, 5.0, 0.0, None, None, 0.0, 0.0, 0, 0, 0.0, 0, 0, None),
    (202406, 20, 1, 0, 0.0, 0.0, None, None, 0.0, 1 / 7, 2, 2, 0.0, 1, 1, None),
    (202406, 20, 2, 0, 0.0, 0.0, 8.0, 1.0, 0.0, 0.0, 0, 0, 0.0, 0, 0, None),
    (None, 10, 3, 1, 10.0, 10.0, None, None, 6.0, 0.0, 0, 0, 0.0, 0, 0, None),
]

# yr_wk_num, prod, store -> (state code, profit, month)
EXPECTED_REPORTS = {
    (202405, 10, 1): ("US-NY", 44.0, 10 / 7),
    (202406, 10, 1): ("US-NY", 24.0, 2.0),
    (202406, 10, 2): (None, 5.0, 2.0),
    (202406, 20, 1): ("US-NY", 0.0, 2.0),
    (202406, 20, 2): (None, 0.0, 2.0),
    (None, 10, 3): (None, 4.0, None),
}


def tables(spark: SparkSession) -> dict:
    inventory = [(d, p, s, oh, oo, f, 0, False, None) for d, p, s, oh, oo, f in INVENTORY]
    load = dt.datetime(2024, 3, 2, 9, 0)
    sales = [(d, p, s, q, Decimal(a), Decimal(c), load) for d, p, s, q, a, c in SALES]
    return {
        "biz_calendar": spark.createDataFrame(calendar_rows(), CALENDAR_SCHEMA),
        "inventory_snapshot": spark.createDataFrame(inventory, INVENTORY_SCHEMA),
        "pos_sales": spark.createDataFrame(sales, SALES_SCHEMA),
        "store_master": spark.createDataFrame([(1, "NY"), (2, None)], STORE_SCHEMA),
        "product_master": spark.createDataFrame([(10, "STILL WATER 1L"), (20, "OAT BAR")], PRODUCT_SCHEMA),
    }
