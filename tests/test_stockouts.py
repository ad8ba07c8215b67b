"""Stock cover, lost sales and streaks on rows small enough to work out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.operators.daily import daily_sales
from shelfwise.operators.stockouts import current_stock_cover, stockout_lost_sales, stockout_streaks
from tests.golden import CALENDAR_SCHEMA, INVENTORY_SCHEMA, SALES_SCHEMA, calendar_rows


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 28) + dt.timedelta(days=n)


def counts(spark, rows):
    """Rows of day number, product, on-hand quantity and out-of-stock flag, all in store 1."""
    return spark.createDataFrame([(day(d), p, 1, q, 2, out, 0, None, day(d + 3)) for d, p, q, out in rows], INVENTORY_SCHEMA)


def lines(spark, rows):
    return spark.createDataFrame([(day(d), p, 1, q, Decimal(q), None, None) for d, p, q in rows], SALES_SCHEMA)


def test_streaks_end_only_at_counts_in_stock(spark):
    rows = [(0, 10, 0, 1), (0, 10, 5, 0), (4, 10, 0, 1), (5, 10, 3, None), (6, 10, 0, 1), (7, 10, 1, 0), (9, 20, 0, 1), (9, 20, 0, 1)]
    found = {tuple(r) for r in stockout_streaks(counts(spark, rows)).collect()}
    assert found == {(10, 1, day(0), day(4), 2), (10, 1, day(6), day(6), 1), (20, 1, day(9), day(9), 1)}


def test_cover_uses_the_latest_counts_and_recent_sales(spark):
    inventory = counts(spark, [(0, 10, 99, 0), (13, 10, 4, 0), (13, 10, 8, 0), (2, 20, 5, 0), (3, 30, None, 0)])
    sales = lines(spark, [(6, 10, 50), (7, 10, 5), (13, 10, -2), (14, 10, 70), (8, 30, 1), (8, None, 9)])
    found = {tuple(r) for r in current_stock_cover(inventory, sales, weeks=1).collect()}
    assert found == {
        (10, 1, day(13), 6.0, 2.0, day(16), 3, 2.0), (20, 1, day(2), 5.0, 2.0, day(5), 0, None), (30, 1, day(3), None, 2.0, day(6), 1, None)}


def test_lost_sales_compare_with_days_in_stock(spark):
    inventory = counts(spark, [(0, 10, 9, 0), (1, 10, 9, 0), (2, 10, 0, 1), (2, 10, 1, 0), (3, 10, 0, 1), (40, 10, 0, 1), (2, 20, 0, 1), (4, 10, 0, None)])
    sales = daily_sales(lines(spark, [(0, 10, 4), (0, 10, 4), (2, 10, 1), (3, 10, 7), (4, 10, 90)]))
    calendar = spark.createDataFrame(calendar_rows(), CALENDAR_SCHEMA)
    product = spark.createDataFrame([(10, Decimal("2.50"))], "prod_key long, list_price decimal(10,2)")
    found = {tuple(r) for r in stockout_lost_sales(inventory, sales, calendar, product).collect()}
    assert found == {(202405, 10, 1, 2, 4.0, 3.0, 7.5), (None, 10, 1, 1, 4.0, 4.0, 10.0), (202405, 20, 1, 1, None, None, None)}
