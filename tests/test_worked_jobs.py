"""Jobs over a few rows whose results were worked out by hand.

The rows (made up for these tests) hold an exact repeat, a recount, flags that disagree with
the count, NULL keys and values, a date off the calendar and a store listed twice.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from shelfwise.plans import jobs
from tests import golden

SAT, MON, TUE, WED = dt.date(2024, 2, 3), dt.date(2024, 2, 5), dt.date(2024, 2, 6), dt.date(2024, 2, 7)
FRI, OFF = dt.date(2024, 2, 2), dt.date(2024, 3, 1)
LOADED = dt.datetime(2024, 3, 2, 9, 0)

# Date, product, store, on hand, on order, out-of-stock flag.
COUNTS = [
    (SAT, 10, 1, 8, 2, 0), (SAT, 10, 1, 8, 2, 0),
    (MON, 10, 1, 0, 0, 0), (MON, 10, 1, 4, 0, 0),
    (TUE, 20, 2, 5, 1, 1), (OFF, 10, 2, 3, 0, None), (WED, None, 1, None, 1, 0),
]
# Date, product, store, units, money, cost.
LINES = [
    (SAT, 10, 1, 2, 20, 12), (SAT, 10, 1, 2, 20, 12), (MON, 10, 1, 1, 10, 6),
    (WED, None, 1, 1, 5, 3), (FRI, 20, 1, 3, 30, 18), (OFF, 10, 2, 1, 10, None),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="worked-")
    lines = [(*r[:4], *(None if m is None else Decimal(m) for m in r[4:]), LOADED) for r in LINES]
    tables = {
        "biz_calendar": (golden.calendar_rows(), golden.CALENDAR_SCHEMA),
        "inventory_snapshot": ([(*r, 0, False, None) for r in COUNTS], golden.INVENTORY_SCHEMA),
        "pos_sales": (lines, golden.SALES_SCHEMA),
        "store_master": ([(1, "NY"), (1, "NY"), (2, None)], golden.STORE_SCHEMA),
        "product_master": ([(10, "WATER"), (None, "A"), (None, "B")], "prod_key int, prod_name string"),
        "landing_files": ([], "object_key string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def rows(df, *columns):
    """The rows as sorted tuples, repeats kept."""
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def same(df, want, *columns):
    assert rows(df, *columns) == sorted(want, key=repr)


def test_repeated_keys_and_rows(spark, folder):
    same(jobs.dimension_duplicate_keys(spark, folder), [("product_master", None, 2), ("store_master", 1, 2)])
    same(jobs.inventory_recounts(spark, folder), [(MON, 10, 1, 2, 2, 0, 4)])
    same(jobs.sales_line_resends(spark, folder), [(SAT, 10, 1, 2, Decimal(20), 2)],
         "trans_dt", "prod_key", "store_key", "sales_qty", "sales_amt", "n_copies")


def test_missing_values_of_the_match(spark, folder):
    """Nine rows: five matched, two counts without sales and two sums without a count."""
    same(jobs.join_null_profile(spark, folder), [
        ("trans_dt", 2), ("prod_key", 3), ("store_key", 2), ("cal_dt", 2), ("inventory_prod_key", 3),
        ("inventory_store_key", 2), ("sales_qty", 2), ("sales_amt", 2), ("sales_cost", 3),
        ("inventory_on_hand_qty", 3), ("inventory_on_order_qty", 2), ("out_of_stock_flg", 3), ("waste_qty", 2),
    ])


def test_missing_shares_before_and_after_filling(spark, folder):
    daily = {tuple(r[:2]): r[2] for r in jobs.daily_null_fractions(spark, folder).collect()}
    for column, before, after in (("sales_qty", 2, 0), ("sales_cost", 3, 0), ("yr_wk_num", 1, 1), ("prod_key", 1, 1)):
        assert daily["before_fill", column] == pytest.approx(before / 7)
        assert daily["after_fill", column] == pytest.approx(after / 7)
    fact = {tuple(r[:2]): r[2] for r in jobs.fact_null_fractions(spark, folder).collect()}
    for column, before, after in (("avg_sales_price", 2, 0), ("eow_stock_level", 4, 4), ("yr_wk_num", 1, 1)):
        assert fact["before_fill", column] == pytest.approx(before / 5)
        assert fact["after_fill", column] == pytest.approx(after / 5)


def test_fact_reports(spark, folder):
    same(jobs.fact_unknown_dimension_keys(spark, folder), [(202406, 20, 2, True, False, 0.0), (202406, None, 1, True, False, 0.0)])
    same(jobs.fact_week_over_week(spark, folder), [
        (202405, 10, 1, 8, None, None, None), (202406, 10, 1, 2, 202405, 8, -60.0), (202406, 20, 2, 0, 202405, None, None),
        (202406, None, 1, 0, 202405, None, None), (None, 10, 2, 1, None, None, None),
    ], "yr_wk_num", "prod_key", "store_key", "total_sales_qty", "prev_yr_wk_num", "prev_total_sales_qty", "sales_amt_change")
    same(jobs.state_month_sales(spark, folder), [
        ("US-NY", 2024, 2, 100.0, 60.0, 0, 5), (None, 2024, 2, 0.0, 0.0, 1, 1), (None, None, None, 10.0, 0.0, None, 1),
    ])


def test_stock_counts(spark, folder):
    same(jobs.saturday_stock_rows(spark, folder), [(SAT, 10, 1, 8, 2, 202405)] * 2)
    same(jobs.stock_flag_conflicts(spark, folder), [
        (MON, 10, 1, 0, 0, "out_without_flag"), (TUE, 20, 2, 5, 1, "flagged_out_with_stock"),
    ])


def test_tables_and_columns(spark, folder):
    same(jobs.date_range(spark, folder), [("inventory_snapshot", SAT, OFF), ("pos_sales", FRI, OFF)])
    same(jobs.row_counts(spark, folder), [
        ("biz_calendar", 14), ("inventory_snapshot", 7), ("pos_sales", 6), ("store_master", 3), ("product_master", 3), ("landing_files", 0),
    ])
    same(jobs.weekday_mapping(spark, folder), list(enumerate(golden.WEEKDAYS)))
    same(jobs.schema_report(spark, folder).where("table_name = 'store_master'"), [
        ("store_master", "store_key", 1, "bigint"), ("store_master", "prov_state_cd", 2, "string"),
    ])
    types = jobs.join_key_types(spark, folder)
    assert types.count() == 6
    same(types.where("not types_match"), [("inventory_snapshot.prod_key", "product_master.prod_key", "bigint", "int", False)])
