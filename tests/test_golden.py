"""The weekly build, reports and ratios on the hand-worked case."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import daily, quality, reports, weekly
from tests import golden


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


@pytest.fixture(scope="module")
def position(t):
    return daily.daily_position(t["pos_sales"], t["inventory_snapshot"], t["biz_calendar"])


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _key(row):
    return tuple((0, 0) if v is None else (1, v) for v in row[:3])


def test_weekly_fact_matches_hand_worked_values(position):
    got = sorted((tuple(r) for r in weekly.weekly_fact(position).collect()), key=_key)
    want = sorted(golden.EXPECTED_FACT, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_fact_columns_and_types(position):
    fact = weekly.weekly_fact(position)
    assert tuple(fact.columns) == weekly.FACT_COLUMNS
    declared = [part.strip().split(" ") for part in weekly.FACT_SCHEMA.split(",")]
    assert fact.dtypes == [(name, kind) for name, kind in declared]
    types = dict(fact.dtypes)
    assert types["yr_wk_num"] == "int"
    assert types["total_sales_qty"] == "bigint"
    assert types["total_sales_amt"] == "double"
    assert types["no_stock_instances"] == "bigint"


def test_daily_position_keeps_one_row_per_count(t, position):
    assert position.count() == t["inventory_snapshot"].count()


def test_measure_invariants(position):
    fact = weekly.weekly_fact(position)
    bad = fact.filter(
        (F.col("total_low_stock_impact") != F.col("low_stock_instances") + F.col("no_stock_instances"))
        | (F.abs(F.col("percentage_store_out_of_stock") - F.col("no_stock_instances") / 7) > 1e-12)
    )
    assert bad.count() == 0
    assert fact.select("yr_wk_num", "prod_key", "store_key").distinct().count() == fact.count()


def test_reports(t, position):
    fact_exact = weekly.weekly_fact(position, exact_money=True)
    geo = {tuple(r[:3]): r["state_code"] for r in
           reports.report_geography(weekly.weekly_fact(position), t["store_master"]).collect()}
    monthly = reports.report_monthly(fact_exact, t["biz_calendar"]).collect()
    for row in monthly:
        key = tuple(row[:3])
        state, profit, month = golden.EXPECTED_REPORTS[key]
        assert geo[key] == state
        assert _close(row["total_profit"], profit)
        assert _close(row["month"], month)
    keys = [tuple(r[:3]) for r in monthly]
    assert keys[-1] == (None, 10, 3)
    assert keys[:-1] == sorted(keys[:-1])


def test_fanout_and_collapse_give_the_same_month(t, position):
    fact = weekly.weekly_fact(position)
    fanned = reports.fact_calendar_fanout(fact, t["biz_calendar"])
    assert fanned.count() == 5 * 7 + 1
    collapsed = {tuple(r[:3]): r["month"] for r in
                 reports.collapse_fanout(fanned.withColumnRenamed("mnth_num", "month")).collect()}
    for key, (_, _, month) in golden.EXPECTED_REPORTS.items():
        assert _close(collapsed[key], month)


def test_ratios(t):
    sums = daily.daily_sales(t["pos_sales"])
    inv, cal = t["inventory_snapshot"], t["biz_calendar"]
    foj = quality.sales_inventory_full_outer(sums, inv)
    assert foj.count() == 9
    assert _close(quality.missing_sales_ratio(sums, inv).first()["ratio"], 3 / 8)
    assert _close(quality.missing_eow_ratio(inv, cal).first()["ratio"], 2 / 3)
    density = quality.grid_density(inv, cal, t["product_master"], t["store_master"]).first()["ratio"]
    assert _close(density, 6 / 8)


def test_quarantines(t):
    sums = daily.daily_sales(t["pos_sales"])
    dropped = reports.sales_without_inventory(sums, t["inventory_snapshot"]).collect()
    assert [(r["trans_dt"].isoformat(), r["prod_key"], r["store_key"]) for r in dropped] == [("2024-02-08", 20, 1)]
    outside = reports.inventory_outside_calendar(t["inventory_snapshot"], t["biz_calendar"]).collect()
    assert [(r["cal_dt"].isoformat(), r["n_rows"]) for r in outside] == [("2024-03-01", 1)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_same_results_with_and_without_ansi_mode(spark, t, ansi):
    saved = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        position = daily.daily_position(t["pos_sales"], t["inventory_snapshot"], t["biz_calendar"])
        got = sorted((tuple(r) for r in weekly.weekly_fact(position).collect()), key=_key)
        want = sorted(golden.EXPECTED_FACT, key=_key)
        assert all(_close(a, b) for g, w in zip(got, want) for a, b in zip(g, w))
        monthly = reports.report_monthly(weekly.weekly_fact(position, exact_money=True), t["biz_calendar"])
        assert monthly.count() == len(want)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", saved)
