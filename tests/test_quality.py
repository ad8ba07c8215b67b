"""Profiles on small rows that the tests build, odd values included."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.columns import cast_columns
from shelfwise.operators import daily, quality, reports


def test_missing_counts_by_type(spark):
    df = spark.createDataFrame(
        [(1.0, "NY", dt.date(2024, 1, 1), True, Decimal("1.00")),
         (float("nan"), " nan ", None, None, None),
         (None, None, dt.date(2024, 1, 2), False, Decimal("2.00"))],
        "x double, s string, d date, b boolean, m decimal(18,2)",
    )
    got = {r["column_name"]: (r["n_missing"], r["n_rows"]) for r in quality.missing_counts(df).collect()}
    assert got == {"x": (2, 3), "s": (2, 3), "d": (1, 3), "b": (1, 3), "m": (1, 3)}


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a bigint, s string")
    counts = {r["column_name"]: (r["n_missing"], r["n_rows"]) for r in quality.missing_counts(empty).collect()}
    assert counts == {"a": (0, 0), "s": (0, 0)}
    assert {r["n_distinct_approx"] for r in quality.approx_distinct_counts_of({"t": empty}).collect()} == {0}


def test_distinct_counts_match_exact_rules(spark):
    df = spark.createDataFrame(
        [("NY", Decimal("1.50"), 0.0), (" ny", Decimal("1.5"), -0.0), ("NY", None, None), (None, None, float("nan"))],
        "s string, m decimal(18,2), x double",
    )
    exact = {r["column_name"]: r["n_distinct"] for r in quality.distinct_counts_of({"t": df}).collect()}
    assert exact == {"s": 3, "m": 2, "x": 3}
    approx = {r["column_name"]: r["n_distinct_approx"] for r in quality.approx_distinct_counts_of({"t": df}).collect()}
    assert approx == {"s": 2, "m": 1, "x": 2}


def test_flag_domain_and_duplicates(spark):
    inv = spark.createDataFrame([(0,), (1,), (1,), (2,), (None,)], "out_of_stock_flg int")
    got = {r["value"]: (r["is_allowed"], r["n_rows"]) for r in quality.flag_domain(inv, "out_of_stock_flg").collect()}
    assert got == {0: (True, 1), 1: (True, 2), 2: (False, 1), None: (None, 1)}
    dups = quality.duplicate_keys(spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int"), ["a", "b"])
    assert [(r["a"], r["b"], r["unique_entries"]) for r in dups.collect()] == [(1, None, 2)]


def test_calendar_week_check_flags_broken_weeks(spark):
    good = [(dt.date(2024, 1, 28) + dt.timedelta(days=i), i, 202405) for i in range(7)]
    short = [(dt.date(2024, 2, 4) + dt.timedelta(days=i), i, 202406) for i in range(6)]
    repeated = [(dt.date(2024, 2, 11) + dt.timedelta(days=i), min(i, 5), 202407) for i in range(7)]
    cal = spark.createDataFrame(good + short + repeated, "cal_dt date, day_of_wk_num int, yr_wk_num int")
    got = {r["yr_wk_num"]: (r["n_days"], r["n_weekdays"]) for r in quality.calendar_week_check(cal).collect()}
    assert got == {202406: (6, 6), 202407: (7, 6)}


def test_unknown_stock_keeps_flags_null_but_shortfall_zero(spark):
    daily_rows = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 1, 5, Decimal("10.00"), Decimal("6.00"), None, 0, 0, 0, 1, 202401)],
        "cal_dt date, prod_key bigint, store_key bigint, sales_qty bigint, sales_amt decimal(18,2), "
        "sales_cost decimal(18,2), inventory_on_hand_qty bigint, inventory_on_order_qty bigint, "
        "out_of_stock_flg int, waste_qty bigint, day_of_wk_num int, yr_wk_num int",
    )
    row = daily.add_stock_measures(daily_rows).first()
    assert row["low_stock_flg"] is None and row["low_stock_impact"] is None
    assert row["potential_low_stock_impact"] == 0


def test_store_state_codes_keep_text_and_order(spark):
    store = spark.createDataFrame([("NY",), (" ny",), (None,), ("AZ",), ("NY",)], "prov_state_cd string")
    assert [r[0] for r in reports.store_state_codes(store).collect()] == [None, " ny", "AZ", "NY"]


def test_late_arrival_uses_utc_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        lines = spark.createDataFrame(
            [(dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 2, 0, tzinfo=dt.timezone.utc), Decimal("1.00"))],
            "trans_dt date, load_ts timestamp, sales_amt decimal(18,2)",
        )
        row = reports.late_arrival_profile(lines).first()
        assert row["days_late"] == 1 and math.isclose(row["total_sales_amt"], 1.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_geography_keeps_state_text(spark):
    fact = spark.createDataFrame([(1, 1, 1, 2.0, 0), (1, 1, 9, 1.0, 1), (1, 1, None, 3.0, 0)],
                                 "yr_wk_num int, prod_key bigint, store_key bigint, total_sales_amt double, "
                                 "no_stock_instances bigint")
    store = spark.createDataFrame([(1, " ny"), (1, " ny")], "store_key bigint, prov_state_cd string")
    rows = reports.report_geography(fact, store).collect()
    assert sorted((r["store_key"] or 0, r["state_code"] or "") for r in rows) == [(0, ""), (1, "US- ny"), (1, "US- ny"), (9, "")]
    summary = {r["state_code"]: (r["n_rows"], r["no_stock_instances"]) for r in
               reports.state_sales_summary(fact, store).collect()}
    assert summary == {"US- ny": (2, 0), None: (2, 1)}
    assert fact.filter(F.col("store_key").isNull()).count() == 1


def test_estimates_lie_within_five_percent_of_exact_counts(spark, sf001):
    from shelfwise.plans import jobs
    from shelfwise.sources.tables import SOURCE_TABLES, read_tables

    tables = read_tables(spark, sf001, SOURCE_TABLES)
    exact = {}
    for name, df in tables.items():
        row = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
        exact.update({(name, c): row[c] for c in df.columns})
    approx = {(r["table_name"], r["column_name"]): r["n_distinct_approx"]
              for r in jobs.approx_distinct_counts_per_column(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


def test_small_generic_operators(spark):
    df = spark.createDataFrame([(1, "6"), (2, None), (2, "6")], "k int, d string")
    assert quality.filter_equals(df, "k", 2).count() == 2
    cast = cast_columns(df, {"d": "int"})
    assert cast.columns == ["k", "d"] and dict(cast.dtypes)["d"] == "int"
    assert [r.d for r in reports.sorted_distinct(df, "d").collect()] == [None, "6"]
    assert [r.k for r in reports.preview(df, 2, ["k"]).collect()] == [1, 2]
    assert quality.row_count(df, "t", F.col("k") == 2).first()["n_rows"] == 2


def test_stockout_rank_keeps_ties_at_the_cut(spark):
    # Twelve stores in one week; stores 10 and 11 tie for tenth place.
    days = [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 1]
    rows = [(202401, 1, store, days[store], float(store)) for store in range(12)]
    rows += [(202402, 1, 0, None, 1.0)]
    fact = spark.createDataFrame(rows, "yr_wk_num int, prod_key bigint, store_key bigint, "
                                       "no_stock_instances bigint, total_sales_amt double")
    got = {(r.yr_wk_num, r.store_key): r.stockout_rank for r in reports.store_week_stockout_rank(fact).collect()}
    week = {store: rank for (wk, store), rank in got.items() if wk == 202401}
    assert len(week) == 11 and week[0] == 1 and week[9] == 10 and week[10] == 10 and 11 not in week
    assert got[(202402, 0)] == 1
