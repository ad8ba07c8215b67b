"""Sales between stock counts, sales classes, forecasts and quantiles on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from shelfwise.operators.counts import sales_with_last_count, unexplained_stock_changes
from shelfwise.operators.daily import daily_sales
from shelfwise.operators.demand import demand_forecast, product_sales_classes, span_quantiles, weekly_amount_summaries
from tests.golden import CALENDAR_SCHEMA, INVENTORY_SCHEMA, SALES_SCHEMA, calendar_rows


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 28) + dt.timedelta(days=n)


def counts(spark, rows):
    """Rows of day number, product, on-hand quantity and waste, all in store 1."""
    return spark.createDataFrame([(day(d), p, 1, q, 0, 0, w, None, None) for d, p, q, w in rows], INVENTORY_SCHEMA)


def lines(spark, rows):
    """Rows of day number, product, quantity and amount, all in store 1."""
    return spark.createDataFrame([(day(d), p, 1, q, Decimal(a), None, None) for d, p, q, a in rows], SALES_SCHEMA)


def test_last_count_before_sales_without_one(spark):
    inventory = counts(spark, [(1, 10, 4, 0), (3, 10, 8, 0), (3, 10, 9, 0), (5, 10, None, 0), (9, 10, 1, 0), (0, 20, 7, 0), (0, None, 7, 0)])
    sales = lines(spark, [(0, 10, 1, 1), (3, 10, 2, 2), (4, 10, 3, 3), (4, 10, 3, 3), (6, 10, 4, 4), (8, 30, 5, 5), (8, None, 6, 6)])
    found = {tuple(r)[:2] + tuple(r)[3:] for r in sales_with_last_count(daily_sales(sales).drop("sales_cost"), inventory).collect()}
    assert found == {
        (day(0), 10, 1, 1, None, None, None), (day(4), 10, 6, 6, day(3), 1, 8.5), (day(6), 10, 4, 4, day(5), 1, None),
        (day(8), 30, 5, 5, None, None, None), (day(8), None, 6, 6, None, None, None)}


def test_changes_between_counts(spark):
    inventory = counts(spark, [(1, 10, 20, 5), (3, 10, None, 2), (4, 10, 9, 1), (4, 10, 11, 2), (8, 10, 30, 0), (2, 20, 5, 0)])
    sales = lines(spark, [(0, 10, 50, 1), (1, 10, 60, 1), (2, 10, 4, 1), (2, 10, 4, 1), (4, 10, -1, 1), (9, 10, 70, 1), (2, None, 9, 1), (3, 20, 9, 1)])
    found = {tuple(r) for r in unexplained_stock_changes(inventory, sales).collect()}
    assert found == {(10, 1, day(1), day(4), -10.0, 7, 3.5, 0.5), (10, 1, day(4), day(8), 20.0, 0, 0.0, 20.0)}


def test_classes_keep_the_product_that_crosses_a_limit(spark):
    sales = lines(spark, [(0, 1, 1, 50), (0, 2, 1, 30), (0, 3, 1, 10), (1, 3, 1, 5), (0, 5, 1, 5), (0, 4, 1, 0), (0, 6, 1, -7), (0, None, 1, 99)])
    found = {tuple(r) for r in product_sales_classes(sales).collect()}
    assert found == {
        (1, 50.0, 1, 0.5, "A"), (2, 30.0, 2, 0.8, "A"), (3, 15.0, 3, 0.95, "B"), (5, 5.0, 4, 1.0, "C"), (4, 0.0, 5, None, "C"), (6, -7.0, 6, None, "C")}
    assert product_sales_classes(sales.limit(0)).isEmpty()


def test_classes_over_many_ranges(spark):
    rng = random.Random(3)
    amounts = {p: rng.choice([1, 2, 2, 5, 100, -3]) for p in range(500)}
    found = product_sales_classes(lines(spark, [(0, p, 1, a) for p, a in amounts.items()]).repartition(7)).collect()
    order = sorted(amounts, key=lambda p: (-amounts[p], p))
    assert [r["prod_key"] for r in sorted(found, key=lambda r: r["sales_rank"])] == order


def test_forecast_fades_after_the_last_sale(spark):
    weeks = [(day(7 * w), 0, "", 2024, w, w, 1, "", 1, 2024, 1) for w in range(1, 6)]
    sales = lines(spark, [(7, 10, 4, 1), (14, 10, -3, 1), (21, 10, 9, 1), (21, 10, -1, 1), (28, 20, 5, 1), (99, 20, 5, 1), (7, 30, -1, 1)])
    found = {r["prod_key"]: tuple(r)[2:] for r in demand_forecast(sales, spark.createDataFrame(weeks, CALENDAR_SCHEMA), alpha=0.5).collect()}
    # Week 1: size 4, chance 1. Week 2 halves the chance. Week 3: size 6, chance 0.75. Weeks 4 and 5 halve it.
    assert found == {10: (6.0, 0.1875, 1.125), 20: (5.0, 0.5, 2.5)}


def test_quantiles_of_spans(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(20), 10, 1, int(rng.paretovariate(1) * 100)) for _ in range(30_000)]
    summaries = weekly_amount_summaries(lines(spark, rows), spark.createDataFrame(calendar_rows(), CALENDAR_SCHEMA))
    spans = spark.createDataFrame([("both", 202405), ("both", 202406), ("both", 202406), ("second", 202406), ("none", 1)], "span string, yr_wk_num int")
    probabilities = (0.0, 0.05, 0.5, 0.95, 1.0)
    found = span_quantiles(summaries, spans, probabilities).collect()
    for span, first in (("both", 0), ("second", 7)):
        amounts = [a for d, _, _, a in rows if first <= d < 14]
        answers = sorted((r["probability"], r["n_lines"], r["amt_quantile"]) for r in found if r["span"] == span)
        assert [a[0] for a in answers] == list(probabilities) and sorted(a[2] for a in answers) == [a[2] for a in answers]
        for probability, n, amount in answers:
            assert n == len(amounts)
            assert sum(a <= amount for a in amounts) / n >= probability - 0.01 and sum(a < amount for a in amounts) / n <= probability + 0.01
    assert {r["span"] for r in found} == {"both", "second"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_yearly_quantiles_of_the_tables(spark, request, folder):
    from shelfwise.plans import jobs
    from tests.compare import duckdb_rows

    data_dir = request.getfixturevalue(folder)
    exact = duckdb_rows(data_dir, "SELECT yr_num, list(sales_amt::DOUBLE) FROM pos_sales JOIN biz_calendar ON cal_dt = trans_dt GROUP BY yr_num")[1]
    found = jobs.sales_quantiles(spark, data_dir).collect()
    assert len(found) == 5 * len(exact)
    for r in found:
        amounts = dict(exact)[r["yr_num"]]
        assert r["n_lines"] == len(amounts)
        assert sum(a <= r["amt_quantile"] for a in amounts) >= (r["probability"] - 0.01) * len(amounts)
        assert sum(a < r["amt_quantile"] for a in amounts) <= (r["probability"] + 0.01) * len(amounts)
