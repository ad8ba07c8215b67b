"""The weekly fact on random small tables, against a brute-force computation in Python.

Hypothesis builds the tables: a two-week calendar, stock counts with repeated keys,
NULL on-hand and NULL flags, negative stock and dates outside the calendar, and
receipt lines with returns, NULL products and NULL costs.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators import daily, weekly

START = dt.date(2024, 1, 28)  # a Sunday
DAYS = [START + dt.timedelta(days=i) for i in range(14)]
OFF_CALENDAR = [dt.date(2024, 3, 1)]
CALENDAR = [(d, i % 7, 202405 + i // 7) for i, d in enumerate(DAYS)]

dates = st.sampled_from(DAYS + OFF_CALENDAR)
keys = st.sampled_from([1, 2])
stock = st.one_of(st.none(), st.integers(-3, 12))
flag = st.one_of(st.none(), st.sampled_from([0, 1]))
money = st.integers(-500, 5000).map(lambda c: Decimal(c).scaleb(-2))

inventory_rows = st.lists(st.tuples(dates, keys, keys, stock, st.integers(0, 9), flag), min_size=1, max_size=25)
sales_rows = st.lists(
    st.tuples(dates, st.one_of(st.none(), keys), keys, st.integers(-2, 6), money, st.one_of(st.none(), money)),
    max_size=40,
)


def brute_force(inventory, sales):
    sums = {}
    for d, p, s, q, a, c in sales:
        if p is None:
            continue
        cur = sums.setdefault((d, p, s), [0, Decimal(0), None])
        cur[0] += q
        cur[1] += a
        if c is not None:
            cur[2] = c if cur[2] is None else cur[2] + c
    cal = {d: (dow, wk) for d, dow, wk in CALENDAR}
    groups = defaultdict(list)
    for d, p, s, on_hand, on_order, oos in inventory:
        q, a, c = sums.get((d, p, s), (0, Decimal(0), None))
        c = c if c is not None else Decimal(0)
        dow, wk = cal.get(d, (None, None))
        low = None if on_hand is None else int(on_hand < q)
        groups[(wk, p, s)].append((q, a, c, on_hand, on_order, oos, dow, low))

    def total(values):
        present = [v for v in values if v is not None]
        return sum(present) if present else None

    def mean(values):
        present = [v for v in values if v is not None]
        return sum(present) / len(present) if present else None

    out = {}
    for key, rows in groups.items():
        qty = sum(r[0] for r in rows)
        amt = sum(r[1] for r in rows)
        cost = sum(r[2] for r in rows)
        eow = mean([r[3] if r[6] == 6 else None for r in rows])
        eow_order = mean([r[4] if r[6] == 6 else None for r in rows])
        oos_days = total([r[5] for r in rows])
        impact = total([None if r[7] is None or r[5] is None else r[7] + r[5] for r in rows])
        potential = sum(r[0] - r[3] if r[7] == 1 else 0 for r in rows)
        no_stock = sum(r[1] if r[5] == 1 else Decimal(0) for r in rows)
        low_days = total([r[7] for r in rows])
        out[key] = (
            qty, float(amt), float(amt) / qty if qty else 0.0, eow, eow_order, float(cost),
            None if oos_days is None else oos_days / 7, impact, potential, float(no_stock), low_days, oos_days,
            eow / qty if eow is not None and qty else None,
        )
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(inventory=inventory_rows, sales=sales_rows)
def test_weekly_fact_equals_brute_force(spark, inventory, sales):
    inv = spark.createDataFrame(
        [(d, p, s, oh, oo, f, 0) for d, p, s, oh, oo, f in inventory],
        "cal_dt date, prod_key bigint, store_key bigint, inventory_on_hand_qty bigint, "
        "inventory_on_order_qty bigint, out_of_stock_flg int, waste_qty bigint",
    )
    lines = spark.createDataFrame(
        sales, "trans_dt date, prod_key bigint, store_key bigint, sales_qty bigint, "
        "sales_amt decimal(18,2), sales_cost decimal(18,2)",
    )
    cal = spark.createDataFrame(CALENDAR, "cal_dt date, day_of_wk_num int, yr_wk_num int")
    fact = weekly.weekly_fact(daily.daily_position(lines, inv, cal)).collect()
    want = brute_force(inventory, sales)
    assert len(fact) == len(want)
    for row in fact:
        expected = want[(row["yr_wk_num"], row["prod_key"], row["store_key"])]
        assert all(same(g, w) for g, w in zip(tuple(row)[3:], expected)), (tuple(row), expected)
