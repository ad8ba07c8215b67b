"""Physical plans: shuffles, broadcasts and scans are the ones a large run needs.

Adaptive execution is turned off while planning, and the broadcast threshold lies between the
small dimensions and the large tables, as it does for large inputs.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from shelfwise.operators import daily, quality, reports, weekly
from shelfwise.plans import jobs
from shelfwise.sources.tables import CALENDAR, INVENTORY, SALES, STORE, read_table
from tests.compare import assert_same_rows


@pytest.fixture()
def large_input_planning(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12000")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def test_weekly_fact_has_three_shuffles_and_one_broadcast(spark, sf001, large_input_planning):
    plan = plan_text(jobs.weekly_fact(spark, sf001))
    assert operators(plan, "Exchange") == 3
    assert operators(plan, "BroadcastExchange") == 1
    assert operators(plan, "SortMergeJoin") == 1
    assert "BroadcastHashJoin" in plan


def test_sales_scan_reads_only_needed_columns(spark, sf001, large_input_planning):
    plan = plan_text(jobs.weekly_fact(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    sales = [s for s in schemas if "trans_dt" in s]
    assert sales and all("load_ts" not in s for s in sales)
    inventory = [s for s in schemas if "inventory_on_hand_qty" in s]
    assert inventory and all("promotion_flg" not in s for s in inventory)


def test_fact_reports_do_not_shuffle_the_fact_for_dimensions(spark, sf001, large_input_planning):
    plan = plan_text(jobs.report_geography(spark, sf001))
    # The three fact shuffles only; the store side is broadcast for its size.
    assert operators(plan, "Exchange") == 3
    assert operators(plan, "BroadcastExchange") == 2


def test_missing_eow_ratio_does_not_read_sales(spark, sf001, large_input_planning):
    plan = plan_text(jobs.missing_eow_ratio(spark, sf001))
    assert "pos_sales" not in plan


def test_profiles_scan_each_table_once(spark, sf001, large_input_planning):
    plan = plan_text(jobs.distinct_counts_per_column(spark, sf001))
    for table in ("pos_sales", "inventory_snapshot", "biz_calendar", "product_master", "store_master"):
        assert len(re.findall(rf"Scan parquet .*{table}", plan)) <= 2


def test_full_outer_match_is_one_join_of_one_scan_each(spark, sf001, large_input_planning):
    plan = plan_text(jobs.sales_inventory_full_outer(spark, sf001))
    assert operators(plan, "SortMergeJoin") == 1
    assert operators(plan, "Scan parquet") == 2


WRITING_JOBS = {
    "warehouse_build", "dimension_passthrough", "stage_dated_snapshot", "parquet_overwrite",
    "catalog_register", "catalog_scan",
}


def read_only_jobs():
    import inspect

    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and name not in WRITING_JOBS and inspect.signature(fn).return_annotation == "DataFrame"
    )


# HyperLogLog++ is an imperative aggregate, which Spark runs without code generation.
WITHOUT_CODEGEN = {"approx_distinct_counts_per_column"}


@pytest.mark.parametrize("name", read_only_jobs())
def test_no_python_runs_per_row(spark, sf001, name, large_input_planning):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    if name not in WITHOUT_CODEGEN:
        assert "[codegen id" in plan or "LocalTableScan" in plan


def test_week_over_week_reads_the_lines_once(spark, sf001, large_input_planning):
    plan = plan_text(jobs.fact_week_over_week(spark, sf001))
    assert sum("pos_sales.parquet" in line for line in plan.splitlines()) == 1
    assert "ReusedExchange" in plan
    assert "Window" not in plan


def test_a_dimension_over_the_threshold_is_joined_by_shuffle(spark, sf001, large_input_planning):
    cal, inv, sales = (read_table(spark, sf001, t) for t in (CALENDAR, INVENTORY, SALES))
    broadcast = [tuple(r) for r in daily.daily_position(sales, inv, cal).collect()]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled = daily.daily_position(sales, inv, cal)
    plan = plan_text(shuffled)
    assert operators(plan, "BroadcastExchange") == 0
    assert operators(plan, "SortMergeJoin") == 2
    assert_same_rows(shuffled, shuffled.columns, broadcast)


def test_planning_starts_no_job(spark, sf001):
    cal, inv, sales, stores = (read_table(spark, sf001, t) for t in (CALENDAR, INVENTORY, SALES, STORE))
    spark.sparkContext.setJobGroup("planning", "only planned")
    try:
        fact = weekly.weekly_fact(daily.daily_position(sales, inv, cal))
        plan_text(reports.report_monthly(reports.fact_left_store(fact, stores), cal))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_repeated_lines_are_dealt_out_before_they_are_counted(spark, sf001, large_input_planning):
    plan = plan_text(quality.exact_repeats(read_table(spark, sf001, SALES)))
    steps = re.findall(r"^\(\d+\) (\w+)", plan, flags=re.M)
    assert steps.count("Exchange") == 1 and steps.index("Exchange") < steps.index("HashAggregate")
