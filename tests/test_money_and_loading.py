"""Wide money totals, and loading of landed files as other systems write them."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import exact_sum
from shelfwise.plans.incremental import rebuild_weeks
from shelfwise.sources.files import load_manifest, overwrite_parquet, read_csv_declared, read_csv_infer, write_csv
from shelfwise.sources.landing import list_landing_objects
from shelfwise.sources.tables import SOURCE_TABLES, read_table


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("kind", "values"), [
    ("decimal(18,2)", ["9000000000000000.00", "9000000000000000.00", None, "-0.01"]),
    ("decimal(18,6)", ["900000000000.000001", "900000000000.000001", "0.5"]),
    ("decimal(18,2)", ["-9999999999999999.99", "-9999999999999999.99"]),
    ("decimal(9,0)", ["999999999", "1"]),
    ("decimal(18,2)", [None, None]),
])
def test_totals_beyond_18_digits_equal_the_plain_sum(spark, ansi, kind, values):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v,) for v in values], "x string").select(F.col("x").cast(kind).alias("x"))
        both = df.agg(exact_sum(df, "x").alias("fast"), F.sum("x").alias("plain"))
        assert both.schema["fast"].dataType == both.schema["plain"].dataType
        row = both.first()
        assert row["fast"] == row["plain"] == (sum(Decimal(v) for v in values if v) if any(values) else None)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name", ["landing", "data"])
def test_listing_keys_are_relative_to_the_root(spark, scratch_dir, name):
    root = os.path.join(scratch_dir, name)
    write_csv(spark.range(3), os.path.join(root, "data", "sales_2025-01-01.csv"))
    keys = [r["object_key"] for r in list_landing_objects(spark, root + "/").collect()]
    assert keys and all(k.startswith("data/sales_2025-01-01.csv/part-") for k in keys)
    assert list_landing_objects(spark, os.path.join(root, "data")).isEmpty()


def test_inferred_columns_read_back_as_the_source(spark, sf001, scratch_dir):
    for table in SOURCE_TABLES:
        source = read_table(spark, sf001, table)
        write_csv(source, f"{scratch_dir}/{table}")
        back = read_csv_infer(spark, f"{scratch_dir}/{table}")
        back = back.select([F.col(f.name).cast(f.dataType) for f in source.schema])
        assert source.exceptAll(back).isEmpty() and back.exceptAll(source).isEmpty(), table


def test_upper_case_headers_and_line_breaks_load(spark, scratch_dir):
    schema = T.StructType([T.StructField("prod_key", T.LongType()), T.StructField("prod_name", T.StringType())])
    rows = [(1, "two\nlines"), (2, 'a "quoted" name')]
    write_csv(spark.createDataFrame(rows, "PROD_KEY long, PROD_NAME string"), f"{scratch_dir}/p.csv")
    loaded = load_manifest(spark, {"product": f"{scratch_dir}/p.csv"}, {"product": schema})["product"]
    assert loaded.columns == ["prod_key", "prod_name"]
    assert sorted(map(tuple, loaded.collect())) == rows
    with pytest.raises(ValueError, match="prod_name"):
        write_csv(spark.createDataFrame([(1, "x")], "PROD_KEY long, OTHER string"), f"{scratch_dir}/q.csv")
        read_csv_declared(spark, f"{scratch_dir}/q.csv", schema)


def test_a_full_overwrite_leaves_no_old_partitions(spark, scratch_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        overwrite_parquet(spark.createDataFrame([(1, 1), (2, 2)], "x int, week int"), f"{scratch_dir}/t", "week")
        overwrite_parquet(spark.createDataFrame([(3, 2)], "x int, week int"), f"{scratch_dir}/t", "week")
        assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/t").collect()] == [(3, 2)]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_a_refresh_filters_both_large_scans_by_date(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("pos_sales", "inventory_snapshot", "biz_calendar")]
    week = tables[2].where(F.col("cal_dt") == dt.date(2024, 3, 6)).first()["yr_wk_num"]
    plan = rebuild_weeks(*tables, [week])._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("In(trans_dt" in x for x in filters) and any("In(cal_dt" in x for x in filters)
