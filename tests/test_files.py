"""CSV round trips, header binding and Parquet replacement."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from shelfwise.sources import files

SCHEMA = T.StructType([
    T.StructField("prod_key", T.LongType()),
    T.StructField("prod_name", T.StringType()),
    T.StructField("list_price", T.DecimalType(18, 2)),
    T.StructField("launch_dt", T.DateType()),
    T.StructField("discontinued_flg", T.BooleanType()),
    T.StructField("load_ts", T.TimestampType()),
])

# Odd text on purpose: padding, doubled spaces, quotes, commas, accents, empty and NULL.
ROWS = [
    (1, "  PADDED NAME  ", Decimal("1.50"), dt.date(2024, 1, 1), True, dt.datetime(2024, 1, 1, 9, 0, 0, 123456)),
    (2, 'SAY "CHEESE", PLEASE', Decimal("-0.01"), None, None, dt.datetime(2024, 1, 2, 0, 0)),
    (3, "CRÈME  BRÛLÉE", None, dt.date(2025, 12, 30), False, None),
    (4, "", Decimal("0.00"), dt.date(2022, 1, 1), True, dt.datetime(2027, 1, 3, 4, 8, 15)),
    (None, None, None, None, None, None),
]


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch_dir, "product_2024-02-10.csv")
    files.write_csv(df, path)
    back = files.read_csv_declared(spark, path, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_declared_read_binds_by_header_name(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch_dir, "shuffled.csv")
    files.write_csv(df.select("load_ts", "prod_name", "prod_key", "discontinued_flg", "launch_dt", "list_price"), path)
    back = files.read_csv_declared(spark, path, SCHEMA)
    assert back.columns == [f.name for f in SCHEMA.fields]
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_declared_read_rejects_a_mismatched_header(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumnRenamed("prod_name", "product_name")
    path = os.path.join(scratch_dir, "renamed.csv")
    files.write_csv(df, path)
    with pytest.raises(ValueError, match="product_name"):
        files.read_csv_declared(spark, path, SCHEMA)


def test_inference_reads_names_from_the_header(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch_dir, "inferred.csv")
    files.write_csv(df, path)
    inferred = files.read_csv_infer(spark, path)
    assert inferred.columns == [f.name for f in SCHEMA.fields]
    kinds = dict(inferred.dtypes)
    assert kinds["prod_key"] in ("int", "bigint")
    assert kinds["launch_dt"] == "date"
    assert kinds["load_ts"] == "timestamp"
    assert kinds["discontinued_flg"] == "boolean"


def test_overwrite_leaves_only_the_latest_write(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    files.overwrite_parquet(spark.range(10), path)
    files.overwrite_parquet(spark.range(3), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_replace_partitions_touches_only_given_weeks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_week")
    first = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "yr_wk_num int, v int")
    files.overwrite_parquet(first, path, partition_by="yr_wk_num")
    files.replace_partitions(spark.createDataFrame([(2, 21), (2, 22), (None, 31)], "yr_wk_num int, v int"),
                             path, "yr_wk_num")
    got = sorted((r.yr_wk_num or 0, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(0, 31), (1, 10), (2, 21), (2, 22)]


def test_mid_snapshots_land_under_dated_names(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    source = os.path.join(scratch_dir, "upload")
    for table in ("calendar", "inventory", "product", "sales", "store"):
        files.write_csv(df, os.path.join(source, f"{table}_mid.csv"))
    landing_dir = os.path.join(scratch_dir, "landing", "data")
    paths = files.copy_mid_snapshots(spark, source, landing_dir, dt.date(2024, 2, 10))
    assert sorted(os.path.basename(p) for p in paths.values()) == [
        "calendar_2024-02-10.csv", "inventory_2024-02-10.csv", "product_2024-02-10.csv",
        "sales_2024-02-10.csv", "store_2024-02-10.csv",
    ]
    back = files.read_csv_declared(spark, paths["product"], SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_line_breaks_in_text_survive_every_way_of_landing(spark, scratch_dir):
    """The product name is made up to hold what splits a careless reader's lines."""
    rows = [(1, 'Tea, "green"\nloose\r\n50 g', 2), (2, "plain", 3)]
    product = spark.createDataFrame(rows, "prod_key int, prod_name string, pack int").coalesce(1)
    files.write_csv(product, os.path.join(scratch_dir, "product_mid.csv"))
    landed = files.copy_mid_snapshots(spark, scratch_dir, scratch_dir, dt.date(2025, 7, 2), tables=("product",))["product"]
    inferred = files.read_csv_infer(spark, landed, multi_line=True)
    assert inferred.dtypes == product.dtypes and sorted(map(tuple, inferred.collect())) == rows
    report = files.csv_schema_report(spark, {"product": landed}).collect()
    assert len(report) == 3
    assert sorted(map(tuple, files.read_csv_declared(spark, landed, product.schema, multi_line=True).collect())) == rows
