"""Publishing: the gated warehouse run, the catalog, and a run from a landing folder."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from shelfwise.operators.daily import daily_position
from shelfwise.operators.weekly import weekly_fact
from shelfwise.plans import warehouse
from shelfwise.sources import catalog, files
from shelfwise.sources.landing import REQUIRED_TABLES
from shelfwise.sources.tables import SHORT_NAMES, SOURCE_TABLES, read_tables
from tests.compare import assert_same_rows

RUN = dt.date(2024, 2, 10)


def _db():
    return "test_dw_" + uuid.uuid4().hex[:8]


def _complete_listing(spark, run_date=RUN, skip=()):
    rows = [(f"data/{t}_{run_date.isoformat()}.csv", 10) for t in REQUIRED_TABLES if t not in skip]
    return spark.createDataFrame(rows, "object_key string, size_bytes bigint")


def test_incomplete_batch_writes_nothing(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "wh")
    db = _db()
    result = warehouse.build_warehouse(spark, _complete_listing(spark, skip=("store",)),
                                       read_tables(spark, odd), RUN, out, db)
    assert result.count() == 0
    assert not os.path.exists(out)
    assert not spark.catalog.databaseExists(db)


def test_complete_batch_publishes_and_registers(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "wh")
    db = _db()
    tables = read_tables(spark, odd)
    expected = weekly_fact(daily_position(tables["pos_sales"], tables["inventory_snapshot"], tables["biz_calendar"]))
    want = [tuple(r) for r in expected.collect()]
    for _ in range(2):
        result = warehouse.build_warehouse(spark, _complete_listing(spark), tables, RUN, out, db)
        assert_same_rows(result, expected.columns, want)
    for published, source in warehouse.DIMENSION_TABLES.items():
        through_catalog = catalog.catalog_scan(spark, db, published)
        assert through_catalog.columns == tables[source].columns
        assert through_catalog.count() == tables[source].count()
    fact = catalog.table_location(spark, db, "fact")
    catalog.drop_database(spark, db)
    assert spark.read.parquet(fact).count() == len(want)


def test_a_stopped_run_leaves_the_published_tables(spark, scratch_dir, monkeypatch):
    tables = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), SOURCE_TABLES)
    out, db = os.path.join(scratch_dir, "wh"), _db()
    before = warehouse.publish_warehouse(spark, tables, out, db)
    write = warehouse.overwrite_parquet

    def fail_at_product(df, path):
        if path.endswith("/product"):
            raise OSError("disk full")
        return write(df, path)

    monkeypatch.setattr(warehouse, "overwrite_parquet", fail_at_product)
    with pytest.raises(OSError, match="disk full"):
        warehouse.publish_warehouse(spark, {k: df.limit(0) for k, df in tables.items()}, out, db)
    for name, path in before.items():
        spark.catalog.refreshTable(f"{db}.{name}")
        assert catalog.table_location(spark, db, name).endswith(path)
        assert catalog.catalog_scan(spark, db, name).count() > 0
    catalog.drop_database(spark, db)


def test_register_again_shows_new_files(spark, scratch_dir):
    db = _db()
    path = os.path.join(scratch_dir, "t")
    files.overwrite_parquet(spark.range(5), path)
    catalog.register_tables(spark, db, {"t": path}, os.path.join(scratch_dir, "db"))
    assert catalog.catalog_scan(spark, db, "t").count() == 5
    files.overwrite_parquet(spark.range(7), path)
    catalog.register_tables(spark, db, {"t": path})
    assert catalog.catalog_scan(spark, db, "t").count() == 7
    other = os.path.join(scratch_dir, "t2")
    files.overwrite_parquet(spark.range(2).selectExpr("id", "'x' AS label"), other)
    catalog.register_tables(spark, db, {"t": other})
    assert catalog.catalog_scan(spark, db, "t").columns == ["id", "label"]
    catalog.drop_database(spark, db)
    assert not spark.catalog.databaseExists(db)
    assert spark.read.parquet(other).count() == 2


def test_run_from_a_landing_folder(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    landing_root = os.path.join(scratch_dir, "landing")
    files.stage_dated_csv(tables, os.path.join(landing_root, "data"), RUN, SHORT_NAMES)
    db = _db()
    result = warehouse.build_warehouse_from_landing(spark, landing_root, RUN, os.path.join(scratch_dir, "wh"), db)
    expected = weekly_fact(daily_position(tables["pos_sales"], tables["inventory_snapshot"], tables["biz_calendar"]))
    assert_same_rows(result, expected.columns, [tuple(r) for r in expected.collect()])
    with pytest.raises(warehouse.IncompleteBatch, match="calendar_.*inventory_.*product_.*sales_.*store_"):
        warehouse.build_warehouse_from_landing(
            spark, landing_root, RUN + dt.timedelta(days=1), os.path.join(scratch_dir, "wh2"), _db())
    assert not os.path.exists(os.path.join(scratch_dir, "wh2"))
    catalog.drop_database(spark, db)



def test_declared_schemas_match_the_tables(spark, sf001):
    from shelfwise.sources.schemas import source_schemas

    for name, schema in source_schemas().items():
        found = read_tables(spark, sf001, (name,))[name].schema
        assert [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_week_partitioned_fact_is_refreshed_in_place(spark, odd, scratch_dir):
    from pyspark.sql import functions as F

    tables = read_tables(spark, odd)
    lines = tables["pos_sales"]
    cutoff = lines.agg(F.percentile_approx(F.unix_micros("load_ts"), 0.85).alias("m")).first()["m"]
    early = {**tables, "pos_sales": lines.filter(F.unix_micros("load_ts") < cutoff)}
    late = lines.filter(F.unix_micros("load_ts") >= cutoff)
    out, db = os.path.join(scratch_dir, "wh"), _db()
    warehouse.publish_warehouse(spark, early, out, db, partition_fact_by_week=True)
    before = catalog.catalog_scan(spark, db, "fact").count()
    assert before == weekly_fact(daily_position(early["pos_sales"], tables["inventory_snapshot"],
                                                tables["biz_calendar"])).count()
    weeks = warehouse.refresh_late_lines(spark, db, late, tables)
    assert weeks
    expected = weekly_fact(daily_position(lines, tables["inventory_snapshot"], tables["biz_calendar"]))
    got = catalog.catalog_scan(spark, db, "fact").select(*expected.columns)
    assert_same_rows(got, expected.columns, [tuple(r) for r in expected.collect()])
    catalog.drop_database(spark, db)


def test_refreshing_a_partitioned_table_keeps_it(spark, scratch_dir):
    """New partitions appear and the table is never dropped, so its properties stay."""
    path, database = os.path.join(scratch_dir, "fact"), "refresh_db"
    rows = spark.range(6).selectExpr("id", "id % 3 as week")
    rows.where("week < 2").write.partitionBy("week").parquet(path)
    catalog.register_tables(spark, database, {"fact": path}, os.path.join(scratch_dir, "db"))
    spark.sql(f"ALTER TABLE {database}.fact SET TBLPROPERTIES ('owner_note' = 'kept')")
    rows.where("week = 2").write.mode("append").partitionBy("week").parquet(path)
    catalog.register_table(spark, database, "fact", path)
    assert catalog.catalog_scan(spark, database, "fact").count() == 6
    assert "kept" in spark.sql(f"SHOW TBLPROPERTIES {database}.fact ('owner_note')").first()[1]
    catalog.drop_database(spark, database)
