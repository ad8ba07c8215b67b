"""The landing-area rules on a listing that the test builds, odd objects included."""

from __future__ import annotations

import datetime as dt
import os

from shelfwise.sources import landing

D1 = dt.date(2024, 2, 10)
D0 = dt.date(2024, 2, 9)

# A made-up object listing: (key, size).
LISTING = [
    ("data/", 0),
    ("data/README.txt", 812),
    ("data/calendar_2024-02-10.csv", 900),
    ("data/inventory_2024-02-10.csv", 0),                # empty upload: not landed
    ("data/inventory_2024-02-10.csv.tmp", 500),          # temporary name: not landed
    ("data/product_2024-02-10.csv", 100),
    ("data/sales_2024-02-10.csv/_SUCCESS", 0),           # folder of parts
    ("data/sales_2024-02-10.csv/part-00000-a.csv", 400),
    ("data/Store_2024-02-10.csv", 77),                   # wrong case: not landed
    ("data/archive/store_2024-02-10.csv", 77),           # archived: not landed
    ("data/store_2024-02-09.csv", 77),                   # another day never fills a gap
    ("data/calendar_2024-02-07.csv", 1),
    ("data/calendar_mid.csv", 5),
]


def _listing(spark):
    return spark.createDataFrame(LISTING, "object_key string, size_bytes bigint")


def test_landed_names(spark):
    names = {r["file_name"] for r in landing.landed_names(_listing(spark)).collect()}
    assert names == {
        "README.txt", "calendar_2024-02-10.csv", "inventory_2024-02-10.csv.tmp", "product_2024-02-10.csv",
        "sales_2024-02-10.csv", "Store_2024-02-10.csv", "archive", "store_2024-02-09.csv",
        "calendar_2024-02-07.csv", "calendar_mid.csv",
    }


def test_missing_files_and_gate(spark):
    listing = _listing(spark)
    missing = sorted(r["file_name"] for r in landing.batch_missing_files(listing, D1).collect())
    assert missing == ["inventory_2024-02-10.csv", "store_2024-02-10.csv"]
    assert not landing.is_batch_complete(listing, D1)


def test_manifest(spark):
    rows = landing.batch_manifest(_listing(spark), D1, "s3://bucket/landing/").collect()
    got = sorted((r["table_name"], r["file_name"], r["uri"]) for r in rows)
    assert got == [
        ("calendar", "calendar_2024-02-10.csv", "s3://bucket/landing/data/calendar_2024-02-10.csv"),
        ("product", "product_2024-02-10.csv", "s3://bucket/landing/data/product_2024-02-10.csv"),
        ("sales", "sales_2024-02-10.csv", "s3://bucket/landing/data/sales_2024-02-10.csv"),
    ]


def test_gate_history_covers_every_day(spark):
    rows = {r["run_date"]: r for r in landing.batch_gate_history(_listing(spark)).collect()}
    assert sorted(rows) == [dt.date(2024, 2, 7) + dt.timedelta(days=i) for i in range(4)]
    assert rows[dt.date(2024, 2, 8)]["n_landed"] == 0
    assert len(rows[dt.date(2024, 2, 8)]["missing_files"]) == 5
    assert rows[D0]["n_landed"] == 1
    assert rows[D1]["missing_files"] == ["inventory_2024-02-10.csv", "store_2024-02-10.csv"]
    assert not any(r["complete"] for r in rows.values())
    assert landing.latest_batch_date(_listing(spark)) == D1


def test_complete_batch(spark):
    extra = [(f"data/{t}_2024-02-09.csv", 10) for t in landing.REQUIRED_TABLES]
    listing = spark.createDataFrame(LISTING + extra, "object_key string, size_bytes bigint")
    assert landing.is_batch_complete(listing, D0)
    history = {r["run_date"]: r for r in landing.batch_gate_history(listing).collect()}
    assert history[D0]["complete"] and history[D0]["missing_files"] == []


def test_listing_a_real_folder(spark, scratch_dir):
    for rel, body in [("data/sales_2024-02-10.csv/part-0.csv", b"a,b\n1,2\n"), ("data/store_2024-02-10.csv", b"x\n")]:
        path = os.path.join(scratch_dir, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body)
    listing = landing.list_landing_objects(spark, scratch_dir)
    keys = sorted((r["object_key"], r["size_bytes"]) for r in listing.collect())
    assert keys == [("data/sales_2024-02-10.csv/part-0.csv", 8), ("data/store_2024-02-10.csv", 2)]
    names = {r["file_name"] for r in landing.landed_names(listing).collect()}
    assert names == {"sales_2024-02-10.csv", "store_2024-02-10.csv"}
