"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = (
    "pos_sales", "inventory_snapshot", "biz_calendar", "product_master", "store_master", "landing_files",
    "receipt_lines", "product_snapshots",
)


def duckdb_rows(data_dir: str, sql: str):
    """Run SQL on DuckDB with every source table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered: bool = False):
    """Same column names and the same rows (as a multiset unless ``ordered``)."""
    assert spark_df.columns == list(expected_cols), (spark_df.columns, expected_cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected_rows)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
