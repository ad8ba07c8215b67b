"""The completeness gate on random listings, against the rules applied in plain Python.

The listings are made up for the test from a small grammar of keys: plain files,
folders of parts with _SUCCESS markers, archived copies, wrong-case and temporary
names, other dates, and empty objects.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.sources import landing

DATES = [dt.date(2024, 2, 8), dt.date(2024, 2, 10)]
TABLES = list(landing.REQUIRED_TABLES) + ["Sales", "returns"]


@st.composite
def object_key(draw):
    table = draw(st.sampled_from(TABLES))
    day = draw(st.sampled_from(DATES))
    name = f"{table}_{day.isoformat()}.csv"
    shape = draw(st.sampled_from(["file", "part", "success", "tmp", "archive", "nested_prefix"]))
    key = {
        "file": f"data/{name}",
        "part": f"data/{name}/part-00000.csv",
        "success": f"data/{name}/_SUCCESS",
        "tmp": f"data/{name}.tmp",
        "archive": f"data/archive/{name}",
        "nested_prefix": f"raw/data/{name}",
    }[shape]
    return key, draw(st.sampled_from([0, 0, 17, 4096]))


def expected_missing(listing, day):
    landed = set()
    for key, size in listing:
        if size > 0 and key.startswith("data/"):
            segment = key[len("data/"):].split("/", 1)[0]
            if segment:
                landed.add(segment)
    required = [f"{t}_{day.isoformat()}.csv" for t in landing.REQUIRED_TABLES]
    return sorted(n for n in required if n not in landed)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(listing=st.lists(object_key(), min_size=1, max_size=30, unique_by=lambda kv: kv[0]))
def test_gate_equals_brute_force(spark, listing):
    df = spark.createDataFrame(listing, "object_key string, size_bytes bigint")
    for day in DATES:
        got = sorted(r["file_name"] for r in landing.batch_missing_files(df, day).collect())
        assert got == expected_missing(listing, day)
    history = {r["run_date"]: r for r in landing.batch_gate_history(df).collect()}
    for day, row in history.items():
        missing = expected_missing(listing, day)
        assert row["missing_files"] == missing
        assert row["n_landed"] == 5 - len(missing)
        assert row["complete"] == (not missing)
