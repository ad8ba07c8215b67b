"""Every job that has cross-check SQL returns what that SQL returns, on DuckDB.

Run on the regular tables and on the odd copy, which carries NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs
from shelfwise.plans.sql import job_sql, jobs_with_sql
from tests.compare import assert_same_rows, duckdb_rows

ORDERED = {"report_monthly", "store_state_codes", "fact_preview"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, job_sql(name))
    assert_same_rows(df, cols, rows, ordered=name in ORDERED)
