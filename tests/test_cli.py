"""The command-line entry point."""

from __future__ import annotations

import os

from shelfwise.__main__ import job_names, main


def test_jobs_are_offered():
    names = job_names()
    assert "weekly_fact" in names and "warehouse_build" in names
    assert "default_run_date" not in names


def test_a_job_writes_its_result(spark, scratch_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(scratch_dir, "fact")
    main(["weekly_fact", data_dir, "--output", out])
    assert spark.read.parquet(out).columns[:3] == ["yr_wk_num", "prod_key", "store_key"]
