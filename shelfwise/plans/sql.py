"""Cross-check SQL for the jobs, one file per job in ``plans/sql/``.

Each file is a single query over the source tables by their names (``pos_sales``,
``inventory_snapshot``, ...), written independently of the DataFrame code in DuckDB's
SQL dialect, so an engine other than Spark states what each job must return. The
tests compare every job that has one with its SQL.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The cross-check SQL of job ``name``."""
    return resources.files("shelfwise.plans").joinpath("sql", f"{name}.sql").read_text()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have cross-check SQL."""
    folder = resources.files("shelfwise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
