"""Run a job from the command line, for example under ``spark-submit``.

    python -m shelfwise weekly_fact /data/retail --output /warehouse/exports/fact
    python -m shelfwise warehouse_build /data/retail --out-root /warehouse --run-date 2025-12-30
    python -m shelfwise daily_run --landing-root s3a://landing/ --out-root /warehouse --run-date 2025-12-30

The first form runs any job of ``shelfwise.plans.jobs`` over a folder of tables and
writes its result as Parquet (or shows its first rows). ``daily_run`` is the gated
warehouse run over a landing folder of dated CSV files; if files are missing, it names them
and exits with status 1.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from shelfwise.plans import jobs, warehouse


def job_names() -> list[str]:
    """Jobs that take a session and a data folder."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names() + ["daily_run"])
    parser.add_argument("data_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, help="batch date, YYYY-MM-DD")
    parser.add_argument("--out-root", help="folder for published tables")
    parser.add_argument("--database", default=jobs.DEFAULT_DATABASE, help="catalog database")
    parser.add_argument("--landing-root", help="landing folder for daily_run")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfwise-{args.job}").getOrCreate()
    if args.job == "daily_run":
        if not (args.landing_root and args.out_root and args.run_date):
            parser.error("daily_run needs --landing-root, --out-root and --run-date")
        try:
            result = warehouse.build_warehouse_from_landing(
                spark, args.landing_root, args.run_date, args.out_root, args.database)
        except warehouse.IncompleteBatch as problem:
            raise SystemExit(str(problem)) from None
    else:
        if not args.data_dir:
            parser.error(f"{args.job} needs the data folder")
        fn = getattr(jobs, args.job)
        params = inspect.signature(fn).parameters
        options = {"run_date": args.run_date, "out_root": args.out_root}
        kwargs = {k: v for k, v in options.items() if k in params and v is not None}
        if "database" in params:
            kwargs["database"] = args.database
        result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
