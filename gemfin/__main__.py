"""Run one job over a folder of landed tables and store its result as Parquet.

    python -m gemfin --list
    python -m gemfin grouped_dataset /data/landed /data/out/grouped
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gemfin import jobs
from gemfin.session import apply_settings


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gemfin", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to store the result (Parquet, replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(catalog.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in catalog or not args.tables or not args.output:
        parser.error("give a known job, a tables folder and an output path")
    spark = SparkSession.builder.appName(f"gemfin-{args.job}").getOrCreate()
    apply_settings(spark)
    catalog[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
