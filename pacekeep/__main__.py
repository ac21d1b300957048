"""Run one job from the command line, e.g. under ``spark-submit``.

    spark-submit -m pacekeep training_load_daily /data/exports --out /data/marts/training_load_daily
    python -m pacekeep --list

The job's result is written as Parquet to ``--out`` (or its row count is
printed when no output folder is given).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pacekeep.plans import builds, incremental, insights, queries


def jobs() -> dict:
    """Every job taking ``(spark, root)``, by name."""
    found = {}
    for module in (queries, builds, incremental, insights):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pacekeep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("root", nargs="?", help="folder holding the raw export tables")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.root:
        parser.error(f"unknown job or missing root: {args.job!r}")
    spark = SparkSession.builder.appName(f"pacekeep-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
