"""Run one job from the command line.

    python -m feedmart <job> <tables folder> [output]

``<job>`` is a job name such as ``reddit_engagement_summary`` or ``load_warehouse``; the result is
shown, or written as Parquet to ``output`` when given (a new folder; nothing is overwritten). Jobs that
load a warehouse take its folder as ``--warehouse``: ``load_landed <landed snapshots> --warehouse <folder>``
loads what has landed since its last run.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = (
    "star",
    "reports",
    "latest",
    "posts",
    "news",
    "coins",
    "quality",
    "ingest",
    "warehouse",
    "graphs",
    "models",
)


SHOWN = 50


def find_job(name: str):
    for module in MODULES:
        jobs = importlib.import_module(f"feedmart.jobs.{module}")
        job = getattr(jobs, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="write the result here as Parquet")
    parser.add_argument("--warehouse", help="folder of the warehouse to load, for jobs that load one")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"feedmart-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables, **({"warehouse": args.warehouse} if args.warehouse else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(SHOWN, truncate=False)
        print(f"At most {SHOWN} rows are shown; name an output folder to get all of them.")


if __name__ == "__main__":
    main()
