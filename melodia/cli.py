"""Run one catalog job from the command line.

    spark-submit melodia/cli.py JOB TABLES_FOLDER [OUTPUT_FOLDER]

JOB is a function name of :mod:`melodia.jobs` (``song_popularity_rank``,
``integrity_report``, ...).  With OUTPUT_FOLDER the result is written there as
Parquet (the folder must not exist); without it the first rows are printed.
``python -m melodia.cli --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from melodia import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "path"]
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Run one music-catalog job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables:
        parser.error("the tables folder is required")

    from pyspark.sql import SparkSession

    from melodia import jobs
    from melodia.session import recommended_conf

    builder = SparkSession.builder.appName(f"melodia-{args.job}")
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
