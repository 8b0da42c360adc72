"""Run one job from the command line.

    python -m betlake JOB INPUT_DIR [--output PATH] [--master local[8]]
    spark-submit --py-files betlake.zip betlake/__main__.py JOB INPUT_DIR --output s3://...

Prints the job's row count; with ``--output`` the result is also written as
parquet.  ``python -m betlake --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from betlake.jobs import account_jobs, feed_jobs, io_jobs, placement_jobs, risk_jobs, store_jobs, wide_jobs
from betlake.session import build_session

_MODULES = [feed_jobs, store_jobs, wide_jobs, io_jobs, account_jobs, risk_jobs, placement_jobs]
_HELPERS = {"store_url", "warehouse_url", "upsert_contracts", "store_wide"}


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, root)."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in _HELPERS:
                if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="betlake", description="Run one betting-exchange job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input_dir", nargs="?")
    parser.add_argument("--output", help="write the result as parquet to this folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; spark-submit sets it otherwise")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {(jobs[name].__doc__ or '').strip().splitlines()[0] if jobs[name].__doc__ else ''}")
        return
    if args.job not in jobs or not args.input_dir:
        parser.error(f"unknown job {args.job!r} or missing input folder; see --list")
    spark = build_session(args.master) if args.master else build_session(None, shuffle_partitions=None)
    result = jobs[args.job](spark, args.input_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
