"""Command line: run one job over a folder of feed tables.

    python -m conformer JOB FOLDER [--output PATH] [--format parquet|csv|json] [--show N]

The job's result is written to ``--output`` (overwritten) or, without it,
its first ``--show`` rows are printed.  ``python -m conformer --list`` names
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from conformer.jobs import audits, batches, feeds, load, lookups, tables


def _jobs() -> dict:
    found = {}
    for module in (load, audits, lookups, feeds, tables, batches):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m conformer", description="Run a conformer job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"conformer-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
