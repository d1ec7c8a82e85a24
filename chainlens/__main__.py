"""Run one chainlens job from the command line.

    python -m chainlens <job> <landing folder> [--output PATH] [--show N] [--master URL]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet (for ``report_suite``, every report as its own table
under the output folder).  ``python -m chainlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from chainlens.plans import jobs
from chainlens.session import tune

_HELPERS = {"raw_tables", "transactions_full"}


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items() if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_") and n not in _HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m chainlens", description="Run a chainlens job over a landing folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="landing folder with raw_blocks, raw_receipts, raw_logs and watchlist")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    already_running = SparkSession.getActiveSession() is not None
    builder = SparkSession.builder.appName(f"chainlens-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = tune(builder.getOrCreate())
    if args.job == "report_suite" and args.output:
        # Every report as its own table under the output folder, plus the summary.
        from chainlens.plans import suite

        reports = suite.report_suite(jobs.raw_tables(spark, args.folder))
        suite.write_reports(reports, args.output)
        suite.report_rows(reports).write.mode("overwrite").parquet(f"{args.output.rstrip('/')}/_all")
    else:
        result = getattr(jobs, args.job)(spark, args.folder)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
