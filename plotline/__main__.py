"""Run one job over a folder of register tables.

    python -m plotline JOB TABLES_DIR [--output PATH] [--show N] [--master URL]

The job's result is written as Parquet to --output, or its first rows are
printed with --show. Jobs that publish tables (merges, enrichment, refresh)
write them under the session's spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from plotline import jobs
from plotline.session import build_session


def job_names() -> list[str]:
    """Names of the runnable jobs."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "table"
    )


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or print its result."""
    listing = "\n".join(f"  {n:34s} {(inspect.getdoc(getattr(jobs, n)) or '').splitlines()[0]}" for n in job_names())
    parser = argparse.ArgumentParser(
        prog="python -m plotline",
        description=__doc__.splitlines()[0],
        epilog="jobs:\n" + listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=job_names(), metavar="JOB")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows of the result")
    parser.add_argument("--now", type=dt.datetime.fromisoformat, help="time stamp of the run (default: the current time)")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    job = getattr(jobs, args.job)
    stamped = {"now": args.now or dt.datetime.now()} if "now" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables_dir, **stamped)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
