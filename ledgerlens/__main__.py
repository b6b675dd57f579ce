"""Run one job from the command line: ``python -m ledgerlens <job> <source_dir> [--show N]``.

The job's result is computed in full; with ``--show`` its first rows are printed, otherwise
the row count is.  ``python -m ledgerlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerlens import jobs
from ledgerlens.session import configure


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "warehouse")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return
    if args.job not in _job_names() or not args.source_dir:
        parser.error("give a job name (see --list) and the folder of raw sources")
    spark = configure(SparkSession.builder.appName(f"ledgerlens {args.job}")).getOrCreate()
    df = getattr(jobs, args.job)(spark, args.source_dir)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
