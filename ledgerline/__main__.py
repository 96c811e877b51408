"""Run one job from the command line.

    python -m ledgerline --list
    python -m ledgerline top_markets_per_region /data/sales --out /data/reports/top_markets
    python -m ledgerline forecast_accuracy /data/sales --show 20

Without ``--out`` or ``--show`` the job runs to completion and its rows are
counted. The session comes from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from ledgerline.plans import jobs

PREFIX = "run_"


def available_jobs() -> dict[str, object]:
    return {name[len(PREFIX):]: fn for name, fn in vars(jobs).items() if name.startswith(PREFIX) and callable(fn)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description="Run a report or load job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. top_markets_per_region")
    parser.add_argument("root", nargs="?", help="folder holding {table}.parquet for the nine base tables")
    parser.add_argument("--out", help="write the result as Parquet to this path, which must not exist yet")
    parser.add_argument("--show", type=int, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--scale", action="store_true", help="apply the large-input session settings first")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not args.job or not args.root:
        parser.error("a job name and a tables folder are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from ledgerline.session import apply_settings
    from ledgerline.sources.tables import write_table

    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    if args.scale:
        apply_settings(spark)
    result = registry[args.job](spark, args.root)
    if args.out:
        write_table(result, args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
