"""Run a job from the command line.

    python -m strata list
    python -m strata run city_totals /data/brewery --show 20
    python -m strata run daily_refresh_run /data/brewery --out /lake/reports/gold
    python -m strata explain change_feed_keyed /data/brewery

Under spark-submit the session takes its settings from the submit command
(set ``spark.checkpoint.dir`` to a shared folder on a cluster).  ``--out``
writes the result as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from strata.plans import analytics, audits, backfill, changes, enrich, guard, ingest, refresh, repair, reports
from strata.streaming import jobs as streams
from strata.streaming import places

MODULES = [reports, audits, changes, ingest, refresh, backfill, guard, repair, analytics, enrich, streams, places]


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, data_dir, ...)."""
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    plan = sub.add_parser(
        "explain", help="print a job's physical plan (scans, filters, exchanges); storing jobs still write"
    )
    plan.add_argument("job")
    plan.add_argument("data_dir")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m strata list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.command == "explain":
        result.explain("formatted")
        return 0
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
