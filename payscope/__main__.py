"""Run one report as a batch job.

    spark-submit --py-files payscope.zip payscope/__main__.py merchant_watchlist \\
        --folder /data/tables --out /data/reports/merchant_watchlist --as-of 2025-11-30

Without ``--out`` the first rows are printed. Report names are the public
functions of :mod:`payscope.plans.jobs`; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from payscope.plans import jobs
from payscope.session import build_session


def reports() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = reports()
    parser = argparse.ArgumentParser(prog="payscope", description="Run one payment report.")
    parser.add_argument("report", nargs="?", choices=sorted(available))
    parser.add_argument("--folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the report here as Parquet (default: print rows)")
    parser.add_argument("--as-of", help="reporting day, yyyy-MM-dd")
    parser.add_argument("--month", help="reporting month, yyyy-MM")
    parser.add_argument("--mode", default="overwrite", help="write mode for --out")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if not args.folder:
        parser.error("--folder is required")
    fn = available[args.report]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.month and "month" in params:
        kwargs["month"] = args.month
    spark = build_session(app_name=f"payscope-{args.report}")
    df = fn(spark, args.folder, **kwargs)
    if args.out:
        df.write.mode(args.mode).parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
