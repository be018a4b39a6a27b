"""Run one report or job from the command line.

    python -m emotide label_frequencies /data/tables --show 20
    python -m emotide emotion_share_daily /data/tables --out /data/reports/share_daily
    python -m emotide csv_path_report /data/exports --out /data/reports/exports
    python -m emotide --list

The report is looked up by name among the ``(spark, folder)`` functions of
:mod:`emotide.plans` and :mod:`emotide.streaming`. Path reports read plain
files instead of tables, from a folder or a single file. With ``--out`` the result
is written as Parquet (overwriting), otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from emotide.plans import annotation_reports, jobs, path_reports, reports, tables
from emotide.streaming import feed_jobs

MODULES = (reports, jobs, path_reports, tables, annotation_reports, feed_jobs)


def available() -> dict:
    """Public functions of (spark, folder, ...) or (spark, path, ...) that return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] in (["spark", "folder"], ["spark", "path"]) and returns_frame:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m emotide", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files; for a path report, the file or folder to read")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the available names")
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.report:
        print("\n".join(sorted(names)))
        return 0
    if args.report not in names or not args.folder:
        parser.error(f"unknown report {args.report!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"emotide {args.report}").getOrCreate()
    result = names[args.report](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
