"""Run one job over a folder of stored tables from the command line.

    python -m tabflow list
    python -m tabflow <job> <tables_dir> [--inbox <folder>] [--out <folder>] [--show <rows>]

A job is any function of (spark, tables_dir) in ``tabflow.plans``; with ``--out`` its
result is written as Parquet, otherwise the first rows are shown. Stream jobs read the
feed files below ``--inbox``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from tabflow.plans import feed, learning, profiling, records, sampling, streams, students

MODULES = (records, students, profiling, sampling, feed, learning, streams)


def jobs() -> dict:
    """Public functions of the plan modules taking (spark, tables_dir) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--inbox", help="folder of delivered feed files, for stream jobs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see 'list'")
    from tabflow.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    job = available[args.job]
    inbox = [args.inbox] if "inbox" in inspect.signature(job).parameters else []
    if inbox == [None]:
        parser.error(f"{args.job} needs --inbox")
    result = job(spark, args.tables_dir, *inbox)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
