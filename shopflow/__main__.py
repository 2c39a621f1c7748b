"""Command line: run one report over a tables folder and show it or write it as Parquet.

    python -m shopflow list
    python -m shopflow report total_sales_per_location s3a://bucket/retail --show 20
    python -m shopflow report star_schema_load /data/retail --out /data/out/facts

Reports are the ``(spark, tables_dir)`` functions of the ``shopflow.plans`` modules.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopflow.plans import (
    erasure,
    intake_reports,
    posting,
    sales_reports,
    sentiment_reports,
    stream_reports,
    topic_reports,
    warehouse_reports,
)
from shopflow.session import build_session

MODULES = (intake_reports, sales_reports, topic_reports, stream_reports, sentiment_reports, warehouse_reports, posting, erasure)


def reports() -> dict:
    """Functions of the plans modules taking (spark, tables_dir) and returning a DataFrame."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports")
    run = sub.add_parser("report", help="run one report")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(reports()):
            print(name)
        return 0
    fn = reports().get(args.name)
    if fn is None:
        print(f"unknown report {args.name!r}; see 'python -m shopflow list'", file=sys.stderr)
        return 2
    spark = build_session(f"shopflow-{args.name}", master=args.master)
    df = fn(spark, args.tables_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
