"""Command line: run one job against a folder of input tables.

    python -m recfeed list
    python -m recfeed load /data/arrived/2019-01-24 /data/exports/2019-01-24
    python -m recfeed run latest_product_per_user /data/exports/2019-01-24 --output /data/recfeed --show 20

``load`` turns raw text exports into the input tables that the jobs read.
``run`` builds a session with ``recfeed.session.build_session`` (unless one
is active), sets the output root, runs the job and prints the number of
rows of its result, plus the first rows when ``--show`` is given.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from recfeed.plans import activity, alignment, candidates, catalog, cohorts, history, holdout, ingest, profiles, recommend, refresh, scoring, training, vectors
from recfeed.session import build_session
from recfeed.sources.exports import load_exports
from recfeed.sources.storage import OUTPUT_DIR_KEY
from recfeed.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job of the package by name."""
    modules = [ingest, catalog, history, cohorts, activity, alignment, holdout, profiles, candidates, training, vectors, recommend, refresh, scoring, streaming]
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_varnames[:2] == ("spark", "folder") and returns in ("DataFrame", DataFrame):
                    found[name] = fn
    return found


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recfeed", description="Run recommender data preparation jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    load = sub.add_parser("load", help="turn raw text exports into input tables")
    load.add_argument("exports", help="folder with a folder of text files per table: order_export, product_export, user_labels")
    load.add_argument("folder", help="folder for the input tables")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the input tables, one Parquet dataset per table")
    run.add_argument("--output", help="output root (session setting recfeed.output.dir)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.command == "load":
        spark = SparkSession.getActiveSession() or build_session(app_name="recfeed-load")
        for name, table in load_exports(spark, args.exports, args.folder).items():
            print(f"{name}: {table.count()} rows")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'recfeed list'")
    spark = SparkSession.getActiveSession() or build_session(app_name=f"recfeed-{args.job}")
    if args.output:
        spark.conf.set(OUTPUT_DIR_KEY, args.output)
    result = available[args.job](spark, args.folder)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0
