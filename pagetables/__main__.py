"""Run one ready-made query over a folder of input tables and store its result.

    python -m pagetables list
    python -m pagetables run gift_table /data/crawl /data/out/gifts [--format parquet|csv] [--master local[8]]

Under ``spark-submit`` the session the submission provides is used (and configured); the
``--master`` option is only for local runs.  The output is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pagetables import queries
from pagetables.session import build_session, configure


def available() -> dict:
    """Query functions of :mod:`pagetables.queries` taking (spark, folder), by name."""
    out = {}
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pagetables", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query")
    run.add_argument("input", help="folder holding <table>.parquet")
    run.add_argument("output", help="where the result is written")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--master", default=None, help="local master for runs outside spark-submit")
    args = parser.parse_args(argv)

    funcs = available()
    if args.command == "list":
        for name, fn in sorted(funcs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.query not in funcs:
        parser.error(f"unknown query {args.query!r}; see 'python -m pagetables list'")
    active = SparkSession.getActiveSession()
    spark = configure(active) if active is not None and args.master is None else build_session(args.master or "local[*]")
    df = funcs[args.query](spark, args.input)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
