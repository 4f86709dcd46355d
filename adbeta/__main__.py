"""Command line: run a report or job over a folder of tables.

    python -m adbeta list
    python -m adbeta run hourly_performance --data /data/tables --out /data/out/hourly
    python -m adbeta run site_beta_estimation --data /data/tables --as-of 2024-03-28 --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adbeta.config import as_date
from adbeta.plans import defaults
from adbeta.plans.catalog import runnables
from adbeta.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adbeta")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list runnable reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--keep", help="folder where a job keeps its tables from one run to the next")
    run.add_argument("--as-of", help="run date, YYYY-MM-DD")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    table = runnables()
    if args.command == "list":
        for name, fn in table.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    if args.name not in table:
        parser.error(f"unknown name {args.name!r}; see 'list'")
    fn = table[args.name]
    params = {}
    if args.as_of and "settings" in inspect.signature(fn).parameters:
        params["settings"] = defaults.SETTINGS.with_(as_of=as_date(args.as_of))
    if args.keep:
        if "folder" not in inspect.signature(fn).parameters:
            parser.error(f"{args.name} keeps no tables")
        params["folder"] = args.keep
    spark = build_session(args.master, f"adbeta-{args.name}")
    result = fn(spark, args.data, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
