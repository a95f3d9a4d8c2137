"""Command line: list the jobs, or run one over a data folder.

    python -m vltava list
    python -m vltava run top_content_words /data/news --show 20
    python -m vltava run spend_per_customer /data/news --write /data/out/spend --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vltava.plans import commerce, corpus, events, feed, flights, graph, heroes, pages, ratings, texts

MODULES = (corpus, pages, feed, texts, ratings, commerce, heroes, graph, events, flights)


def jobs() -> dict:
    """Every documented public job: a function of ``(spark, data_dir, ...)`` defined in a plan module."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and inspect.getdoc(fn):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vltava")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--master", default=None)
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--write", default=None, help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m vltava list'", file=sys.stderr)
        return 2

    from vltava.session import build_session

    spark = build_session(f"vltava-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.write:
        result.write.format(args.format).save(args.write)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
