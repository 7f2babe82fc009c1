"""Command-line runner: ``python -m vitrine QUERY --source DIR``.

Runs one query of ``vitrine.jobs`` over a folder of source tables and shows
its first rows, or writes the whole result as Parquet with ``--output``.
``python -m vitrine --list`` prints the available queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitrine import jobs


def available() -> dict[str, str]:
    """Query name → first line of its description."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name == "store_for":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query to run (see --list)")
    parser.add_argument("--source", help="folder holding the nine <table>.parquet source tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)

    queries = available()
    if args.list or not args.query:
        for name, doc in sorted(queries.items()):
            print(f"{name:38s} {doc}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")
    if not args.source:
        parser.error("--source is required")

    from vitrine.session import build_session

    spark = build_session(app_name=f"vitrine-{args.query}", master=args.master)
    result = getattr(jobs, args.query)(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
