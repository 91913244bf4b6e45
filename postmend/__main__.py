"""Run one query or job from the command line.

    python -m postmend select_rule_payments --tables /data/payments --show 20
    python -m postmend repost_payments --tables /data/payments --output /data/out/results

The query is looked up by name among the plan modules; it runs on the active
session (``spark-submit`` provides one) or on a local one, and its result is
shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from postmend.plans import audits, configured, jobs, replay, reports, selection, streams

PLAN_MODULES = (selection, configured, jobs, replay, reports, audits, streams)


def find_query(name: str):
    """The function of a session and a table folder called ``name``."""
    for module in PLAN_MODULES:
        for candidate in (name, f"{name}_query"):
            fn = getattr(module, candidate, None)
            if callable(fn) and getattr(fn, "__code__", None) and fn.__code__.co_varnames[:2] == ("spark", "folder"):
                return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postmend", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="name of the query or job, e.g. stage_repost_requests")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession()
    if spark is None:
        from postmend.session import local_session

        spark = local_session()
    result = find_query(args.query)(spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
