"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m riverbed list
    python -m riverbed run click_sessions /data/tables /data/out/click_sessions [--format parquet]

Under ``spark-submit`` the session comes from the submit options; jobs that
keep streaming state or cut lineage need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riverbed.plans import history, keyed, record_streams, records, streams, text, user_code, windows

MODULES = (text, keyed, records, history, windows, user_code, streams, record_streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job over stored tables, by name (the function name without ``_query``)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_query") and fn.__module__ == module.__name__:
                found[name.removesuffix("_query")] = fn
    return dict(sorted(found.items()))


def describe(name: str, fn: Callable) -> str:
    """First docstring line of the job, or of the builder of the same name."""
    module = sys.modules[fn.__module__]
    for candidate in (fn, getattr(module, name, None), getattr(module, f"{name}_job", None)):
        doc = inspect.getdoc(candidate) if candidate is not None else None
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riverbed", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name}\t{describe(name, fn)}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"riverbed-{args.job}").getOrCreate()
    available[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
