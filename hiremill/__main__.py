"""Command line: run one job over a folder of tables.

    python -m hiremill list
    python -m hiremill run hires_by_quarter --tables /data/hiring --year 2021
    python -m hiremill run ingest_batches --tables /data/hiring --out /data/out/statuses

``--tables`` holds the tables as ``<name>.parquet``. Without ``--out`` the
result is shown (up to ``--rows`` rows); with it, the result is written as
Parquet. Jobs that write tables (imports, ingests, restores) write them under
``spark.checkpoint.dir``, read from the session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hiremill.plans import audits, backup, exports, forecast, imports, ingest, migration, reports, resubmit, yearly
from hiremill.session import build_session
from hiremill.streaming import ingest_stream

MODULES = (reports, yearly, audits, imports, exports, ingest, backup, migration, resubmit, forecast, ingest_stream)


def jobs() -> dict:
    """Every ``run_<name>(spark, folder)`` job of the library, by name."""
    found = {}
    for module in MODULES:
        for attr, fn in vars(module).items():
            if attr.startswith("run_") and callable(fn):
                found[attr[4:]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hiremill")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--year", type=int, help="report year, for jobs that take one")
    run.add_argument("--collation", help="sort collation, for jobs that take one (for example UNICODE_CI)")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn = registry[args.job]
    spark = build_session(args.master)
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.year is not None and "year" in params:
        kwargs["year"] = args.year
    if args.collation and "collation" in params:
        kwargs["collation"] = args.collation
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
