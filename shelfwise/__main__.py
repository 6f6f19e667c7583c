"""Command line: run one job over a folder of raw tables and write its result as Parquet.

    python -m shelfwise list
    python -m shelfwise fct_supplier_performance --raw /data/raw --out /data/out/perf
    python -m shelfwise star_schema_build --raw /data/raw --root /data/star

Jobs that keep state (histories, marts) take ``--root``; otherwise they
write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfwise import jobs
from shelfwise.session import build_session


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("--raw", help="folder holding raw_<entity>.parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet (default: show it)")
    parser.add_argument("--root", help="state folder for jobs that keep histories or marts")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    available = _jobs()
    if args.job == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.raw:
        parser.error(f"unknown job {args.job!r} or missing --raw; try 'list'")
    fn = available[args.job]
    spark = build_session(f"shelfwise-{args.job}", args.master)
    kwargs = {"root": args.root} if args.root and "root" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.raw, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
