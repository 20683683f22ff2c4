"""Run one query from the command line.

    python -m cleanload QUERY ROOT [--out PATH] [--show N] [--work DIR]

``ROOT`` holds the tables as ``<name>.parquet``.  With ``--out`` the result
is written there as Parquet; otherwise the first ``N`` rows are shown.
Loads and feed jobs keep their target and progress in ``DIR`` if it is given, so
the next call goes on from there.  ``python -m cleanload --list`` prints the query
names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .catalog import QUERIES


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cleanload")
    parser.add_argument("query", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--work")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return
    if args.query not in QUERIES or not args.root:
        parser.error(f"unknown query or missing ROOT: {args.query}")
    spark = SparkSession.builder.appName(f"cleanload-{args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.root, **({"work_dir": args.work} if args.work else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
