"""Run one named query from the command line.

    python -m footfall QUERY DATA_FOLDER [--show N] [--out FOLDER]

Prints the first N rows (20 by default), or writes the whole result as
Parquet to a new folder with ``--out``. ``--list`` prints the query names.
Spark settings come from the usual places (spark-submit, spark-defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from footfall.catalog import QUERIES
from footfall.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the named query and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m footfall", description="Run a footfall query.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data", nargs="?", help="folder holding business_lines, review_feed and weather_lines")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(QUERIES)))
        return 0
    if args.query not in QUERIES or not args.data:
        parser.error("give a query name (see --list) and a data folder")
    builder = SparkSession.builder.appName(f"footfall {args.query}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = QUERIES[args.query](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
