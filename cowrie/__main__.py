"""Command line: build or refresh the star schema.

    python -m cowrie build --raw <landing folder> --warehouse <warehouse folder>
        [--full-refresh] [--as-of YYYY-MM-DD] [--lookback-days N] [--strict]

Prints the row count of each table after the run.  With ``--strict``, values that
can't be converted stop their table's load, and the exit code is 1.  The Spark session comes
from the environment (spark-submit or a local default).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from cowrie.jobs import AS_OF
from cowrie.plans.star import StarBuilder
from cowrie.sources.tables import TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cowrie")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="build the dimension and the four facts")
    build.add_argument("--raw", required=True, help="folder holding the raw landing tables")
    build.add_argument("--warehouse", required=True, help="folder of the versioned star tables")
    build.add_argument("--full-refresh", action="store_true", help="rebuild every fact from scratch")
    build.add_argument("--as-of", default=AS_OF, help="reference day for ages")
    build.add_argument("--lookback-days", type=int, default=None, help="re-read rows this far before the mark")
    build.add_argument("--strict", action="store_true", help="don't load tables with values that can't be converted")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("cowrie-build").getOrCreate()
    builder = StarBuilder(spark, args.raw, TableStore(spark, args.warehouse), as_of=args.as_of)
    lookback = dt.timedelta(days=args.lookback_days) if args.lookback_days else None
    actions = builder.run(full_refresh=args.full_refresh, lookback=lookback, strict=args.strict)
    for table, action in actions.items():
        print(f"{table}: {action}")
    for error in builder.stopped.values():
        print(error)
    builder.row_counts().show(truncate=False)
    return 1 if builder.stopped else 0


if __name__ == "__main__":
    raise SystemExit(main())
