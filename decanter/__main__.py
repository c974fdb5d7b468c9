"""Command line: run the batch jobs or a named query on a folder of tables.

    spark-submit decanter/__main__.py build  --tables DIR --out WAREHOUSE
    spark-submit decanter/__main__.py append --tables DIR --out WAREHOUSE
    spark-submit decanter/__main__.py query top_counties_by_spend --tables DIR [--out PATH]

``--tables`` holds the staged tables as ``<name>.parquet``. ``build`` writes
the six star-schema tables under ``--out``; ``append`` merges
``liquor_batch`` into the star schema already there. ``query`` prints the
result, or writes it as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from decanter.operators import cleanse as C
from decanter.plans import jobs as J
from decanter.plans import queries as Q
from decanter.sources.tables import read_table


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="decanter", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("build", "append"):
        c = sub.add_parser(name)
        c.add_argument("--tables", required=True)
        c.add_argument("--out", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--out")
    q.add_argument("--rows", type=int, default=20)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"decanter-{args.command}").getOrCreate()
    holidays = C.cleanse_holidays(read_table(spark, args.tables, "holiday_calendar"))
    weather = C.load_weather(read_table(spark, args.tables, "county_weather"))
    if args.command == "build":
        J.build_star_schema(spark, read_table(spark, args.tables, "liquor_lines"), holidays, weather, args.out).show()
    elif args.command == "append":
        J.append_weekly(spark, args.out, read_table(spark, args.tables, "liquor_batch"), holidays, weather).show()
    else:
        fn = getattr(Q, args.name, None)
        if fn is None or args.name.startswith("_"):
            print(f"unknown query {args.name!r}", file=sys.stderr)
            return 2
        df = fn(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
