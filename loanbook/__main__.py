"""Command line: run the cleaning job, export the reports or show any query.

    python -m loanbook clean  RAW_FOLDER OUT_FOLDER
    python -m loanbook report RAW_FOLDER OUT_FOLDER
    python -m loanbook query  RAW_FOLDER NAME [--rows N]

Run it with spark-submit on a cluster; the session's spark.checkpoint.dir must
name a shared folder for queries that write tables.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from loanbook import queries
from loanbook.plans import jobs
from loanbook.plans.report import stakeholder_report
from loanbook.sources.raw import read_raw_tables


def _query_names() -> list[str]:
    return sorted(n for n, f in vars(queries).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == queries.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loanbook", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean the raw extracts and write all tables and the audit")
    clean.add_argument("raw")
    clean.add_argument("out")
    report = sub.add_parser("report", help="write the stakeholder report and the audit as CSV files")
    report.add_argument("raw")
    report.add_argument("out")
    query = sub.add_parser("query", help="show the result of a query")
    query.add_argument("raw")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loanbook-{args.command}").getOrCreate()
    if args.command == "clean":
        run = jobs.run_cleaning(spark, read_raw_tables(spark, args.raw), args.out)
        jobs.cleaning_counts(run).show(truncate=False)
    elif args.command == "report":
        run = jobs.run_cleaning(spark, read_raw_tables(spark, args.raw), os.path.join(args.out, "clean"))
        jobs.export_single_csv(stakeholder_report(run.portfolio), os.path.join(args.out, "stakeholder_report"))
        jobs.cleaning_counts(run).show(truncate=False)
    else:
        getattr(queries, args.name)(spark, args.raw).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
