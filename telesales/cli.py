"""Command-line entry point for the report run.

    python -m telesales.cli CALLS SALES FACTS [OUT_ROOT] [--format csv|parquet]

Writes the eight reports below ``OUT_ROOT`` (default: the current folder)
and prints the rows written per report.  The input format defaults to CSV
when every input path ends in ``.csv`` and to Parquet otherwise.  Exits with
status 1, writing nothing, when an input is missing, and with status 1 when
a report fails (earlier reports stay written).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="telesales", description="Write the eight sales reports.")
    parser.add_argument("calls", help="employee call counts (employee_calls)")
    parser.add_argument("sales", help="employee details and sales amounts (employee_sales)")
    parser.add_argument("facts", help="sale-call log (sales_calls)")
    parser.add_argument("out_root", nargs="?", default=".", help="folder that receives the report folders")
    parser.add_argument("--format", choices=["csv", "parquet"], default=None, help="input format")
    parser.add_argument("--no-line-breaks", action="store_true", help="CSV values hold no line breaks, so large files can be split")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    paths = [args.calls, args.sales, args.facts]
    fmt = args.format or ("csv" if all(p.lower().endswith(".csv") for p in paths) else "parquet")
    spark = spark or SparkSession.builder.appName("telesales-reports").getOrCreate()
    from telesales.plans.batch import run_report_batch

    try:
        written = run_report_batch(spark, *paths, args.out_root.rstrip("/"), fmt=fmt, multiline=not args.no_line_breaks).collect()
    except Exception as exc:
        print(f"report run failed: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    for row in written:
        print(f"{row.report}\t{row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
