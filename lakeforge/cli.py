"""Command line: run a load or a report as a batch job (``spark-submit -m lakeforge ...`` or ``python -m``).

    python -m lakeforge ingest --landing s3://lake/raw/2020/ --table s3://lake/bronze/employment/ \\
        --sample s3://lake/raw/2020/emp_norte_000.txt.gz [--catalog bronze_employment] [--evolving]
    python -m lakeforge report termination_reason_counts --tables s3://lake/landing-tables/ --out s3://lake/reports/x/
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from lakeforge.config import Dialect, IngestSpec
from lakeforge.plans import geography, ingest, models, pay, quality, reasons, records

REPORT_MODULES = (reasons, geography, pay, quality, records, models)


def reports() -> dict:
    """Every job of the form ``(spark, tables_dir)`` in the plan modules, by name."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeforge")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("ingest", help="load landing text files into a partitioned bronze table")
    load.add_argument("--landing", required=True, help="landing folder URI")
    load.add_argument("--table", required=True, help="bronze table folder URI")
    load.add_argument("--sample", required=True, help="sample file whose inferred schema is pinned")
    load.add_argument("--glob", default="*.txt*", help="file name pattern of the data files")
    load.add_argument("--encoding", default="ISO-8859-1")
    load.add_argument("--sep", default=";")
    load.add_argument("--year", type=int, default=2020)
    load.add_argument("--catalog", help="register the table under this name and count rows per partition")
    load.add_argument("--evolving", action="store_true", help="merge schemas on overwrite (Delta when installed)")
    load.add_argument("--format", default="parquet")
    report = sub.add_parser("report", help="run a report over the landing tables and write it as Parquet")
    report.add_argument("name", choices=sorted(reports()))
    report.add_argument("--tables", required=True, help="folder holding one Parquet dataset per landing table")
    report.add_argument("--out", required=True, help="output folder URI")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"lakeforge-{args.command}").getOrCreate()
    if args.command == "ingest":
        spec = IngestSpec(
            landing_dir=args.landing,
            table_dir=args.table,
            sample_path=args.sample,
            dialect=Dialect(sep=args.sep, encoding=args.encoding),
            year=args.year,
            file_glob=args.glob,
            fmt=args.format,
        )
        if args.catalog:
            ingest.load_and_catalog(spark, spec, args.catalog, args.evolving).show(200, truncate=False)
        elif args.evolving:
            ingest.ingest_evolving(spark, spec)
        else:
            ingest.ingest_parquet(spark, spec)
    else:
        reports()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)
