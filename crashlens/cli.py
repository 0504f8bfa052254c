"""Command line: run the batch job, or write any report over a folder of tables.

    spark-submit --py-files crashlens.zip crashlens/cli.py batch --manifest configs/file_configs.example.json
    spark-submit --py-files crashlens.zip crashlens/cli.py report top_speeding_makes \\
        --tables /data/crashes --out /results/top_speeding_makes --format parquet
    python -m crashlens.cli list

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and any other setting are the ones given to ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from crashlens import reports
from crashlens.plans.batch import run_batch_job
from crashlens.sources.csv import write_csv_folder


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="run the manifest-driven CSV batch job")
    batch.add_argument("--manifest", help="path or URI of the JSON manifest; by default the shipped file whose name ends in configs.json")
    batch.add_argument("--partitions", type=int, default=1, help="part files per result folder (0 keeps all)")
    report = sub.add_parser("report", help="write one report over a folder of parquet tables")
    report.add_argument("name", choices=report_names())
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--out", required=True, help="output folder, replaced")
    report.add_argument("--format", choices=["csv", "parquet"], default="parquet")
    sub.add_parser("list", help="print the report names")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    spark = SparkSession.builder.appName("crashlens").getOrCreate()
    if args.command == "batch":
        counts = run_batch_job(spark, args.manifest, num_partitions=args.partitions or None)
        for row in counts.collect():
            print(f"{row['analysis']}\t{row['rows']}")
        return 0
    result = getattr(reports, args.name)(spark, args.tables)
    if args.format == "csv":
        write_csv_folder(result, args.out, num_partitions=None)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
