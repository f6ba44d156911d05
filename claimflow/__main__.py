"""Command line: run one report over a folder of tables and write it.

    python -m claimflow claim_metrics /data/tables /out/claim_metrics
    python -m claimflow cheapest_chains /data/tables /out/cheapest_chains --format jsonl
    python -m claimflow raw-folder /data/landing /out/results
    python -m claimflow --list

``raw-folder`` runs the three main jobs on a folder of raw JSON and CSV
files. The other names are the functions of :mod:`claimflow.plans.jobs`. Output is
JSON Lines by default; ``--format json-array`` writes one JSON array file
and ``--format parquet`` a Parquet folder. Existing output is overwritten.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from claimflow.plans import jobs
from claimflow.sources.sinks import write_json_array, write_json_lines

RAW_FOLDER = "raw-folder"


def reports() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimflow", description="Run a pharmacy-claims report on Spark.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["jsonl", "json-array", "parquet"], default="jsonl")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    if args.report not in {RAW_FOLDER, *available} or not (args.tables_dir and args.output):
        parser.error(f"unknown report {args.report!r} or missing folders; see --list")
    spark = SparkSession.builder.appName(f"claimflow-{args.report}").getOrCreate()
    if args.report == RAW_FOLDER:
        jobs.run_raw_folder(spark, args.tables_dir, args.output)
        return 0
    result = available[args.report](spark, args.tables_dir)
    if args.format == "json-array":
        write_json_array(result, args.output)
    elif args.format == "parquet":
        result.write.mode("overwrite").parquet(args.output)
    else:
        write_json_lines(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
