"""Command line for the jobs, for ``spark-submit`` or ``python -m tripmart``.

Examples::

    python -m tripmart ingest   --root s3a://bucket/tripmart --landing s3a://bucket/landing/2024-03-06/
    python -m tripmart process  --root s3a://bucket/tripmart --first 2024-03-06 --on-error quarantine
    python -m tripmart load     --root s3a://bucket/tripmart --date 2024-03-06 --mode merge
    python -m tripmart rebuild  --root s3a://bucket/tripmart --landing-table s3a://bucket/tables/landing_trips.parquet
    python -m tripmart backfill --root s3a://bucket/tripmart --first 2024-03-01 --last 2024-03-31
    python -m tripmart check    --root s3a://bucket/tripmart

``--root`` holds the staging, processed, quarantine and mart folders. The
session is the one ``spark-submit`` configures; outside it, a local one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmart.plans import jobs
from tripmart.plans.jobs import Zones
from tripmart.sources.landing_files import read_landing_csv


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description="Trip data to a star schema, on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "process", "load", "rebuild", "backfill", "check", "compact"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--root", required=True, help="folder holding the zones and the mart")
        if name in ("ingest", "rebuild"):
            cmd.add_argument("--landing", nargs="*", default=[], help="landing CSV files or folders")
            cmd.add_argument("--landing-table", help="a Parquet table of landing rows instead of CSV files")
        if name in ("process", "backfill"):
            cmd.add_argument("--first", required=name == "process")
            cmd.add_argument("--last")
        if name == "process":
            cmd.add_argument("--on-error", choices=["fail", "quarantine"], default="fail")
        if name == "load":
            cmd.add_argument("--date", required=True)
            cmd.add_argument("--mode", choices=["replace", "merge"], default="replace")
    return parser


def _landing(spark: SparkSession, args: argparse.Namespace):
    if args.landing_table:
        return spark.read.parquet(args.landing_table)
    if not args.landing:
        raise SystemExit("give --landing or --landing-table")
    return read_landing_csv(spark, args.landing)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    zone = Zones.under(args.root)
    if args.command == "ingest":
        jobs.ingest(_landing(spark, args), zone.staging)
    elif args.command == "process":
        days = jobs.process(spark, zone, args.first, args.last, on_error=args.on_error)
        print(f"processed {len(days)} ingest dates")
    elif args.command == "load":
        jobs.load_mart(spark, zone, args.date, mode=args.mode)
    elif args.command == "rebuild":
        jobs.rebuild(spark, _landing(spark, args), zone)
    elif args.command == "backfill":
        days = jobs.backfill(spark, zone, args.first, args.last)
        print(f"reprocessed {len(days)} ingest dates")
    elif args.command == "compact":
        jobs.compact(spark, zone.mart)
    elif args.command == "check":
        violations = jobs.integrity_violations(spark, zone.mart)
        found = violations.limit(20).collect()
        for row in found:
            print(row.kind, row.name, row.value, row.rows)
        return 1 if found else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
