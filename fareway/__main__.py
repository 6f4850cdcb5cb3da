"""Command-line entry: ``spark-submit --py-files fareway.zip fareway/__main__.py <command>``
or ``python -m fareway <command>``.

Commands work on a warehouse database (``--database``, optional ``--location``):

* ``backfill --year Y --files PATTERN [--zones CSV]`` - load the twelve months
  of a year, one file per month (``PATTERN`` holds ``{month}``); prints each
  month's outcome.
* ``load --files PATH [PATH ...] [--mode replace|append]`` - clean
  files of one layout and load them.
* ``update --files PATH`` - load only the monthly files that were added or
  changed since the last update; prints each month's outcome.
* ``refresh-sums`` - renew the dashboard sums of months whose trips changed.
* ``remove-repeats`` - keep one row of each trip.
* ``zones --csv PATH`` - replace the zone dimension.
* ``report [--months M,M] [--output PATH]`` - the dashboard report, shown or
  written as Parquet.
* ``cluster [--months M,M]`` - rewrite the fact table for data skipping.
* ``delete-year --year Y`` - drop a pickup year.
* ``reset`` - drop the fact table and the dimensions.

The session comes from the submit command's configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _months(text: str | None) -> list[str] | None:
    return None if text is None else [m.strip() for m in text.split(",") if m.strip()]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareway", description=__doc__.splitlines()[0])
    parser.add_argument("--database", default="taxi", help="warehouse database name")
    parser.add_argument("--location", help="folder of the database when it is created")
    sub = parser.add_subparsers(dest="command", required=True)

    backfill = sub.add_parser("backfill", help="load the twelve months of a year")
    backfill.add_argument("--year", type=int, required=True)
    backfill.add_argument("--files", required=True, help="monthly file pattern with {month}")
    backfill.add_argument("--zones", help="zone lookup CSV, loaded after the facts")

    load = sub.add_parser("load", help="clean and load trip files of one layout")
    load.add_argument("--files", nargs="+", required=True)
    load.add_argument("--mode", default="replace", choices=["replace", "append"])

    update = sub.add_parser("update", help="load monthly files that were added or changed")
    update.add_argument("--files", required=True, help="folder or pattern of the monthly files")
    sub.add_parser("refresh-sums", help="renew the dashboard sums of changed months")
    sub.add_parser("remove-repeats", help="keep one row of each trip")

    zones = sub.add_parser("zones", help="replace the zone dimension")
    zones.add_argument("--csv", required=True)

    report = sub.add_parser("report", help="the dashboard report")
    report.add_argument("--months", help="comma-separated YYYY-MM months (default: all)")
    report.add_argument("--output", help="write the report as Parquet here")

    cluster = sub.add_parser("cluster", help="rewrite fact_trips for data skipping")
    cluster.add_argument("--months", help="comma-separated months (default: all)")

    delete = sub.add_parser("delete-year", help="drop a pickup year from fact_trips")
    delete.add_argument("--year", type=int, required=True)

    sub.add_parser("reset", help="drop the fact table and the dimensions")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"fareway-{args.command}").getOrCreate()

    from fareway.operators.cleaning import clean_trips
    from fareway.plans.backfill import FileMonthSource, backfill_year
    from fareway.plans.dashboard import dashboard_report
    from fareway.plans.updates import load_changed_files, refresh_dashboard_sums
    from fareway.plans.warehouse import Warehouse
    from fareway.sources.trips import read_trip_files
    from fareway.sources.zones import read_zone_csv

    wh = Warehouse(spark, args.database, args.location)
    if args.command == "backfill":
        zones = read_zone_csv(spark, args.zones) if args.zones else None
        backfill_year(wh, args.year, FileMonthSource(spark, args.files), zones).show(12, False)
    elif args.command == "load":
        clean = clean_trips(read_trip_files(spark, args.files))
        wh.load_star(clean, args.mode)
    elif args.command == "update":
        outcome = load_changed_files(wh, args.files)
        outcome.show(outcome.count(), False)
    elif args.command == "refresh-sums":
        print("rows of sums:", refresh_dashboard_sums(wh).count())
    elif args.command == "remove-repeats":
        print("months with repeats:", ", ".join(wh.remove_repeats()) or "none")
    elif args.command == "zones":
        wh.load_zones(read_zone_csv(spark, args.csv))
    elif args.command == "report":
        result = dashboard_report(wh.fact(), wh.zones(), _months(args.months))
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result = result.cache()
            result.show(result.count(), False)
    elif args.command == "cluster":
        wh.cluster_fact(months=_months(args.months))
    elif args.command == "delete-year":
        print("removed months:", ", ".join(wh.delete_year(args.year)) or "none")
    elif args.command == "reset":
        wh.reset().show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
