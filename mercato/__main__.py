"""Command line: ``python -m mercato <command> --tables <folder> [--out <folder>]``.

Commands:
  load      write typed tables and a quarantine, print the load summary
  extracts  check the CSV extracts <tables>/<table>.csv value by value, write typed tables and
            rejected rows, print the fields, misfits and loaded rows of every column
  audit     run the eight data-quality audits, write them, print the summary
  publish   write the thirteen business reports, print their row counts
  export    write the reports given as ``--reports a,b,c`` in full (default: thirty further reports)
  report    print one report by name, e.g. ``report monthly_revenue_growth``
  list      list the report names
  stream    run a streaming job over Parquet files arriving in --feed, e.g.
            ``stream daily_orders --feed <folder> --out <folder> --checkpoint <folder> [--once]``
            (monthly_revenue also needs --tables for the orders table)
"""

from __future__ import annotations

import argparse
import sys

from mercato.plans import jobs
from mercato.plans.export import STANDARD_EXPORT, export_reports, reports
from mercato.sources import extracts


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m mercato", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["load", "extracts", "audit", "publish", "export", "report", "list", "stream"])
    parser.add_argument("name", nargs="?", help="report name for the report command")
    parser.add_argument("--reports", help="comma-separated report names for the export command")
    parser.add_argument("--tables", help="folder holding <table>.parquet (or <table>.csv with --csv) per table")
    parser.add_argument("--csv", action="store_true", help="read headered CSV extracts instead of Parquet")
    parser.add_argument("--out", help="output folder (default: a new folder under spark.checkpoint.dir; report only prints)")
    parser.add_argument("--rows", type=int, default=50, help="rows to print for the report command")
    parser.add_argument("--feed", help="folder the stream's Parquet files arrive in")
    parser.add_argument("--checkpoint", help="shared folder for the stream's checkpoint")
    parser.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)
    if args.command == "stream":
        return run_stream(parser, args)
    if args.command == "list":
        print("\n".join(sorted(reports())))
        return 0
    if not args.tables:
        parser.error("--tables is required")

    from mercato.session import build_session
    from mercato.sources.tables import Tables

    spark = build_session()
    if args.command == "extracts":
        extracts.load_csv_extracts(spark, args.tables, args.out).show(100, truncate=False)
        return 0
    tables = Tables.read_csv(spark, args.tables) if args.csv else Tables.read(spark, args.tables)
    if args.command == "load":
        result = jobs.load_marketplace_tables(tables, out=args.out)
    elif args.command == "audit":
        result = jobs.quality_audit_report(tables, out=args.out)
    elif args.command == "publish":
        result = jobs.publish_business_reports(tables, out=args.out)
    elif args.command == "export":
        names = args.reports.split(",") if args.reports else STANDARD_EXPORT
        result = export_reports(tables, names=names, out=args.out)
    else:
        table = reports()
        if args.name not in table:
            parser.error(f"unknown report {args.name!r}; see the list command")
        result = table[args.name](tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            result = spark.read.parquet(args.out)
    result.show(args.rows, truncate=False)
    return 0


def run_stream(parser: argparse.ArgumentParser, args) -> int:
    from mercato.session import build_session
    from mercato.streaming import jobs as streams

    starters = {
        "daily_orders": streams.start_daily_orders,
        "daily_review_scores": streams.start_daily_review_scores,
        "seller_daily_items": streams.start_seller_daily_items,
        "late_delivery_alerts": streams.start_late_delivery_alerts,
        "payment_dedup": streams.start_payment_dedup,
        "monthly_revenue": streams.start_monthly_revenue,
    }
    if args.name not in starters or not (args.feed and args.out and args.checkpoint):
        parser.error(f"stream needs one of {sorted(starters)} and --feed, --out and --checkpoint")
    spark = build_session()
    query = starters[args.name](spark, args.feed, args.out, args.checkpoint, available_now=args.once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
