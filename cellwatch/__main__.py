"""Command-line entry points for the table-producing jobs (run with spark-submit or python -m).

    python -m cellwatch enrich --tickets T --sectors S --out O
    python -m cellwatch current-state --tickets T --out O
    python -m cellwatch ingest-exports --records R --out O --quarantine Q
    python -m cellwatch upsert --target T --records R --out O
    python -m cellwatch by-day --tickets T --sectors S --out O
    python -m cellwatch sites --sectors S --out O

Inputs are Parquet locations; outputs are replaced (by-day replaces only the
days present in the run), so a job stopped half-way can simply be run again.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cellwatch.operators.enrich import enrich_tickets, site_dimension
from cellwatch.plans.feeds import ingest_exports, upsert_tickets, write_latest_version
from cellwatch.plans.tickets import run_enrichment
from cellwatch.session import build_session
from cellwatch.sources import exports, sinks


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    parser = argparse.ArgumentParser(prog="cellwatch")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[*]")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("enrich", help="enriched tickets, partitioned by issue type")
    p.add_argument("--tickets", required=True)
    p.add_argument("--sectors", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("current-state", help="latest state of every ticket")
    p.add_argument("--tickets", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("ingest-exports", help="typed rows and quarantine from CSV export records")
    p.add_argument("--records", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)
    p = sub.add_parser("upsert", help="ticket table with parsed export rows applied")
    p.add_argument("--target", required=True)
    p.add_argument("--records", required=True, help="good rows written by ingest-exports")
    p.add_argument("--out", required=True)
    p = sub.add_parser("by-day", help="enriched tickets partitioned by report day")
    p.add_argument("--tickets", required=True)
    p.add_argument("--sectors", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("sites", help="site table from the sector inventory")
    p.add_argument("--sectors", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    owned = SparkSession.getActiveSession() is None
    spark = build_session(f"cellwatch-{args.job}", master=args.master)
    read = spark.read.parquet
    if args.job == "enrich":
        run_enrichment(spark, args.tickets, args.sectors, args.out)
    elif args.job == "current-state":
        write_latest_version(read(args.tickets), args.out)
    elif args.job == "ingest-exports":
        ingest_exports(read(args.records), args.out, args.quarantine)
    elif args.job == "upsert":
        upsert_tickets(spark, args.target, read(args.records).select(*exports.EXPORT_COLUMNS, "file_name", "line_no"),
                       args.out)
    elif args.job == "by-day":
        sinks.write_by_day(enrich_tickets(read(args.tickets), read(args.sectors)), args.out)
    elif args.job == "sites":
        sinks.write_table(site_dimension(read(args.sectors)), args.out)
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
