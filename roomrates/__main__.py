"""Command-line entry for running the jobs with ``spark-submit`` or ``python -m roomrates``.

Examples::

    spark-submit -m roomrates ingest --input s3a://raw --output s3a://typed --format csv
    python -m roomrates demand --input /data/raw --output /data/demand
    python -m roomrates report recommended_prices --input /data/raw --output /data/prices

The cluster's ``spark.checkpoint.dir`` must name a shared folder; reports that number rows or
broadcast cluster rates checkpoint there.
"""

from __future__ import annotations

import argparse
import sys

from roomrates.plans import demand_job, ingest, reports
from roomrates.session import build_session


def _report_names() -> list[str]:
    return sorted(
        name
        for name in dir(reports)
        if not name.startswith("_") and callable(getattr(reports, name)) and getattr(reports, name).__module__
        == reports.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roomrates", description="Demand-based room pricing on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    p_ingest = sub.add_parser("ingest", help="type, stamp and clean the four raw extracts")
    p_ingest.add_argument("--input", required=True, help="folder holding <table>.csv or <table>.parquet")
    p_ingest.add_argument("--output", required=True, help="folder for the typed tables")
    p_ingest.add_argument("--format", choices=("csv", "parquet"), default="csv")
    p_ingest.add_argument("--multi-line", action="store_true", help="CSV values may hold line breaks")

    p_demand = sub.add_parser("demand", help="build and store the four demand tables")
    p_demand.add_argument("--input", required=True, help="folder holding the raw extracts as Parquet")
    p_demand.add_argument("--output", required=True)

    p_report = sub.add_parser("report", help="run one report and write it as Parquet")
    p_report.add_argument("name", choices=_report_names())
    p_report.add_argument("--input", required=True, help="folder holding the raw extracts as Parquet")
    p_report.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = build_session(app_name=f"roomrates-{args.command}")
    if args.command == "ingest":
        if args.format == "csv":
            report = ingest.ingest_csv(spark, args.input, args.output, multi_line=args.multi_line)
        else:
            report = ingest.ingest_parquet(spark, args.input, args.output)
        rows = report.collect()
        for row in rows:
            print(f"{row.table_name}\t{row.status}\t{row.rows_written}\t{row.error or ''}")
        return 1 if any(r.status == "failed" for r in rows) else 0
    if args.command == "demand":
        demand_job.run_demand_job_from_raw(spark, args.input, args.output)
        return 0
    getattr(reports, args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
