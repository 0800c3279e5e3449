"""Run a fleet job: ``spark-submit -m rigwatch <job> <input> <output> [options]``
or ``python -m rigwatch ...`` with a local Spark.

Jobs: ``daily`` (the nightly batch run), ``control`` (report control),
``executive`` (executive refresh), ``load`` (typed and cleaned landing of the
exports) and ``workbooks`` (land a folder of .xlsx exports as tables).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from rigwatch.plans import jobs
from rigwatch.session import configure
from rigwatch.sources.workbook import land_workbooks


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rigwatch", description=__doc__)
    parser.add_argument("job", choices=["daily", "control", "executive", "load", "workbooks"])
    parser.add_argument("input", help="folder holding <table>.<format> for each fleet table")
    parser.add_argument("output", help="folder the job writes its tables to")
    parser.add_argument("--format", default="parquet", help="input format: parquet or csv")
    parser.add_argument("--publish-format", default="parquet", help="format of the nightly run's outputs")
    parser.add_argument("--start", type=_date, help="period start (default: first work date)")
    parser.add_argument("--end", type=_date, help="period end (default: last work date)")
    parser.add_argument("--today", type=_date, help="report-control day (default: day after the period)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"rigwatch-{args.job}").config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())
    if args.job == "daily":
        result = jobs.fleet_daily_run(spark, args.input, args.output, args.publish_format, args.format)
    elif args.job == "control":
        result = jobs.control_run(spark, args.input, args.output, args.today, args.start, args.end, args.format)
    elif args.job == "executive":
        result = jobs.executive_refresh(spark, args.input, args.output, args.start, args.end, args.format)
    elif args.job == "load":
        result = jobs.export_load(spark, args.input, args.output, fmt=args.format)
    else:
        land_workbooks(spark, args.input, args.output)
        return
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
